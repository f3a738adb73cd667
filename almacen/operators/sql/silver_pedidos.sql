SELECT * FROM silver_pedidos
