SELECT * FROM silver_detalle_pedidos
