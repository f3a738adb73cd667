SELECT order_id, customer_id, fecha_pedido, total_pedido FROM silver_pedidos
WHERE order_id NOT IN (SELECT order_id FROM silver_detalle_pedidos)
