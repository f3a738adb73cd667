SELECT l.order_item_id, l.order_id,
       l.order_id IN (SELECT order_id FROM pedidos_raw) AS en_bruto
FROM silver_detalle_pedidos l
WHERE l.order_id NOT IN (SELECT order_id FROM silver_pedidos)
