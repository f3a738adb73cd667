SELECT customer_key, segmento, fecha_registro FROM dim_cliente
WHERE customer_key NOT IN (SELECT customer_id FROM silver_pedidos WHERE customer_id IS NOT NULL)
