SELECT 'clientes' AS tabla, 'pk_customer_id_not_null' AS regla, customer_id AS clave FROM clientes_first WHERE customer_id IS NULL
UNION ALL SELECT 'productos', 'pk_product_id_not_null', product_id FROM productos_first WHERE product_id IS NULL
UNION ALL SELECT 'pedidos', 'pk_order_id_not_null', order_id FROM pedidos_first WHERE order_id IS NULL
UNION ALL SELECT 'detalle_pedidos', 'pk_order_item_id_not_null', order_item_id FROM detalle_first WHERE order_item_id IS NULL
UNION ALL SELECT 'detalle_pedidos', 'fk_order_product_not_null', order_item_id FROM detalle_first
  WHERE order_id IS NULL OR product_id IS NULL
UNION ALL SELECT 'dim_cliente', 'customer_key_not_null', customer_key FROM dim_cliente WHERE customer_key IS NULL
UNION ALL SELECT 'dim_producto', 'product_key_not_null', product_key FROM dim_producto WHERE product_key IS NULL
UNION ALL SELECT 'dim_fecha', 'date_key_not_null', date_key FROM dim_fecha WHERE date_key IS NULL
UNION ALL SELECT 'fact_ventas', 'fk_customer_key_not_null', order_item_id FROM fact_candidates WHERE customer_key IS NULL
UNION ALL SELECT 'fact_ventas', 'fk_product_key_not_null', order_item_id FROM fact_candidates WHERE product_key IS NULL
UNION ALL SELECT 'fact_ventas', 'fk_date_key_not_null', order_item_id FROM fact_candidates WHERE date_key IS NULL
