SELECT tabla, regla, severidad, count(*) FILTER (WHERE ok) AS aprobadas, count(*) FILTER (WHERE NOT ok) AS fallidas
FROM (
  SELECT 'clientes' AS tabla, r.regla, r.severidad,
         CASE r.regla WHEN 'pk_customer_id_not_null' THEN customer_id IS NOT NULL
                      WHEN 'valid_email_format' THEN coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
                      ELSE coalesce(segmento IN ('Retail', 'Premium'), false) END AS ok
  FROM clientes_first, (VALUES ('pk_customer_id_not_null', 'fail'), ('valid_email_format', 'drop'), ('valid_segmento', 'warn')) r(regla, severidad)
  UNION ALL
  SELECT 'productos', r.regla, r.severidad,
         CASE r.regla WHEN 'pk_product_id_not_null' THEN product_id IS NOT NULL
                      WHEN 'precio_valido' THEN coalesce(precio_unitario > 0, false)
                      ELSE coalesce(stock_actual >= 0, false) END
  FROM productos_first, (VALUES ('pk_product_id_not_null', 'fail'), ('precio_valido', 'drop'), ('stock_no_negativo', 'warn')) r(regla, severidad)
  UNION ALL
  SELECT 'pedidos', r.regla, r.severidad,
         CASE r.regla WHEN 'pk_order_id_not_null' THEN order_id IS NOT NULL
                      WHEN 'estado_pedido_valido' THEN coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false)
                      ELSE coalesce(total_pedido >= 0, false) END
  FROM pedidos_first, (VALUES ('pk_order_id_not_null', 'fail'), ('estado_pedido_valido', 'warn'), ('total_pedido_no_negativo', 'drop')) r(regla, severidad)
  UNION ALL
  SELECT 'detalle_pedidos', r.regla, r.severidad,
         CASE r.regla WHEN 'pk_order_item_id_not_null' THEN order_item_id IS NOT NULL
                      WHEN 'cantidad_valida' THEN coalesce(cantidad > 0, false)
                      ELSE order_id IS NOT NULL AND product_id IS NOT NULL END
  FROM detalle_first, (VALUES ('pk_order_item_id_not_null', 'fail'), ('cantidad_valida', 'drop'), ('fk_order_product_not_null', 'fail')) r(regla, severidad)
  UNION ALL SELECT 'dim_cliente', 'customer_key_not_null', 'fail', customer_key IS NOT NULL FROM dim_cliente
  UNION ALL SELECT 'dim_producto', 'product_key_not_null', 'fail', product_key IS NOT NULL FROM dim_producto
  UNION ALL SELECT 'dim_fecha', 'date_key_not_null', 'fail', date_key IS NOT NULL FROM dim_fecha
  UNION ALL
  SELECT 'fact_ventas', r.regla, r.severidad,
         CASE r.regla WHEN 'fk_customer_key_not_null' THEN customer_key IS NOT NULL
                      WHEN 'fk_product_key_not_null' THEN product_key IS NOT NULL
                      WHEN 'fk_date_key_not_null' THEN date_key IS NOT NULL
                      WHEN 'cantidad_no_negativa' THEN coalesce(cantidad > 0, false)
                      WHEN 'monto_total_no_negativo' THEN coalesce(monto_total >= 0, false)
                      ELSE coalesce(precio_unitario >= 0, false) END
  FROM fact_candidates, (VALUES ('fk_customer_key_not_null', 'fail'), ('fk_product_key_not_null', 'fail'),
                                ('fk_date_key_not_null', 'fail'), ('cantidad_no_negativa', 'drop'),
                                ('monto_total_no_negativo', 'drop'), ('precio_unitario_no_negativo', 'warn')) r(regla, severidad)
)
GROUP BY tabla, regla, severidad
