SELECT 'clientes' AS tabla, 'valid_email_format' AS regla, customer_id AS clave FROM clientes_first
  WHERE NOT coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
UNION ALL SELECT 'productos', 'precio_valido', product_id FROM productos_first
  WHERE NOT coalesce(precio_unitario > 0, false)
UNION ALL SELECT 'pedidos', 'total_pedido_no_negativo', order_id FROM pedidos_first
  WHERE NOT coalesce(total_pedido >= 0, false)
UNION ALL SELECT 'detalle_pedidos', 'cantidad_valida', order_item_id FROM detalle_first
  WHERE NOT coalesce(cantidad > 0, false)
UNION ALL SELECT 'fact_ventas', 'cantidad_no_negativa', order_item_id FROM fact_candidates
  WHERE NOT coalesce(cantidad > 0, false)
UNION ALL SELECT 'fact_ventas', 'monto_total_no_negativo', order_item_id FROM fact_candidates
  WHERE NOT coalesce(monto_total >= 0, false)
