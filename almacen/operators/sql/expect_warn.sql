SELECT 'clientes' AS tabla, 'valid_segmento' AS regla, customer_id AS clave FROM silver_clientes
  WHERE NOT coalesce(segmento IN ('Retail', 'Premium'), false)
UNION ALL SELECT 'productos', 'stock_no_negativo', product_id FROM silver_productos
  WHERE NOT coalesce(stock_actual >= 0, false)
UNION ALL SELECT 'pedidos', 'estado_pedido_valido', order_id FROM silver_pedidos
  WHERE NOT coalesce(estado_pedido IN ('completado', 'en_proceso', 'cancelado'), false)
UNION ALL SELECT 'fact_ventas', 'precio_unitario_no_negativo', order_item_id FROM fact_ventas
  WHERE NOT coalesce(precio_unitario >= 0, false)
