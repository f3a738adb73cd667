SELECT * FROM (
  SELECT 'clientes' AS entidad, customer_id AS clave,
         count(DISTINCT (nombre, apellido, email, telefono, ciudad, pais, fecha_registro, segmento)) AS versiones,
         count(DISTINCT (_source_file, _record_no)) AS envios,
         arg_min(_landed_at, (_landed_at, _record_no)) AS primera_llegada, max(_landed_at) AS ultima_llegada
  FROM clientes_raw GROUP BY customer_id
  UNION ALL
  SELECT 'productos', product_id,
         count(DISTINCT (nombre_producto, categoria, subcategoria, precio_unitario, proveedor, stock_actual)),
         count(DISTINCT (_source_file, _record_no)), min(_landed_at), max(_landed_at)
  FROM productos_raw GROUP BY product_id
  UNION ALL
  SELECT 'pedidos', order_id,
         count(DISTINCT (customer_id, fecha_pedido, canal_venta, estado_pedido, total_pedido, cupon)),
         count(DISTINCT (_source_file, _record_no)), min(_landed_at), max(_landed_at)
  FROM pedidos_raw GROUP BY order_id
  UNION ALL
  SELECT 'detalle_pedidos', order_item_id,
         count(DISTINCT (order_id, product_id, cantidad, precio_unitario, descuento)),
         count(DISTINCT (_source_file, _record_no)), min(_landed_at), max(_landed_at)
  FROM detalle_pedidos_raw GROUP BY order_item_id)
WHERE versiones >= 2
