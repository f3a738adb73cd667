-- Silver and gold tables restated in DuckDB SQL over the raw landing tables.
-- Used as an independent reference for the Spark jobs. Text is trimmed of
-- U+0020 only; numbers must be decimal text with a dot; dates strict ISO.
clientes_c AS (
  SELECT customer_id,
         trim(nombre, ' ') AS nombre,
         trim(apellido, ' ') AS apellido,
         trim(lower(email), ' ') AS email,
         telefono,
         trim(ciudad, ' ') AS ciudad,
         trim(pais, ' ') AS pais,
         CASE WHEN regexp_full_match(fecha_registro, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fecha_registro, '%Y-%m-%d') AS DATE) END AS fecha_registro,
         trim(segmento, ' ') AS segmento,
         _source_file,
         row_number() OVER (PARTITION BY customer_id ORDER BY _landed_at, _record_no) AS rn
  FROM clientes_raw
),
clientes_first AS (SELECT * EXCLUDE (rn, _source_file) FROM clientes_c WHERE rn = 1),
silver_clientes AS (
  SELECT * FROM clientes_first
  WHERE coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false)
),
productos_c AS (
  SELECT product_id,
         trim(nombre_producto, ' ') AS nombre_producto,
         trim(categoria, ' ') AS categoria,
         trim(subcategoria, ' ') AS subcategoria,
         CASE WHEN regexp_full_match(precio_unitario, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(precio_unitario AS DECIMAL(10,2)) END AS precio_unitario,
         trim(proveedor, ' ') AS proveedor,
         CASE WHEN regexp_full_match(stock_actual, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(stock_actual, '^([+-]?)([0-9]*)[.][0-9]*$', '\10\2') AS DECIMAL(38,6))) AS INTEGER) END AS stock_actual,
         _source_file,
         row_number() OVER (PARTITION BY product_id ORDER BY _landed_at, _record_no) AS rn
  FROM productos_raw
),
productos_first AS (SELECT * EXCLUDE (rn, _source_file) FROM productos_c WHERE rn = 1),
silver_productos AS (SELECT * FROM productos_first WHERE coalesce(precio_unitario > 0, false)),
pedidos_c AS (
  SELECT order_id, customer_id,
         CASE WHEN regexp_full_match(fecha_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fecha_pedido, '%Y-%m-%d') AS DATE) END AS fecha_pedido,
         trim(canal_venta, ' ') AS canal_venta,
         trim(estado_pedido, ' ') AS estado_pedido,
         CASE WHEN regexp_full_match(total_pedido, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(total_pedido AS DECIMAL(10,2)) END AS total_pedido,
         cupon,
         _source_file,
         row_number() OVER (PARTITION BY order_id ORDER BY _landed_at, _record_no) AS rn
  FROM pedidos_raw
),
pedidos_first AS (SELECT * EXCLUDE (rn, _source_file) FROM pedidos_c WHERE rn = 1),
silver_pedidos AS (SELECT * FROM pedidos_first WHERE coalesce(total_pedido >= 0, false)),
detalle_c AS (
  SELECT order_item_id, order_id, product_id,
         CASE WHEN regexp_full_match(cantidad, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(cantidad, '^([+-]?)([0-9]*)[.][0-9]*$', '\10\2') AS DECIMAL(38,6))) AS INTEGER) END AS cantidad,
         CASE WHEN regexp_full_match(precio_unitario, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(precio_unitario AS DECIMAL(10,2)) END AS precio_unitario,
         CASE WHEN regexp_full_match(descuento, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(descuento AS DECIMAL(5,2)) END AS descuento,
         _source_file,
         row_number() OVER (PARTITION BY order_item_id ORDER BY _landed_at, _record_no) AS rn
  FROM detalle_pedidos_raw
),
detalle_first AS (SELECT * EXCLUDE (rn, _source_file) FROM detalle_c WHERE rn = 1),
silver_detalle_pedidos AS (SELECT * FROM detalle_first WHERE coalesce(cantidad > 0, false)),
dim_cliente AS (
  SELECT customer_id AS customer_key, customer_id, nombre, apellido, email, ciudad, pais,
         fecha_registro, segmento
  FROM silver_clientes
),
dim_producto AS (
  SELECT product_id AS product_key, product_id, nombre_producto, categoria, subcategoria,
         precio_unitario, proveedor, stock_actual
  FROM silver_productos
),
dim_fecha AS (
  SELECT fecha,
         CAST(strftime(fecha, '%Y%m%d') AS INTEGER) AS date_key,
         CAST(year(fecha) AS INTEGER) AS anio,
         CAST(month(fecha) AS INTEGER) AS mes,
         CAST(day(fecha) AS INTEGER) AS dia,
         CAST(quarter(fecha) AS INTEGER) AS trimestre,
         monthname(fecha) AS nombre_mes,
         dayname(fecha) AS dia_semana,
         dayofweek(fecha) IN (0, 6) AS es_fin_de_semana
  FROM (SELECT DISTINCT fecha_pedido AS fecha FROM silver_pedidos)
),
fact_candidates AS (
  SELECT l.order_item_id, l.order_id, o.customer_id AS customer_key, l.product_id AS product_key,
         CAST(strftime(o.fecha_pedido, '%Y%m%d') AS INTEGER) AS date_key,
         l.cantidad, l.precio_unitario, l.descuento,
         CAST(CAST(l.cantidad AS DECIMAL(18,0)) * l.precio_unitario * (1 - l.descuento) AS DECIMAL(28,4)) AS monto_total,
         o.canal_venta, o.estado_pedido
  FROM silver_detalle_pedidos l JOIN silver_pedidos o ON l.order_id = o.order_id
),
fact_ventas AS (
  SELECT * FROM fact_candidates
  WHERE coalesce(cantidad > 0, false) AND coalesce(monto_total >= 0, false)
)
