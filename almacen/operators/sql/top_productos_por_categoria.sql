SELECT categoria, product_key, nombre_producto, monto_total, unidades, CAST(rango AS INTEGER) AS rango FROM (
  SELECT p.categoria, f.product_key, p.nombre_producto,
         CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total, CAST(sum(f.cantidad) AS BIGINT) AS unidades,
         row_number() OVER (PARTITION BY p.categoria ORDER BY sum(f.monto_total) DESC, f.product_key) AS rango
  FROM fact_ventas f JOIN dim_producto p ON f.product_key = p.product_key
  GROUP BY p.categoria, f.product_key, p.nombre_producto)
WHERE rango <= 5
