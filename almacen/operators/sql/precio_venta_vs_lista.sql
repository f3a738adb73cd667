SELECT f.product_key, p.precio_unitario AS precio_lista, count(*) AS lineas,
       avg(CAST(f.precio_unitario AS DOUBLE)) AS precio_medio,
       count(*) FILTER (WHERE f.precio_unitario < p.precio_unitario) AS lineas_bajo_lista
FROM fact_ventas f JOIN dim_producto p ON f.product_key = p.product_key
GROUP BY f.product_key, p.precio_unitario
