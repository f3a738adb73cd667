SELECT product_key, count(*) AS lineas, CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto_total,
       product_key IN (SELECT product_id FROM productos_raw) AS en_bruto
FROM fact_ventas WHERE product_key NOT IN (SELECT product_key FROM dim_producto)
GROUP BY product_key
