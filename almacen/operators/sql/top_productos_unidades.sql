SELECT product_key, CAST(sum(cantidad) AS BIGINT) AS unidades, count(*) AS lineas,
       CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto_total
FROM fact_ventas GROUP BY product_key
ORDER BY unidades DESC, product_key LIMIT 20
