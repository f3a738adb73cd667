SELECT c.nombre, c.apellido, c.segmento, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total
FROM fact_ventas f JOIN dim_cliente c ON f.customer_key = c.customer_key
GROUP BY c.nombre, c.apellido, c.segmento
ORDER BY monto_total DESC, c.nombre COLLATE "C" NULLS LAST, c.apellido COLLATE "C" NULLS LAST, c.segmento COLLATE "C" NULLS LAST
LIMIT 10
