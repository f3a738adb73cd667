SELECT CAST(date_trunc('month', c.fecha_registro) AS DATE) AS cohorte,
       CAST((f.date_key // 10000) * 12 + (f.date_key // 100 % 100) - (year(c.fecha_registro) * 12 + month(c.fecha_registro)) AS INTEGER) AS meses,
       count(DISTINCT f.customer_key) AS clientes,
       CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total
FROM fact_ventas f JOIN dim_cliente c ON f.customer_key = c.customer_key
WHERE c.fecha_registro IS NOT NULL
GROUP BY ALL
