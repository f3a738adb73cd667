SELECT canal_venta, CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto_total
FROM fact_ventas GROUP BY canal_venta ORDER BY monto_total DESC
