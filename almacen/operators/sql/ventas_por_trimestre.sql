SELECT d.anio, d.trimestre, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total
FROM fact_ventas f JOIN dim_fecha d ON f.date_key = d.date_key
GROUP BY ROLLUP (d.anio, d.trimestre)
