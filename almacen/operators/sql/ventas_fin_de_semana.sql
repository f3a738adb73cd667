SELECT d.es_fin_de_semana, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total,
       count(DISTINCT d.fecha) AS dias,
       CAST(round(sum(f.monto_total) / count(DISTINCT d.fecha), 2) AS DECIMAL(38,2)) AS promedio_diario
FROM fact_ventas f JOIN dim_fecha d ON f.date_key = d.date_key
GROUP BY d.es_fin_de_semana
