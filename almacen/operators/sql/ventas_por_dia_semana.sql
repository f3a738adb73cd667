SELECT d.dia_semana, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total, count(*) AS lineas
FROM fact_ventas f JOIN dim_fecha d ON f.date_key = d.date_key
GROUP BY d.dia_semana
