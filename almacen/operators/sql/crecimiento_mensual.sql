SELECT anio, mes, monto_total, monto_anterior,
       CASE WHEN monto_anterior <> 0 THEN CAST(monto_total - monto_anterior AS DOUBLE) / CAST(monto_anterior AS DOUBLE) END AS variacion
FROM (
  SELECT anio, mes, monto_total, lag(monto_total) OVER (ORDER BY anio, mes) AS monto_anterior
  FROM (SELECT d.anio, d.mes, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total
        FROM fact_ventas f JOIN dim_fecha d ON f.date_key = d.date_key GROUP BY d.anio, d.mes))
ORDER BY anio, mes
