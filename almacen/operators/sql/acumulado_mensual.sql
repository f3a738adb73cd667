SELECT anio, mes, monto_total,
       CAST(sum(monto_total) OVER (PARTITION BY anio ORDER BY mes) AS DECIMAL(38,4)) AS acumulado
FROM (SELECT d.anio, d.mes, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total
      FROM fact_ventas f JOIN dim_fecha d ON f.date_key = d.date_key GROUP BY d.anio, d.mes)
ORDER BY anio, mes
