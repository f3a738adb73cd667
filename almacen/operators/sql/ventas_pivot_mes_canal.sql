SELECT CAST(date_key // 10000 AS INTEGER) AS anio, CAST(date_key // 100 % 100 AS INTEGER) AS mes,
       CAST(sum(monto_total) FILTER (WHERE canal_venta = 'web') AS DECIMAL(38,4)) AS web,
       CAST(sum(monto_total) FILTER (WHERE canal_venta = 'app_movil') AS DECIMAL(38,4)) AS app_movil,
       CAST(sum(monto_total) FILTER (WHERE canal_venta = 'tienda_fisica') AS DECIMAL(38,4)) AS tienda_fisica,
       CAST(sum(monto_total) FILTER (WHERE canal_venta IS NULL OR canal_venta NOT IN ('web', 'app_movil', 'tienda_fisica')) AS DECIMAL(38,4)) AS otros
FROM fact_ventas GROUP BY ALL ORDER BY anio, mes
