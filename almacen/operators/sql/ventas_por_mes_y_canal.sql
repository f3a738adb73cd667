SELECT CAST(date_key // 10000 AS INTEGER) AS anio, CAST(date_key // 100 % 100 AS INTEGER) AS mes, canal_venta,
       CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto_total, count(*) AS lineas
FROM fact_ventas GROUP BY ALL
