SELECT p.categoria, CAST(f.date_key // 10000 AS INTEGER) AS anio, CAST(f.date_key // 100 % 100 AS INTEGER) AS mes,
       CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total, CAST(sum(f.cantidad) AS BIGINT) AS unidades
FROM fact_ventas f JOIN dim_producto p ON f.product_key = p.product_key
GROUP BY ALL
