SELECT CAST(f.date_key // 10000 AS INTEGER) AS anio, CAST(f.date_key // 100 % 100 AS INTEGER) AS mes,
       coalesce(o.cupon <> '', false) AS con_cupon,
       count(DISTINCT f.order_id) AS pedidos, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total
FROM fact_ventas f JOIN silver_pedidos o ON f.order_id = o.order_id
GROUP BY ALL
