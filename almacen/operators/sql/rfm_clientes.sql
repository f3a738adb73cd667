SELECT customer_key,
       CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) AS ultima_compra,
       CAST(date_diff('day', CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE),
                      (SELECT CAST(strptime(CAST(max(date_key) AS VARCHAR), '%Y%m%d') AS DATE) FROM fact_ventas)) AS INTEGER) AS recencia_dias,
       count(DISTINCT order_id) AS frecuencia,
       CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto
FROM fact_ventas GROUP BY customer_key
