SELECT dias_compra, count(*) AS clientes, CAST(sum(m) AS DECIMAL(38,4)) AS monto_total
FROM (SELECT customer_key, count(DISTINCT date_key) AS dias_compra, sum(monto_total) AS m
      FROM fact_ventas GROUP BY customer_key)
GROUP BY dias_compra
