SELECT customer_key, segmento, monto_total, pedidos,
       CAST(row_number() OVER (PARTITION BY segmento ORDER BY monto_total DESC, customer_key) AS INTEGER) AS rango
FROM (SELECT f.customer_key, c.segmento, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total,
             count(DISTINCT f.order_id) AS pedidos
      FROM fact_ventas f JOIN dim_cliente c ON f.customer_key = c.customer_key
      GROUP BY f.customer_key, c.segmento)
