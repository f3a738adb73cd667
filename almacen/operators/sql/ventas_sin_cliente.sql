SELECT customer_key, count(*) AS lineas, CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto_total,
       customer_key IN (SELECT customer_id FROM clientes_raw) AS en_bruto
FROM fact_ventas WHERE customer_key NOT IN (SELECT customer_key FROM dim_cliente)
GROUP BY customer_key
