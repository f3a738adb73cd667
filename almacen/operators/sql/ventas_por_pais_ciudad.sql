SELECT c.pais, c.ciudad, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total,
       count(DISTINCT f.customer_key) AS clientes
FROM fact_ventas f JOIN dim_cliente c ON f.customer_key = c.customer_key
GROUP BY c.pais, c.ciudad
