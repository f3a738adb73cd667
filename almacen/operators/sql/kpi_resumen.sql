SELECT count(DISTINCT order_id) AS total_pedidos,
       CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto_total,
       CAST(round(sum(monto_total) / count(monto_total), 2) AS DECIMAL(27,2)) AS ticket_promedio
FROM fact_ventas
