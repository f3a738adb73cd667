SELECT estado_pedido, CAST(sum(monto_total) AS DECIMAL(38,4)) AS monto_total, count(DISTINCT order_id) AS pedidos
FROM fact_ventas GROUP BY estado_pedido
