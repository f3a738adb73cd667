SELECT canal_venta, count(*) AS pedidos, CAST(sum(s) AS DECIMAL(38,4)) AS monto_total,
       CAST(round(sum(s) / count(*), 2) AS DECIMAL(38,2)) AS ticket_pedido
FROM (SELECT order_id, canal_venta, sum(monto_total) AS s FROM fact_ventas GROUP BY order_id, canal_venta)
GROUP BY canal_venta
