SELECT o.order_id, o.total_pedido, CAST(s.suma AS DECIMAL(38,4)) AS suma_lineas,
       CAST(o.total_pedido - s.suma AS DECIMAL(38,4)) AS diferencia
FROM (SELECT order_id, sum(monto_total) AS suma FROM fact_ventas GROUP BY order_id) s
JOIN silver_pedidos o ON o.order_id = s.order_id
