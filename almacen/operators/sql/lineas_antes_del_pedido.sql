SELECT l.order_item_id, l.order_id, l.llegada_linea, o.llegada_pedido
FROM (SELECT order_item_id, arg_min(order_id, (_landed_at, _record_no)) AS order_id, min(_landed_at) AS llegada_linea
      FROM detalle_pedidos_raw GROUP BY order_item_id) l
JOIN (SELECT order_id, min(_landed_at) AS llegada_pedido FROM pedidos_raw GROUP BY order_id) o
  ON l.order_id = o.order_id
WHERE l.llegada_linea < o.llegada_pedido
