SELECT order_id, fecha_pedido, llegada, CAST(date_diff('day', fecha_pedido, llegada) AS INTEGER) AS dias_retraso
FROM (
  SELECT order_id,
         CASE WHEN regexp_full_match(fecha_pedido, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(fecha_pedido, '%Y-%m-%d') AS DATE) END AS fecha_pedido,
         DATE '1970-01-01' + CAST(epoch_us(_landed_at) // 86400000000 AS INTEGER) AS llegada,
         row_number() OVER (PARTITION BY order_id ORDER BY _landed_at, _record_no) AS rn
  FROM pedidos_raw)
WHERE rn = 1 AND date_diff('day', fecha_pedido, llegada) >= 7
