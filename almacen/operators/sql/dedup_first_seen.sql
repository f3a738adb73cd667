SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _landed_at, _record_no) AS rn
  FROM pedidos_raw)
WHERE rn = 1
