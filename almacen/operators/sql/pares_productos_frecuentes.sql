SELECT a.product_key AS producto_a, b.product_key AS producto_b, count(*) AS pedidos,
       count(*) / (SELECT count(DISTINCT order_id) FROM fact_ventas) AS soporte
FROM (SELECT DISTINCT order_id, product_key FROM fact_ventas) a
JOIN (SELECT DISTINCT order_id, product_key FROM fact_ventas) b
  ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key
HAVING count(*) >= 20
