SELECT p.product_key, p.stock_actual, coalesce(s.u, 0) AS unidades_vendidas,
       p.stock_actual >= coalesce(s.u, 0) AS cubre
FROM dim_producto p
LEFT JOIN (SELECT product_key, CAST(sum(cantidad) AS BIGINT) AS u FROM fact_ventas GROUP BY product_key) s
  ON p.product_key = s.product_key
