SELECT p.categoria, p.subcategoria, grouping(p.subcategoria) = 1 AS es_subtotal,
       CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total
FROM fact_ventas f JOIN dim_producto p ON f.product_key = p.product_key
GROUP BY ROLLUP (p.categoria, p.subcategoria)
