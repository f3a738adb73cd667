SELECT p.proveedor, CAST(sum(f.monto_total) AS DECIMAL(38,4)) AS monto_total,
       CAST(sum(f.cantidad) AS BIGINT) AS unidades, count(DISTINCT f.product_key) AS productos
FROM fact_ventas f JOIN dim_producto p ON f.product_key = p.product_key
GROUP BY p.proveedor
