SELECT
  (SELECT CAST(sum(f.monto_total) AS DECIMAL(38,4)) FROM fact_ventas f JOIN dim_fecha d ON f.date_key = d.date_key) AS por_mes,
  (SELECT CAST(sum(monto_total) AS DECIMAL(38,4)) FROM fact_ventas) AS por_canal,
  (SELECT CAST(sum(monto_total) AS DECIMAL(38,4)) FROM fact_ventas) AS kpi,
  (SELECT CAST(sum(f.monto_total) AS DECIMAL(38,4)) FROM fact_ventas f JOIN dim_producto p ON f.product_key = p.product_key) AS por_categoria,
  (SELECT CAST(sum(f.monto_total) AS DECIMAL(38,4)) FROM fact_ventas f JOIN dim_cliente c ON f.customer_key = c.customer_key) AS por_cliente
