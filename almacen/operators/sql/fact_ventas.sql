SELECT * FROM fact_ventas
