SELECT product_key, count(*) AS lineas_aprox FROM fact_ventas GROUP BY product_key
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact_ventas)
