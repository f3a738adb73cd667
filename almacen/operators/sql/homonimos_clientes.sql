SELECT nombre, apellido, segmento, count(*) AS clientes, list_sort(list(customer_key)) AS claves
FROM dim_cliente GROUP BY nombre, apellido, segmento HAVING count(*) >= 2
