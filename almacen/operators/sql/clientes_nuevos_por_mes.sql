SELECT CAST(date_trunc('month', fecha_registro) AS DATE) AS mes_registro, segmento, count(customer_key) AS clientes
FROM dim_cliente GROUP BY ALL
