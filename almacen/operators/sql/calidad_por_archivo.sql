SELECT r._source_file, r.entidad, r.registros,
       r.registros - coalesce(k.descartados, 0) - coalesce(k.conservados, 0) AS duplicados,
       coalesce(k.descartados, 0) AS descartados, coalesce(k.conservados, 0) AS conservados
FROM (
  SELECT 'clientes' AS entidad, _source_file, count(*) AS registros FROM clientes_raw GROUP BY ALL
  UNION ALL SELECT 'productos', _source_file, count(*) FROM productos_raw GROUP BY ALL
  UNION ALL SELECT 'pedidos', _source_file, count(*) FROM pedidos_raw GROUP BY ALL
  UNION ALL SELECT 'detalle_pedidos', _source_file, count(*) FROM detalle_pedidos_raw GROUP BY ALL
) r
LEFT JOIN (
  SELECT _source_file, count(*) FILTER (WHERE NOT ok) AS descartados, count(*) FILTER (WHERE ok) AS conservados
  FROM (
    SELECT _source_file, coalesce(regexp_full_match(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$'), false) AS ok, rn
    FROM clientes_c
    UNION ALL SELECT _source_file, coalesce(precio_unitario > 0, false), rn FROM productos_c
    UNION ALL SELECT _source_file, coalesce(total_pedido >= 0, false), rn FROM pedidos_c
    UNION ALL SELECT _source_file, coalesce(cantidad > 0, false), rn FROM detalle_c
  ) WHERE rn = 1
  GROUP BY _source_file
) k ON r._source_file = k._source_file
