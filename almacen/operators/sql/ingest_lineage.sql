SELECT a._source_file, a.entidad, a._landed_at, coalesce(r.n, 0) AS registros, r.m AS max_record_no
FROM archivos_landing a
LEFT JOIN (
  SELECT 'clientes' AS entidad, _source_file, count(*) AS n, max(_record_no) AS m FROM clientes_raw GROUP BY ALL
  UNION ALL SELECT 'productos', _source_file, count(*), max(_record_no) FROM productos_raw GROUP BY ALL
  UNION ALL SELECT 'pedidos', _source_file, count(*), max(_record_no) FROM pedidos_raw GROUP BY ALL
  UNION ALL SELECT 'detalle_pedidos', _source_file, count(*), max(_record_no) FROM detalle_pedidos_raw GROUP BY ALL
) r ON a._source_file = r._source_file AND a.entidad = r.entidad
