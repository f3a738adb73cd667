SELECT a.entidad, DATE '1970-01-01' + CAST(epoch_us(a._landed_at) // 86400000000 AS INTEGER) AS dia,
       count(*) AS archivos, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS registros, CAST(sum(a.bytes) AS BIGINT) AS bytes
FROM archivos_landing a
LEFT JOIN (
  SELECT entidad, _source_file, count(*) AS n
  FROM (SELECT 'clientes' AS entidad, _source_file FROM clientes_raw
        UNION ALL SELECT 'productos', _source_file FROM productos_raw
        UNION ALL SELECT 'pedidos', _source_file FROM pedidos_raw
        UNION ALL SELECT 'detalle_pedidos', _source_file FROM detalle_pedidos_raw)
  GROUP BY ALL) r
ON a.entidad = r.entidad AND a._source_file = r._source_file
GROUP BY ALL
