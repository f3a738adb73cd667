"""Streaming jobs over the landed tables give what the batch jobs give."""

from pyspark.sql import functions as F

from almacen import jobs
from almacen.streaming import jobs as streaming
from tests.compare import rows_of_spark, same


def test_incremental_refresh_equals_batch(spark, small_dir):
    got = rows_of_spark(streaming.refresh_incremental(spark, small_dir))
    assert same(got, rows_of_spark(jobs.fact_ventas(spark, small_dir)))


def test_stream_kpis_equal_batch(spark, small_dir):
    got = rows_of_spark(streaming.stream_kpi_incremental(spark, small_dir))
    assert same(got, rows_of_spark(jobs.kpi_resumen(spark, small_dir)))


def test_restart_loses_and_duplicates_nothing(spark, small_dir):
    rows = {r["tabla"]: r for r in streaming.restart_after_stop(spark, small_dir).collect()}
    for table in ("clientes", "productos", "pedidos", "detalle_pedidos"):
        expected = getattr(jobs, f"silver_{table}")(spark, small_dir).count()
        assert rows[table]["filas"] == rows[table]["claves"] == expected


def test_bronze_keeps_every_record(spark, small_dir):
    got = streaming.ingest_productos_csv(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/productos_raw.parquet")
    assert got.count() == raw.count()
    assert got.join(raw.select("_source_file", "_record_no").distinct(), ["_source_file", "_record_no"], "left_anti").count() == 0


def test_daily_sales_equal_batch(spark, small_dir):
    got = streaming.stream_ventas_diarias(spark, small_dir)
    fact = jobs.fact_ventas(spark, small_dir)
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("fecha")
    expected = fact.groupBy(day, "canal_venta").agg(F.sum("monto_total").cast("decimal(38,4)").alias("monto_total"), F.count("*").alias("lineas"))
    assert same(rows_of_spark(got), rows_of_spark(expected))


def test_rebuild_replaces_every_table(spark, small_dir):
    rows = {(r["capa"], r["tabla"]): r["filas"] for r in streaming.full_refresh_rebuild(spark, small_dir).collect()}
    assert len(rows) == 12
    assert rows["bronze", "pedidos_raw"] == spark.read.parquet(f"{small_dir}/pedidos_raw.parquet").count()
    assert rows["gold", "fact_ventas"] == jobs.fact_ventas(spark, small_dir).count()


def test_stored_history_and_landing_monitor_equal_batch(spark, small_dir):
    for job in ("historia_clientes", "monitor_archivos_landing"):
        got = getattr(streaming, job)(spark, small_dir)
        expected = getattr(jobs, job)(spark, small_dir)
        assert same(rows_of_spark(got), rows_of_spark(expected.select(got.columns)))
