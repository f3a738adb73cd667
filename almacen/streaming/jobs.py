"""Runnable streaming jobs over an archive of landed records.

Each job takes a session and the folder of raw record tables, replays them in
two spans of landing time and runs the refresh on each. Tables and checkpoints
of a run live in a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.model import ENTITIES
from almacen.operators.audit import utc_date
from almacen.plans import refresh as plan
from almacen.session import new_run_dir
from almacen.sources.raw import RawTables
from almacen.streaming import activity, bronze, customer_history, fact_updates, monitor, observed_types, sales, silver
from almacen.streaming.layout import Layout
from almacen.streaming.replay import replay, spans, within

SPANS = 2


def _incremental(spark: SparkSession, data_dir: str, purpose: str, with_sales: bool = False) -> Layout:
    root = new_run_dir(spark, purpose)
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    for span in spans(spark, data_dir, SPANS):
        replay(spark, data_dir, landing, span)
        plan.refresh(spark, landing, layout.root, source="records")
        if with_sales:
            sales.start(spark, layout).awaitTermination()
    return layout


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after the last refresh."""
    return plan.read_fact(spark, _incremental(spark, data_dir, "refresh").root)


def _ingest(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    root = new_run_dir(spark, f"ingest-{entity}")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    for span in spans(spark, data_dir, SPANS):
        replay(spark, data_dir, landing, span, [entity])
        stream = bronze.record_table_stream(spark, f"{landing}/{entity}", entity)
        bronze.start(spark, stream, layout, entity, from_table=True).awaitTermination()
    table = bronze.read_bronze(spark, layout, entity)
    return table.select(*ENTITIES[entity].columns, "_rescued_data", "_ingest_timestamp", "_source_file", "_record_no")


def ingest_clientes_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "clientes")


def ingest_productos_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "productos")


def ingest_pedidos_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "pedidos")


def ingest_detalle_pedidos_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "detalle_pedidos")


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and keys of the silver tables after a refresh that stopped once after bronze and once after silver."""
    root = new_run_dir(spark, "restart")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    for i, span in enumerate(spans(spark, data_dir, SPANS)):
        replay(spark, data_dir, landing, span)
        plan.run_bronze(spark, landing, layout, source="records")
        if i:
            plan.run_silver(spark, layout)
        plan.refresh(spark, landing, layout.root, source="records")
    return plan.silver_key_counts(spark, layout.root)


def full_refresh_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of all tables after a rebuild has replaced what earlier refreshes had built."""
    root = new_run_dir(spark, "rebuild")
    landing, state = f"{root}/landing", f"{root}/state"
    first, *later = spans(spark, data_dir, SPANS)
    replay(spark, data_dir, landing, first)
    plan.refresh(spark, landing, state, source="records")
    for span in later:
        replay(spark, data_dir, landing, span)
    plan.rebuild(spark, landing, state, source="records")
    return plan.table_counts(spark, state)


def compactar_tablas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and data files of the stored tables, before and after small files are merged."""
    root = new_run_dir(spark, "compact")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    for span in spans(spark, data_dir, SPANS):
        replay(spark, data_dir, landing, span)
        plan.run_bronze(spark, landing, layout, source="records")
        plan.run_silver(spark, layout)
    return plan.compact(spark, layout)


def actualizar_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of each order date after monthly refreshes that only add the lines they complete."""
    layout, raw = Layout(new_run_dir(spark, "gold-updates")), RawTables(spark, data_dir)
    tables = ("pedidos", "detalle_pedidos")
    month = F.trunc(utc_date("_landed_at"), "month")
    landed = {e: raw.entity(e).withColumn("mes", month) for e in tables}
    months = landed["pedidos"].select("mes").union(landed["detalle_pedidos"].select("mes")).distinct().orderBy("mes").collect()
    with ThreadPoolExecutor(len(tables)) as both:
        for i, (first_day,) in enumerate(months):
            take = lambda e: silver.process_batch(spark, layout, e, landed[e].where(F.col("mes") == F.lit(first_day)).drop("mes"), i, str(first_day))
            list(both.map(take, tables))
            fact_updates.update(spark, layout, str(first_day))
    return fact_updates.sales_by_date(fact_updates.read(spark, layout))


def clientes_activos_moviles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought in the last 7, 30 and 90 days, for every day."""
    layout, raw = Layout(new_run_dir(spark, "activity")), RawTables(spark, data_dir)
    for i, span in enumerate(spans(spark, data_dir, SPANS)):
        for e in ("pedidos", "detalle_pedidos"):
            silver.process_batch(spark, layout, e, within(raw.entity(e), span), i, str(i))
        fact_updates.update(spark, layout, str(i))
        activity.update(spark, layout)
    return activity.active_customers(spark, layout)


def tipos_observados(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type that each landed column really holds, what stands in the way of a narrower one, and since when."""
    root = new_run_dir(spark, "types")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    for span in spans(spark, data_dir, SPANS):
        replay(spark, data_dir, landing, span)
        streams = [observed_types.start(bronze.record_table_stream(spark, f"{landing}/{e}", e), layout, e) for e in ENTITIES]
        for stream in streams:
            stream.awaitTermination()
    return reduce(DataFrame.unionByName, [observed_types.read(spark, layout, e) for e in ENTITIES])


def historia_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored history of customer data after its updates."""
    root = new_run_dir(spark, "history")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    for span in spans(spark, data_dir, SPANS):
        replay(spark, data_dir, landing, span, ["clientes"])
        bronze.start(spark, bronze.record_table_stream(spark, f"{landing}/clientes", "clientes"), layout, "clientes", from_table=True).awaitTermination()
        customer_history.start(spark, layout).awaitTermination()
    return customer_history.read(spark, layout)


def monitor_archivos_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing volume per entity and day, counted as files arrive."""
    root = new_run_dir(spark, "monitor")
    landing, layout = f"{root}/landing", Layout(f"{root}/state")
    for span in spans(spark, data_dir, SPANS):
        replay(spark, data_dir, landing, span)
        within(RawTables(spark, data_dir).archivos, span).write.mode("append").parquet(f"{landing}/archivos")
        monitor.start(spark, landing, layout).awaitTermination()
    return monitor.read(spark, layout)


def stream_kpi_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.kpi(spark, _incremental(spark, data_dir, "kpi-stream", with_sales=True))


def stream_ventas_diarias(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.ventas_diarias(spark, _incremental(spark, data_dir, "daily-stream", with_sales=True))
