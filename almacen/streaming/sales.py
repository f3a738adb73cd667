"""Continuously maintained sales aggregates from the silver streams.

One stream takes the new order lines and order headers of silver. A micro-batch
joins its lines, and those still waiting, with its orders and with earlier ones,
so a line whose order lands later (by any delay) joins when the order arrives.
The state is stored in folders named by micro-batch: the orders, by range of ids,
so that a micro-batch reads only the ranges its lines belong to, and the lines
that wait. A replayed micro-batch reads the state of earlier ones and overwrites
its own, so nothing counts twice.

Each micro-batch adds its partial aggregates to small per-batch tables, and the
published aggregates are sums of those partials. The new totals of the days and
channels that a micro-batch touched are written as its changes, for consumers
that keep a copy: nothing is recomputed from scratch and nothing late is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almacen.model import RULES
from almacen.operators import star
from almacen.operators.quality import DROP, passes
from almacen.operators.reports import MONEY
from almacen.streaming.layout import Layout, batch_dir
from almacen.streaming.silver import key_range

SILVER_DDL = {
    "pedidos": "order_id bigint, customer_id bigint, fecha_pedido date, canal_venta string, "
    "estado_pedido string, total_pedido decimal(10,2), cupon string",
    "detalle_pedidos": "order_item_id bigint, order_id bigint, product_id bigint, cantidad int, "
    "precio_unitario decimal(10,2), descuento decimal(5,2)",
}


def _partials(layout: Layout, name: str) -> str:
    return f"{layout.root}/sales/{name}"


def _orders_of(spark: SparkSession, layout: Layout, lines: DataFrame, batch_id: int) -> DataFrame:
    """The orders up to this micro-batch, in those ranges of ids that hold an order of ``lines``."""
    known = spark.read.schema(f"{SILVER_DDL['pedidos']}, lote long, rango long").parquet(_partials(layout, "pedidos"))
    # One number for every range, that is for every million orders at most.
    ranges = [r[0] for r in lines.select(key_range("order_id")).distinct().collect() if r[0] is not None]
    return known.where(F.col("rango").isin(ranges) & (F.col("lote") <= batch_id))


def _add_partials(spark: SparkSession, layout: Layout, lines: DataFrame, orders: DataFrame, batch_id: int) -> None:
    """Join one micro-batch of new lines and orders with the state and store what it adds."""
    by_range = orders.withColumn("rango", key_range("order_id")).repartition("rango")
    by_range.write.partitionBy("rango").mode("overwrite").parquet(f"{_partials(layout, 'pedidos')}/lote={batch_id}")
    waiting = _partials(layout, "lineas_en_espera")
    if batch_id:
        lines = lines.unionByName(spark.read.schema(SILVER_DDL["detalle_pedidos"]).parquet(batch_dir(waiting, batch_id - 1)))
    known = _orders_of(spark, layout, lines, batch_id)
    lines.join(known, "order_id", "left_anti").write.mode("overwrite").parquet(batch_dir(waiting, batch_id))

    drops = [r for r in RULES["fact_ventas"] if r.severity == DROP]
    by_order = batch_dir(_partials(layout, "pedidos_con_ventas"), batch_id)
    sums = F.sum("monto_total").alias("monto_total")
    star.fact_ventas_candidates(lines, known).where(passes(drops)).groupBy(
        "order_id", star.date_from_key_column("date_key").alias("fecha"), "canal_venta"
    ).agg(sums, F.count(F.lit(1)).alias("lineas")).write.mode("overwrite").parquet(by_order)
    daily = batch_dir(_partials(layout, "ventas_diarias"), batch_id)
    spark.read.parquet(by_order).groupBy("fecha", "canal_venta").agg(sums, F.sum("lineas").alias("lineas")).write.mode("overwrite").parquet(daily)
    touched = spark.read.parquet(daily).select("fecha", F.col("canal_venta").alias("canal"))
    totals = ventas_diarias(spark, layout).alias("t").join(
        touched, (F.col("t.fecha") == touched["fecha"]) & F.col("canal_venta").eqNullSafe(F.col("canal")), "left_semi"
    )
    totals.write.mode("overwrite").parquet(batch_dir(_partials(layout, "ventas_diarias_cambios"), batch_id))


def start(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Start the sales stream over the silver tables; stops when caught up."""
    new = {e: spark.readStream.schema(ddl).parquet(f"{layout.silver(e)}/batch_*") for e, ddl in SILVER_DDL.items()}
    columns = {e: rows.columns for e, rows in new.items()}
    lines, orders = (new[e].withColumn("entidad", F.lit(e)) for e in ("detalle_pedidos", "pedidos"))

    def add_partials(batch: DataFrame, batch_id: int) -> None:
        rows = {e: batch.where(F.col("entidad") == e).select(*c) for e, c in columns.items()}
        _add_partials(spark, layout, rows["detalle_pedidos"], rows["pedidos"], batch_id)

    return (
        lines.unionByName(orders, allowMissingColumns=True)
        .writeStream.foreachBatch(add_partials)
        .option("checkpointLocation", layout.checkpoint("gold", "sales_by_batch"))
        .trigger(availableNow=True)
        .start()
    )


def ventas_diarias(spark: SparkSession, layout: Layout) -> DataFrame:
    """Daily sales per channel: the sum of every batch's partials."""
    parts = spark.read.parquet(f"{_partials(layout, 'ventas_diarias')}/batch_*")
    return parts.groupBy("fecha", "canal_venta").agg(
        F.sum("monto_total").cast(MONEY).alias("monto_total"), F.sum("lineas").cast("bigint").alias("lineas")
    )


def kpi(spark: SparkSession, layout: Layout) -> DataFrame:
    """The summary KPIs from per-batch, per-order partials.

    ``total_pedidos`` counts orders with at least one sales line; the mean line
    amount is the total over the line count, rounded half up.
    """
    parts = spark.read.parquet(f"{_partials(layout, 'pedidos_con_ventas')}/batch_*")
    total = F.sum("monto_total")
    n = F.sum("lineas")
    mean = (total.cast("decimal(38,8)") / n).cast("decimal(38,8)")
    return parts.agg(
        F.count_distinct("order_id").alias("total_pedidos"),
        total.cast(MONEY).alias("monto_total"),
        F.round(mean, 2).cast("decimal(27,2)").alias("ticket_promedio"),
    )
