"""Keep the sales fact up to date by adding the lines that a refresh completes.

Silver keeps the first record of every key, so a stored sales line never changes;
it enters the fact once both the line and its order have arrived. An update joins
the silver rows it has not seen with the orders, and writes the new lines to files
of their own, one folder per order date. Files of earlier updates stay as they
are. Lines whose order is still missing wait in a table for the next update.

An update counts only when its log entry is there, after the fact's rules have
passed; one that stopped midway is done again, in new folders.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.model import RULES
from almacen.operators import star
from almacen.operators.quality import enforce
from almacen.streaming import silver, versions
from almacen.streaming.layout import Layout

TABLE = "fact_ventas_por_fecha"


def _updates(spark: SparkSession, layout: Layout) -> list[dict]:
    """What each finished update wrote, oldest first."""
    entries = versions.read_if_present(spark, f"{layout.gold(TABLE)}/_versions", "version int, value string")
    return [] if entries is None else [json.loads(r["value"]) for r in entries.orderBy("version").collect()]


def finished(spark: SparkSession, layout: Layout) -> list[str]:
    """Names of the updates that count, oldest first."""
    return [u["name"] for u in _updates(spark, layout)]


def read(spark: SparkSession, layout: Layout, updates: list[str] | None = None) -> DataFrame:
    """The fact's rows, or those of some updates, each with the run that added it in ``ejecucion``."""
    empty = star.fact_ventas_candidates(silver.read_silver(spark, layout, "detalle_pedidos"), silver.read_silver(spark, layout, "pedidos"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in empty.schema) + ", ejecucion string, actualizacion string"
    lines = versions.read_if_present(spark, f"{layout.gold(TABLE)}/lines", columns)
    lines = spark.createDataFrame([], columns) if lines is None else lines
    return lines.where(F.col("actualizacion").isin(finished(spark, layout) if updates is None else updates)).select(*empty.columns, "ejecucion")


def update(spark: SparkSession, layout: Layout, run: str = "") -> int:
    """Add the sales lines that silver has completed since the last update; returns how many."""
    done = _updates(spark, layout)
    before = done[-1]["taken"] if done else {"detalle_pedidos": 0, "pedidos": 0}
    taken = {e: silver.batches(spark, layout, e) for e in before}
    if taken == before:
        return 0
    lines = silver.read_silver(spark, layout, "detalle_pedidos", since=before["detalle_pedidos"])
    if done:
        waiting = spark.read.schema(lines.schema).parquet(f"{layout.gold(TABLE)}/waiting/{done[-1]['name']}")
        lines = lines.unionByName(waiting)
    orders = silver.read_silver(spark, layout, "pedidos")
    name = f"u{uuid.uuid4().hex[:12]}"
    written = f"{layout.gold(TABLE)}/lines/actualizacion={name}"
    found = enforce(star.fact_ventas_candidates(lines, orders), RULES["fact_ventas"]).withColumn("ejecucion", F.lit(run))
    # Few files a date: rows of one date go to one task.
    found.repartition("date_key").write.partitionBy("date_key").parquet(written)
    lines.join(orders, "order_id", "left_anti").write.parquet(f"{layout.gold(TABLE)}/waiting/{name}")
    versions.append(spark, f"{layout.gold(TABLE)}/_versions", len(done) + 1, json.dumps({"name": name, "taken": taken}))
    return spark.read.schema("order_item_id long").parquet(written).count()


def sales_by_date(fact: DataFrame) -> DataFrame:
    """Sales of each order date, and the runs that added to them; runs are named by their first day."""
    return fact.groupBy(star.date_from_key_column("date_key").alias("fecha")).agg(
        F.count("*").alias("lineas"),
        F.sum("monto_total").cast("decimal(38,4)").alias("monto_total"),
        F.count_distinct("ejecucion").cast("int").alias("refrescos"),
        F.max("ejecucion").cast("date").alias("ultimo_refresco"),
    )
