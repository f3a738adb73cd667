"""Customers active in the last days, from one small summary per order date.

A summary is a distinct-count sketch of the customers who bought on a date. Sketches
merge, so each update of the sales fact only adds those of the lines it brought, and
any period is counted without reading sales again, a customer once however often
they bought.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.operators.star import date_from_key_column
from almacen.streaming import fact_updates, versions
from almacen.streaming.layout import Layout

PERIODS = (7, 30, 90)
# 4,096 registers: a standard error of 1.6%.
SKETCH_BITS = 12

_TABLE = "clientes_por_fecha"


def update(spark: SparkSession, layout: Layout) -> int:
    """Summarize the fact's updates that have no summary yet; returns how many there were."""
    log = f"{layout.gold(_TABLE)}/_versions"
    names = fact_updates.finished(spark, layout)
    done = versions.latest(spark, log)[0]
    if done == len(names):
        return 0
    lines = fact_updates.read(spark, layout, names[done:])
    daily = lines.groupBy("date_key").agg(F.hll_sketch_agg("customer_key", F.lit(SKETCH_BITS)).alias("clientes"))
    daily.repartition(1).write.mode("overwrite").parquet(f"{layout.gold(_TABLE)}/hasta={len(names)}")
    versions.append(spark, log, len(names), str(done))
    return len(names) - done


def active_customers(spark: SparkSession, layout: Layout, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """For every day between the first and the last sale: estimated customers of the periods that end on it."""
    entries = versions.read_if_present(spark, f"{layout.gold(_TABLE)}/_versions", "version int, value string")
    done = [] if entries is None else [r["version"] for r in entries.collect()]
    stored = versions.read_if_present(spark, layout.gold(_TABLE), "date_key int, clientes binary, hasta int")
    stored = spark.createDataFrame([], "date_key int, clientes binary, hasta int") if stored is None else stored
    daily = stored.where(F.col("hasta").isin(done)).select(date_from_key_column("date_key").alias("fecha"), "clientes")
    days = daily.agg(F.min("fecha").alias("a"), F.max("fecha").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("fecha"))
    ahead = daily.select("clientes", F.posexplode(F.sequence("fecha", F.date_add("fecha", max(periods) - 1))).alias("days", "fecha"))
    within = lambda n: F.hll_union_agg(F.when(F.col("days") < n, F.col("clientes")))
    counted = ahead.groupBy("fecha").agg(*[F.hll_sketch_estimate(within(n)).alias(f"activos_{n}") for n in periods])
    return days.join(counted, "fecha", "left").select("fecha", *[F.coalesce(f"activos_{n}", F.lit(0)).alias(f"activos_{n}") for n in periods])
