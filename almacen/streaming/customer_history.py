"""The stored history of customer data, updated as records arrive.

Customers lie in ranges of ids. A micro-batch of bronze records reads the ranges
it has customers of, merges the new records into their versions and writes those
ranges anew; the files of all others stay. The newest folder of a range that a
finished batch wrote is its current one, so readers never see half a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almacen.operators import history
from almacen.operators.cleanse import as_text
from almacen.operators.star import DIM_CLIENTE_COLUMNS
from almacen.streaming import bronze, versions
from almacen.streaming.layout import Layout

CUSTOMER_RANGE = 1_000_000

_VERSION = (
    "customer_id long, nombre string, apellido string, email string, ciudad string, pais string, fecha_registro date, segmento string, "
    "valido_desde timestamp, valido_hasta timestamp, vigente boolean, lote long, rango long"
)


def _current(spark: SparkSession, layout: Layout, before: int, ranges: list[int] | None = None) -> DataFrame:
    """Versions in the newest folder of each range, of batches before the given one."""
    table = versions.read_if_present(spark, layout.history("clientes"), _VERSION)
    table = spark.createDataFrame([], _VERSION) if table is None else table
    table = table.where(F.col("lote") < before)
    if ranges is not None:
        table = table.where(F.col("rango").isin(ranges))
    newest = table.groupBy("rango").agg(F.max("lote").alias("lote"))
    return table.join(newest, ["rango", "lote"], "left_semi")


def merge(spark: SparkSession, layout: Layout, batch: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch of bronze customer records into the stored versions."""
    log = f"{layout.history('clientes')}_batches"
    if batch_id < versions.latest(spark, log)[0]:
        return  # complete, although the stream stopped before it could note so
    records = history.valid_customers(as_text(batch.where("_record_no > 0"), "clientes"))
    id_range = F.floor(F.col("customer_id") / F.lit(CUSTOMER_RANGE)).cast("long")
    # One number for every range, that is for a million customers at most.
    ranges = [r[0] for r in records.select(id_range).distinct().collect()]
    known = _current(spark, layout, batch_id, ranges).select(
        *DIM_CLIENTE_COLUMNS, F.col("valido_desde").alias("_landed_at"), F.lit(0).alias("_record_no"), F.lit("").alias("_source_file")
    )
    merged = history.customer_versions(records.select(known.columns).unionByName(known))
    merged.withColumn("rango", id_range).repartition("rango", F.pmod("customer_id", F.lit(8))).write.partitionBy("rango").mode("overwrite").parquet(
        f"{layout.history('clientes')}/lote={batch_id}"
    )
    versions.append(spark, log, batch_id + 1, "")


def start(spark: SparkSession, layout: Layout) -> StreamingQuery:
    """Bring the history up to date with the bronze table, until no new records are left."""
    schema = bronze.bronze_schema_ddl(bronze.read_schema(spark, layout.schema("clientes"), "clientes"))
    source = spark.readStream.schema(schema).parquet(f"{layout.bronze('clientes')}/batch_*")
    return (
        source.writeStream.foreachBatch(lambda b, i: merge(spark, layout, b, i))
        .option("checkpointLocation", layout.checkpoint("history", "clientes"))
        .trigger(availableNow=True)
        .start()
    )


def read(spark: SparkSession, layout: Layout) -> DataFrame:
    done = versions.latest(spark, f"{layout.history('clientes')}_batches")[0]
    return _current(spark, layout, done).drop("lote", "rango")
