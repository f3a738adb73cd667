"""Silver: stateful first-seen deduplication of the bronze stream, then the rules.

Within a micro-batch each key keeps its earliest record by arrival order;
across micro-batches a key already admitted, even one whose record a rule then
dropped, is never admitted again. The admitted keys are the stream's state:
each batch appends its new keys to a key table under the layout root, in a
folder named by batch id, and reads only the folders of earlier batches, so a
replayed batch sees exactly the state it saw the first time. Keys lie in folders
by range. Ids are handed out in order, so a batch mostly brings keys of the
newest ranges and reads those and the few others it has keys of, not all history.

A fail rule raises before anything of the batch reaches the silver table; the
stream stops and the rows committed by earlier batches stay readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almacen.model import ARRIVAL_ORDER, ENTITIES, INGEST_COLUMNS, RULES
from almacen.operators.cleanse import CLEANERS, as_text
from almacen.operators.dedup import first_seen
from almacen.operators.quality import DROP, enforce, rule_counts, violations
from almacen.streaming import bronze
from almacen.streaming.compaction import read_table
from almacen.streaming.layout import Layout, batch_dir
from almacen.streaming.versions import append, latest, read_if_present

KEY_RANGE = 1_000_000


def key_range(key: str) -> Column:
    """Number of the range of ids that a key lies in."""
    return F.floor(F.col(key) / F.lit(KEY_RANGE)).cast("long")


def seen_keys(spark: SparkSession, layout: Layout, entity: str, batch_id: int, arrived: DataFrame) -> DataFrame | None:
    """Keys that earlier batches admitted, in those ranges that hold a key of ``arrived``; None before the first batch."""
    key = ENTITIES[entity].key
    keys = read_if_present(spark, layout.seen_keys(entity), f"{key} bigint, lote long, rango long")
    if keys is None:
        return None
    # One number for every range, that is for every million keys at most.
    ranges = [r[0] for r in arrived.select(key_range(key)).distinct().collect() if r[0] is not None]
    return keys.where(F.col("rango").isin(ranges) & (F.col("lote") < batch_id)).select(key)


def clean(bronze_rows: DataFrame, entity: str) -> DataFrame:
    """Cleaned records with their arrival order. Row 0 of a file stands for a file that broke off; it is no record."""
    text = as_text(bronze_rows.where("_record_no > 0"), entity)
    return CLEANERS[entity](text).drop(*[c for c in INGEST_COLUMNS if c not in ARRIVAL_ORDER])


def process_batch(spark: SparkSession, layout: Layout, entity: str, batch: DataFrame, batch_id: int, run: str) -> None:
    """Admit the first-seen records of one bronze micro-batch into silver."""
    e = ENTITIES[entity]
    if batch_id < batches(spark, layout, entity):
        return  # complete, although the stream stopped before it could note so
    firsts = first_seen(clean(batch, entity), e.key)
    seen = seen_keys(spark, layout, entity, batch_id, batch)
    admitted = firsts if seen is None else firsts.join(seen, e.key, "left_anti")
    # Stored, not cached: files are read in pieces of bounded size, however many rows a partition had.
    folder = layout.candidates("silver", entity)
    admitted.drop(*ARRIVAL_ORDER).write.mode("overwrite").parquet(folder)
    admitted = spark.read.schema(admitted.drop(*ARRIVAL_ORDER).schema).parquet(folder)
    rules = RULES[entity]
    # Rule metrics and quarantine first; then the guarded write of the rows.
    rule_counts(admitted, rules).select(
        F.lit(run).alias("ejecucion"), F.lit(batch_id).alias("lote"), "*"
    ).write.mode("overwrite").parquet(batch_dir(f"{layout.metrics()}/{entity}", batch_id))
    drops = [r for r in rules if r.severity == DROP]
    violations(admitted, drops, e.key).write.mode("overwrite").parquet(batch_dir(layout.quarantine(entity), batch_id))
    enforce(admitted, rules).write.mode("overwrite").parquet(batch_dir(layout.silver(entity), batch_id))
    keys = admitted.select(e.key, key_range(e.key).alias("rango")).repartition("rango")
    keys.write.partitionBy("rango").mode("overwrite").parquet(f"{layout.seen_keys(entity)}/lote={batch_id}")
    append(spark, layout.taken(entity), batch_id + 1, run)


def start(spark: SparkSession, layout: Layout, entity: str, run: str = "") -> StreamingQuery:
    """Start the silver stream of one entity over its bronze table."""
    schema = bronze.bronze_schema_ddl(bronze.read_schema(spark, layout.schema(entity), entity))
    source = spark.readStream.schema(schema).parquet(f"{layout.bronze(entity)}/batch_*")
    return (
        source.writeStream.foreachBatch(lambda b, i: process_batch(spark, layout, entity, b, i, run))
        .option("checkpointLocation", layout.checkpoint("silver", entity))
        .trigger(availableNow=True)
        .start()
    )


def read_silver(spark: SparkSession, layout: Layout, entity: str, since: int = 0) -> DataFrame:
    """The silver table: the union of every committed batch from ``since`` on; empty before the first one."""
    columns = clean(bronze.read_bronze(spark, layout, entity), entity).drop(*ARRIVAL_ORDER).schema
    if since:
        folders = [batch_dir(layout.silver(entity), i) for i in range(since, batches(spark, layout, entity))]
        return spark.read.schema(columns).parquet(*folders) if folders else spark.createDataFrame([], columns)
    table = read_table(spark, layout, "silver", entity, columns)
    return spark.createDataFrame([], columns) if table is None else table


def batches(spark: SparkSession, layout: Layout, entity: str) -> int:
    """How many micro-batches the silver table has taken."""
    return latest(spark, layout.taken(entity))[0]
