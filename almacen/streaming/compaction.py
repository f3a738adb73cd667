"""Merge the small files that refreshes leave behind, without a pause for readers or streams.

A bronze or silver table is a set of data files: those of every micro-batch, or,
once it has been compacted, those that a file list names plus the micro-batches
after it. A compaction writes merged files and a new list beside the old ones and
then logs the list, in one step. So readers see the old files or the new ones, and
a stop in between changes nothing. Streams go on reading the folders of
micro-batches, which stay as they are; clear old ones once no stream needs them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almacen.streaming import versions
from almacen.streaming.layout import Layout

SMALL_FILE = 64 << 20
_FILES = "path string, length long"


def batch_files(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Path, size and micro-batch of every data file in the folders of micro-batches."""
    listed = versions.read_if_present(spark, f"{table_dir}/batch_*", "path string, modificationTime timestamp, length long, content binary", "binaryFile")
    if listed is None:
        return None
    return listed.select("path", "length", F.regexp_extract("path", r"/batch_(\d+)/[^/]*$", 1).cast("long").alias("batch"))


def data_files(spark: SparkSession, layout: Layout, layer: str, entity: str) -> DataFrame | None:
    """The table's current data files, ``path, length, batch``; merged ones have no batch. None before the first micro-batch."""
    files = batch_files(spark, layout.table(layer, entity))
    entry = versions.latest(spark, layout.file_lists(layer, entity))[1]
    if files is None or entry is None:
        return files
    merged = json.loads(entry)
    listed = spark.read.schema(_FILES).parquet(merged["list"]).withColumn("batch", F.lit(None).cast("long"))
    return listed.unionByName(files.where(F.col("batch") > merged["last_batch"]))


def read_table(spark: SparkSession, layout: Layout, layer: str, entity: str, schema: str | StructType) -> DataFrame | None:
    """The table's rows with the given schema; None before the first micro-batch."""
    folder = layout.table(layer, entity)
    if versions.latest(spark, layout.file_lists(layer, entity))[1] is None:
        return versions.read_if_present(spark, f"{folder}/batch_*", schema)
    # Spark's own file index keeps the same list of paths on the driver.
    paths = [r["path"] for r in data_files(spark, layout, layer, entity).select("path").collect()]
    return spark.read.schema(schema).parquet(*paths)


def compact(spark: SparkSession, layout: Layout, layer: str, entity: str, small_file: int = SMALL_FILE) -> tuple[int, int]:
    """Merge files under ``small_file`` bytes until at most one is left; returns the number of files before and after."""
    files = data_files(spark, layout, layer, entity)
    if files is None:
        return 0, 0
    found = files.collect()
    small = [r for r in found if r["length"] < small_file]
    if len(small) < 2:
        return len(found), len(found)
    folder = f"{layout.file_lists(layer, entity)}-{uuid.uuid4().hex[:12]}"
    # Twice the limit each, so that none of several falls below it.
    parts = max(1, sum(r["length"] for r in small) // (2 * small_file))
    rows = spark.read.option("mergeSchema", "true").parquet(*[r["path"] for r in small])
    rows.repartition(parts).write.parquet(f"{folder}/data")
    merged = spark.read.format("binaryFile").load(f"{folder}/data").select("path", "length").collect()
    kept = [(r["path"], r["length"]) for r in found if r["length"] >= small_file] + [(r["path"], r["length"]) for r in merged]
    spark.createDataFrame(kept, _FILES).write.parquet(f"{folder}/list")
    log = layout.file_lists(layer, entity)
    version, before = versions.latest(spark, log)
    last = max([r["batch"] for r in found if r["batch"] is not None], default=json.loads(before)["last_batch"] if before else -1)
    versions.append(spark, log, version + 1, json.dumps({"list": f"{folder}/list", "last_batch": last}))
    return len(found), len(kept)
