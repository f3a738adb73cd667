"""Landing volume per entity and day, counted as files and records arrive.

One stream adds up the list of landed files and the records of all entities. Its
sums live in Spark's state store, so a restart counts nothing twice; each
micro-batch writes the days it changed, and the newest row of a day counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almacen.model import ENTITIES
from almacen.operators.audit import utc_date
from almacen.streaming import bronze, versions
from almacen.streaming.layout import Layout, batch_dir

FILE_LIST = "_source_file string, entidad string, formato string, _landed_at timestamp, encabezado string, bytes long"
_DAY = "entidad string, dia date, archivos long, registros long, bytes long"


def start(spark: SparkSession, landing_dir: str, layout: Layout) -> StreamingQuery:
    """Count what is new under landing_dir: record tables by entity, and lists of landed files in ``archivos``."""
    share = lambda entity, landed, files, records, size: [
        entity.alias("entidad"), utc_date(landed).alias("dia"), F.lit(files).alias("archivos"), F.lit(records).alias("registros"), size.alias("bytes")
    ]
    listed = spark.readStream.schema(FILE_LIST).option("maxFileAge", bronze.MAX_FILE_AGE).parquet(f"{landing_dir}/archivos")
    parts = [listed.select(share(F.col("entidad"), "_landed_at", 1, 0, F.col("bytes")))]
    for e in ENTITIES:
        records = bronze.record_table_stream(spark, f"{landing_dir}/{e}", e)
        parts.append(records.select(share(F.lit(e), "_landed", 0, 1, F.lit(0).cast("long"))))
    days = reduce(DataFrame.unionByName, parts).groupBy("entidad", "dia").agg(*[F.sum(c).alias(c) for c in ("archivos", "registros", "bytes")])
    return (
        days.writeStream.outputMode("update")
        .foreachBatch(lambda batch, i: batch.repartition(1).write.mode("overwrite").parquet(batch_dir(layout.monitor(), i)))
        .option("checkpointLocation", layout.checkpoint("monitor", "landing"))
        .trigger(availableNow=True)
        .start()
    )


def read(spark: SparkSession, layout: Layout) -> DataFrame:
    """Files, records and bytes of each entity and day with landed files."""
    changes = versions.read_if_present(spark, f"{layout.monitor()}/batch_*", _DAY)
    changes = spark.createDataFrame([], _DAY) if changes is None else changes
    # Sums only grow, so the newest row of a day has the most of everything.
    return changes.groupBy("entidad", "dia").agg(*[F.max(c).alias(c) for c in ("archivos", "registros", "bytes")]).where("archivos > 0")
