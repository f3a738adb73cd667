"""Which type the landed values of each column really hold, kept up to date as files arrive.

A value is an integer, a decimal, a date or plain text. For every column the count
and the first landing of each kind are enough to tell the narrowest type that fits
all values, and since when it has been that one. Both merge by sum and minimum, so
each micro-batch stores its own share and nothing is read twice; the order and
grouping of files change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almacen.streaming import versions
from almacen.streaming.layout import Layout, batch_dir

KINDS = ("enteros", "decimales", "fechas", "textos")
_SHARE = ", ".join(["columna string", "nulos long", *[f"{k} long, {k}_desde timestamp" for k in KINDS]])


def kind(text: Column) -> Column:
    """The kind of a value as it stands, white space included; NULL for NULL."""
    integer = text.rlike(r"^[+-]?[0-9]+\z")
    fits = integer & text.try_cast("bigint").isNotNull()
    date = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()
    return (
        F.when(text.isNull(), None)
        .when(fits, "enteros")
        .when(integer | text.rlike(r"^[+-]?[0-9]+[.][0-9]+\z"), "decimales")
        .when(date, "fechas")
        .otherwise("textos")
    )


def observe(records: DataFrame) -> DataFrame:
    """Count and first landing of each kind of value by column, from landed records (``_landed, fields``)."""
    values = records.select("_landed", F.explode("fields").alias("columna", "valor")).withColumn("kind", kind(F.col("valor")))
    of = lambda k, value: F.when(F.col("kind") == k, value)
    shares = [x for k in KINDS for x in (F.count(of(k, 1)).alias(k), F.min(of(k, F.col("_landed"))).alias(f"{k}_desde"))]
    return values.groupBy("columna").agg(F.count_if(F.col("kind").isNull()).alias("nulos"), *shares)


def start(records: DataFrame, layout: Layout, entity: str) -> StreamingQuery:
    """Store what each micro-batch of landed records shows about its columns, until no new input is left."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        observe(batch).repartition(1).write.mode("overwrite").parquet(batch_dir(layout.observed_types(entity), batch_id))

    return (
        records.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", layout.checkpoint("types", entity))
        .trigger(availableNow=True)
        .start()
    )


def read(spark: SparkSession, layout: Layout, entity: str) -> DataFrame:
    """One row per column: ``entidad, columna, tipo``, the counts of each kind, and ``desde``, since when the type holds."""
    shares = versions.read_if_present(spark, f"{layout.observed_types(entity)}/batch_*", _SHARE)
    shares = spark.createDataFrame([], _SHARE) if shares is None else shares
    merged = shares.groupBy("columna").agg(F.sum("nulos").alias("nulos"), *[x for k in KINDS for x in (F.sum(k).alias(k), F.min(f"{k}_desde").alias(f"{k}_desde"))])
    # A date among numbers makes a text, as soon as both have landed.
    number = F.least("enteros_desde", "decimales_desde")
    mixed = F.when(F.col("fechas_desde").isNotNull() & number.isNotNull(), F.greatest("fechas_desde", number))
    as_text = F.least("textos_desde", mixed)
    tipo = (
        F.when(as_text.isNotNull(), "string")
        .when(F.col("fechas") > 0, "date")
        .when(F.col("decimales") > 0, "decimal")
        .when(F.col("enteros") > 0, "bigint")
    )
    desde = F.coalesce(as_text, "fechas_desde", "decimales_desde", "enteros_desde")
    return merged.select(F.lit(entity).alias("entidad"), "columna", tipo.alias("tipo"), *KINDS, "nulos", desde.alias("desde"))
