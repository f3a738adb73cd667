"""Replay an archive of landed records into a landing folder, span by span.

Each call appends the records of one span of landing times (one record table
per entity), so the streams see them arrive in landing order, as they would day
by day. It serves back-fills and rehearsals of the refresh.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almacen.model import ENTITIES
from almacen.sources.raw import RawTables


def spans(spark: SparkSession, data_dir: str, parts: int) -> list[tuple]:
    """``parts`` consecutive spans of landing time covering every landed file."""
    low, high = RawTables(spark, data_dir).archivos.agg(F.min("_landed_at"), F.max("_landed_at")).first()
    edges = [] if low is None else [low + (high - low) / parts * i for i in range(1, parts)]
    return list(zip([None, *edges], [*edges, None]))


def within(landed: DataFrame, span: tuple) -> DataFrame:
    """Rows landed after the span's start, up to and including its end."""
    after, until = span
    if after is not None:
        landed = landed.where(F.col("_landed_at") > F.lit(after))
    return landed if until is None else landed.where(F.col("_landed_at") <= F.lit(until))


def replay(spark: SparkSession, data_dir: str, landing_dir: str, span: tuple, entities: Iterable[str] = ENTITIES) -> None:
    """Append the records that landed within the span."""
    raw = RawTables(spark, data_dir)
    for e in entities:
        within(raw.entity(e), span).write.mode("append").parquet(f"{landing_dir}/{e}")
