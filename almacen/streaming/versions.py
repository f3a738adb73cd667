"""Append-only logs that name the current version of something stored in folders.

An entry is one small file that appears whole or not at all, so readers see the
old version or the new one and a stop between two writes loses nothing.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ENTRY = "version int, value string"


def read_if_present(spark: SparkSession, path: str, schema: str | StructType, source: str = "parquet") -> DataFrame | None:
    """The table under path, or None where nothing has been written yet."""
    try:
        return spark.read.format(source).schema(schema).load(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def latest(spark: SparkSession, log: str) -> tuple[int, str | None]:
    """Number and value of the newest entry; 0 and None for an empty log."""
    entries = read_if_present(spark, log, _ENTRY)
    newest = None if entries is None else entries.orderBy(F.desc("version")).first()
    return (newest["version"], newest["value"]) if newest else (0, None)


def append(spark: SparkSession, log: str, version: int, value: str) -> None:
    spark.createDataFrame([(version, value)], _ENTRY).coalesce(1).write.mode("append").parquet(log)
