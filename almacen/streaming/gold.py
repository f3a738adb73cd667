"""Gold publication: a new table version becomes visible only when complete.

Each refresh writes a gold table to a new version folder. The write plan
carries the table's fail rules, so a violation aborts the write job; only
after the job has committed is the version appended to the table's version
log, together with the silver batches it was computed from. Readers take the
latest logged version, so they never see a partial or rejected version and the
previous one stays readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.streaming import versions


def _log(table_dir: str) -> str:
    return f"{table_dir}/_versions"


def current_version(spark: SparkSession, table_dir: str) -> int | None:
    return versions.latest(spark, _log(table_dir))[0] or None


def covered(spark: SparkSession, table_dir: str) -> str | None:
    """The silver batches that the current version was computed from."""
    return versions.latest(spark, _log(table_dir))[1]


def publish(spark: SparkSession, df: DataFrame, table_dir: str, covers: str = "") -> int:
    """Write ``df`` as the next version of the table and make it current."""
    version = (current_version(spark, table_dir) or 0) + 1
    df.write.mode("overwrite").parquet(f"{table_dir}/v_{version:06d}")
    versions.append(spark, _log(table_dir), version, covers)
    return version


def read(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current version of a published table."""
    version = current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no published version under {table_dir}")
    return spark.read.parquet(f"{table_dir}/v_{version:06d}")
