"""Row numbers within groups that may be very large.

A window partitioned by a low-cardinality column (a customer segment, say)
sends the whole group to one task. :func:`rank_within` instead sorts all rows
globally with a range-partitioned shuffle, so every task holds a contiguous
slice of the order, and then turns positions into ranks with per-partition
offsets computed from a small count table. No task ever holds more than its
range slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.session import ensure_checkpoint_dir

_PARTITION_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def rank_within(df: DataFrame, groups: list[str], order: list[Column], name: str = "rango") -> DataFrame:
    """Add ``name``: the 1-based row number of each row within its group by ``order``.

    ``order`` should end with a unique key so that ranks are deterministic.
    NULL group values form groups of their own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sort = [F.asc_nulls_last(g) for g in groups] + list(order)
    # The sorted slices are checkpointed so that positions and the counts
    # derived from them come from the very same partitions.
    ordered = (
        df.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _PARTITION_BITS)
    stats = ordered.groupBy(part.alias("_part"), *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    s = stats.alias("s")
    o = ordered.withColumn("_part", part).alias("o")
    cond = reduce(
        lambda a, b: a & b,
        [F.col(f"o.{g}").eqNullSafe(F.col(f"s.{g}")) for g in groups],
        F.col("o._part") == F.col("s._part"),
    )
    joined = o.join(s, cond)
    rank = F.col("s._before") + (F.col("o._pos") - F.col("s._first")) + 1
    return joined.select(*[F.col(f"o.{c}") for c in df.columns], rank.alias(name))
