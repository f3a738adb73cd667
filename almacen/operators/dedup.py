"""First-seen deduplication by key.

Each key keeps the first record in arrival order; later versions never replace
it. Spark keeps only the first row of each key on every map task before the
shuffle, so a key with millions of records is reduced where it is read. Columns
that a report does not use are pruned down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.model import ARRIVAL_ORDER


def first_seen(df: DataFrame, key: str, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``key``: all columns of its earliest record by ``order``.

    Verbatim repeats share their arrival position and count once. Column order
    is kept.
    """
    arrivals = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_arrival", F.row_number().over(arrivals)).where("_arrival = 1").drop("_arrival")
