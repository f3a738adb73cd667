"""Mix sources to target weights by entropy balancing.

Every document gets a rate between 0 and 3, the number of times the mix takes
it. Among all rates that bring a source to its target, those closest in entropy
to taking everything once are tilted exponentially by document length, with one
multiplier per source. Newton's method finds the multipliers on the convex
dual, one distributed sum per step; the rates are then rounded to whole copies.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from almacen.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
MAX_STEPS = 60
TOLERANCE = 1e-3
STEEPEST = 1e6
ROUNDING_GROUP = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """source, source_size, n_docs and target in words.

    The sources in code point order, null last, take the weights in turn. A
    source's target stops at MAX_COPIES times its size; what it leaves goes to
    the others by weight. Sorted by how soon they fill up, the sources that do
    are a prefix, so running sums find the common level without repeated rounds.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    weighed = sources.withColumn("weight", weight).withColumn("most", MAX_COPIES * F.col("source_size").cast("double"))
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # Filling a source too early or too late can only lower the level, so the highest is the right one.
    leveled = weighed.withColumn("part", left / weight_left).withColumn("level", F.max("part").over(everything))
    target = F.least("most", F.col("weight") * F.col("level"))
    return leveled.withColumn("target", target).select("source", "source_size", "n_docs", "target")


def _rate(multiplier, length):
    """Rate of a document: 1 without a tilt, towards 0 or MAX_COPIES with a strong one."""
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(-F.least(F.greatest(multiplier * length, F.lit(-500.0)), F.lit(500.0))))


def solve_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """targets with each source's multiplier and mean length; lengths are measured in that mean.

    A step sums over (source, length, count), which is small however many
    documents there are. Newton steps that leave the known bracket are replaced
    by its middle, so the search always closes in.
    """
    spark = sizes.sparkSession
    folder = f"{checkpoint_dir(spark)}/almacen/mixing-{uuid.uuid4().hex[:12]}"
    sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")).write.parquet(f"{folder}/lengths")
    lengths = spark.read.parquet(f"{folder}/lengths")
    full = F.col("target") >= MAX_COPIES * F.col("source_size") * (1 - TOLERANCE)
    share = F.col("target") / F.greatest("source_size", F.lit(1))
    for_equal_lengths = F.log((MAX_COPIES - 1) * share / (MAX_COPIES - share))
    targets.withColumns(
        {
            "mean": F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1e-9)),
            "multiplier": F.when(full, STEEPEST).when(F.col("target") <= 0, -STEEPEST).otherwise(for_equal_lengths),
            "low": F.lit(-STEEPEST),
            "high": F.lit(STEEPEST),
            "off": F.lit(1.0),
        }
    ).write.parquet(f"{folder}/step-0")
    for step in range(1, MAX_STEPS + 1):
        state = spark.read.parquet(f"{folder}/step-{step - 1}")
        held = state.select(F.col("source").alias("of"), F.col("mean"), F.col("multiplier"))
        x = F.col("size") / F.col("mean")
        rate = _rate(F.col("multiplier"), x)
        sums = (
            lengths.join(held, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(
                F.sum(F.col("n") * F.col("size") * rate).alias("taken"),
                F.sum(F.col("n") * F.col("size") * x * rate * (1 - rate / MAX_COPIES)).alias("slope"),
            )
        )
        over = F.col("taken") - F.col("target")
        low = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.col("multiplier") - over / F.greatest("slope", F.lit(1e-300))
        moved = (
            state.join(sums, F.col("source").eqNullSafe(F.col("of")), "left")
            .withColumns({"low": low, "high": high, "next": newton, "off": F.coalesce(F.abs(over) / F.greatest("target", F.lit(1.0)), F.lit(0.0))})
            .withColumn("multiplier", F.when(F.col("off") <= TOLERANCE, F.col("multiplier")).when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next")).otherwise((F.col("low") + F.col("high")) / 2))
            .select(*state.columns)
        )
        seen = Observation()
        moved.observe(seen, F.max("off").alias("off")).write.parquet(f"{folder}/step-{step}")
        if (seen.get["off"] or 0) <= TOLERANCE:
            break
    return spark.read.parquet(f"{folder}/step-{step}").drop("low", "high", "off")


def _whole_copies(group: pd.DataFrame) -> pd.DataFrame:
    """Round each rate down or up so that the words taken follow the sum of rates; the longest go first."""
    group = group.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
    owed, copies = 0.0, []
    for size, rate in zip(group["size"].tolist(), group["rate"].tolist()):
        if not size:
            copies.append(1)
            continue
        least = int(rate)
        owed += (rate - least) * size
        extra = int(least < MAX_COPIES and 2 * owed >= size)
        owed -= extra * size
        copies.append(least + extra)
    group["copies"] = copies
    return group[["doc_id", "source", "size", "source_size", "target", "copies"]]


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    weights: Sequence[float] = WEIGHTS,
) -> DataFrame:
    """One row per input row: doc_id, source, size in words, source_size, target, and copies (0 to 3).

    A null text has size 0. Texts without words stay once, at no cost. Null
    sources form one source. Repeated rows are separate documents. Reruns over
    the same rows give the same copies.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/almacen/mixing-{uuid.uuid4().hex[:12]}"
    words = F.coalesce(F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), words.alias("size")).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    solved = solve_rates(sizes, source_targets(sizes, weights)).withColumnRenamed("source", "of")
    # As texts, ids pass through pandas unchanged even where some are missing.
    id_type = sizes.schema["doc_id"].dataType
    rated = sizes.join(solved, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("doc_id").cast("string").alias("doc_id"),
        "source",
        "size",
        "source_size",
        "target",
        _rate(F.col("multiplier"), F.col("size") / F.col("mean")).alias("rate"),
        F.xxhash64("doc_id", "size").alias("order"),
        F.pmod(F.xxhash64("doc_id", "source"), F.ceil(F.col("n_docs") / ROUNDING_GROUP)).alias("part"),
    )
    mixed = rated.groupBy("source", "part").applyInPandas(
        _whole_copies, "doc_id string, source string, size long, source_size long, target double, copies int"
    )
    return mixed.withColumn("doc_id", F.col("doc_id").cast(id_type))


def taken_words(mixed: DataFrame) -> DataFrame:
    """What the mix takes of each document, in words."""
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
