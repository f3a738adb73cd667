"""Collapse logged chat snapshots and render the conversations that remain.

Chat services often log a conversation again after every turn. A hash that
rolls over the turns tells which conversation is the beginning of a longer one;
anti-joins keep the longest, and the smallest id among equals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _hashed_turns(turns: DataFrame) -> DataFrame:
    """conv_id, n (position), n_turns and two rolling 64-bit hashes of the turns so far."""
    content = [F.coalesce("role", F.lit("")), F.col("role").isNull(), F.coalesce("text", F.lit("")), F.col("text").isNull()]
    digests = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(F.lit(1), *content).alias("h1"),
        F.xxhash64(F.lit(2), *content).alias("h2"),
    ).distinct()
    by_conversation = Window.partitionBy("conv_id")
    in_order = by_conversation.orderBy(F.col("turn").asc_nulls_last(), "h1", "h2")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        digests.withColumn("n", F.row_number().over(in_order))
        .withColumn("a", F.bit_xor(F.xxhash64("n", "h1")).over(so_far))
        .withColumn("b", F.bit_xor(F.xxhash64("n", "h2")).over(so_far))
        .withColumn("last", F.lead("n").over(in_order).isNull())
        .select("conv_id", "n", "a", "b", "last")
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and n_turns of the conversations that begin no longer one; of equal ones the smallest id stays."""
    hashed = _hashed_turns(turns)
    whole = hashed.where("last").groupBy("a", "b", "n").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_snapshots"))
    beginnings = hashed.where("not last").select("a", "b", "n").distinct()
    return whole.join(beginnings, ["a", "b", "n"], "left_anti").select(
        "conv_id", F.col("n").cast("bigint").alias("n_turns"), "n_snapshots"
    )


def format_conversations(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, n_snapshots and the rendered chat.

    Turns repeated word for word within a conversation count once; turns
    without a number come last, ties go by role and text. A missing role reads
    ``unknown``, a missing text is empty. Rows without an id form one
    conversation. Turn marks inside a text are broken up, so that no text can
    open or close a turn. Other columns are ignored.
    """
    turns = conversations.select(
        F.col(id_column).alias("conv_id"),
        F.col(turn_column).alias("turn"),
        F.col(role_column).alias("role"),
        F.col(text_column).alias("text"),
    )
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "kept_id")
    said = F.replace(F.coalesce("text", F.lit("")), F.lit("<|"), F.lit("< |"))
    piece = F.concat(F.lit(TURN_START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), said, F.lit(f"{TURN_END}\n"))
    rendered = (
        turns.groupBy("conv_id")
        .agg(
            F.array_sort(
                F.collect_set(F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "role", F.col("text").isNull().alias("silent"), piece.alias("piece")))
            ).alias("turns")
        )
        .select("conv_id", F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("chat"))
    )
    return rendered.join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id"))).select("conv_id", "n_turns", "n_snapshots", "chat")
