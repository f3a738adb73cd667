"""Exact nearest neighbours as a join of matrix blocks.

Vectors are packed into blocks and every query block meets every candidate
block. A product of 8-bit codes gives all distances of such a tile at once,
each with a bound on its quantisation error. Only pairs that can still be among
the nearest are computed again in double precision, and each tile's best are
merged across tiles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST = 10
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
GROUP_BLOCKS = 8
_LEVELS = 127

_BLOCK = "dim int, ids binary, codes binary, scales binary, slack binary, vectors binary"


def _pack(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A block as a row: its vectors, their 8-bit codes and scales, and what the codes leave out."""
    exact = vectors.astype(np.float64)
    scales = np.abs(exact).max(axis=1) / _LEVELS
    codes = np.rint(exact / scales[:, None]).astype(np.int8)
    slack = np.sqrt(((exact - codes * scales[:, None]) ** 2).sum(axis=1))
    return {
        "dim": vectors.shape[1],
        "ids": ids.astype(np.int64).tobytes(),
        "codes": codes.tobytes(),
        "scales": scales.tobytes(),
        "slack": slack.tobytes(),
        "vectors": vectors.tobytes(),
    }


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at most size usable vectors of one length; the rest of a task's rows make the last blocks."""
    waiting: dict[int, list] = {}
    schema = pa.schema([("dim", pa.int32()), *((c, pa.binary()) for c in ("ids", "codes", "scales", "slack", "vectors"))])

    def emit(dim: int) -> pa.RecordBatch:
        ids, vectors = zip(*waiting.pop(dim))
        return pa.RecordBatch.from_pylist([_pack(np.concatenate(ids), np.concatenate(vectors))], schema)

    for batch in batches:
        ids = np.asarray(batch.column(0).fill_null(-1))
        column = batch.column(1)
        lengths = np.asarray(column.value_lengths().fill_null(0)).astype(np.int64)
        values = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan), np.float64)
        starts = np.concatenate([[0], np.cumsum(lengths)])
        known = np.asarray(batch.column(0).is_valid())
        for dim in np.unique(lengths[lengths > 0]).tolist():
            rows = np.flatnonzero((lengths == dim) & known)
            vectors = values[starts[rows][:, None] + np.arange(dim)]
            usable = np.isfinite(vectors).all(axis=1) & (vectors != 0).any(axis=1)
            rows, vectors = rows[usable], vectors[usable]
            for at in range(0, len(rows), size):
                waiting.setdefault(dim, []).append((ids[rows[at : at + size]], vectors[at : at + size]))
                if sum(len(i) for i, _ in waiting[dim]) >= size:
                    yield emit(dim)
    for dim in list(waiting):
        yield emit(dim)


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    ids = np.frombuffer(row["ids"], np.int64)
    shape = (len(ids), row["dim"])
    return (
        ids,
        np.frombuffer(row["codes"], np.int8).reshape(shape).astype(np.float32),
        np.frombuffer(row["scales"], np.float64),
        np.frombuffer(row["slack"], np.float64),
        np.frombuffer(row["vectors"], np.float64).reshape(shape),
    )


def _nearest_in_tile(queries: dict, candidates: dict, k: int) -> pd.DataFrame:
    """The k nearest candidates of each query within one tile."""
    q_ids, q_codes, q_scale, q_slack, q_exact = _unpack(queries)
    c_ids, c_codes, c_scale, c_slack, c_exact = _unpack(candidates)
    # Sums of products of 8-bit codes stay exact in single precision up to about 1,000 dimensions; the slack
    # below covers the rounding of longer ones.
    product = (q_codes @ c_codes.T).astype(np.float64) * q_scale[:, None] * c_scale
    q_norm = (q_codes.astype(np.float64) ** 2).sum(axis=1) * q_scale**2
    c_norm = (c_codes.astype(np.float64) ** 2).sum(axis=1) * c_scale**2
    rounding = 1e-6 * np.sqrt(np.add.outer(q_norm, c_norm))
    coarse = np.sqrt(np.maximum(np.add.outer(q_norm, c_norm) - 2 * product, 0))
    unsure = np.add.outer(q_slack, c_slack) + 1e3 * rounding
    coarse[q_ids[:, None] == c_ids] = np.inf
    most = min(k, len(c_ids)) - 1
    limit = np.partition(coarse + unsure, most, axis=1)[:, most]
    row, col = np.nonzero((coarse - unsure <= limit[:, None]) & np.isfinite(coarse))
    score = np.empty(len(row))
    for at in range(0, len(row), 1 << 15):
        part = slice(at, at + (1 << 15))
        score[part] = np.sqrt(((q_exact[row[part]] - c_exact[col[part]]) ** 2).sum(axis=1))
    order = np.lexsort((c_ids[col], score, row))
    row, col, score = row[order], col[order], score[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    best = rank < k
    # Queries may share an id; their vectors tell them apart.
    key = np.array([int.from_bytes(hashlib.blake2b(v.tobytes(), digest_size=8).digest(), "little", signed=True) for v in q_exact], np.int64)
    return pd.DataFrame({"query_id": q_ids[row[best]], "query_key": key[row[best]], "vec_id": c_ids[col[best]], "score": score[best]})


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NEAREST,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    query_block: int = QUERY_BLOCK,
    candidate_block: int = CANDIDATE_BLOCK,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the k candidates at the smallest Euclidean distance.

    Ties go to the smaller id. A row is no candidate of a query with its id.
    Vectors that are null, empty, all zero, or hold a null or non-finite
    component take no part, nor do rows without an id; vectors are compared
    with those of their own length. Repeated rows count as separate candidates.
    Equal queries are answered once; queries with one id but different vectors
    have k candidates each.
    """

    def chosen(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))

    def packed(rows: DataFrame, size: int) -> DataFrame:
        return rows.mapInArrow(lambda batches: _blocks(batches, size), _BLOCK)

    # Each candidate block goes to one group; only the far fewer query blocks are repeated, once for each group.
    n_groups = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(vectors.count() / (candidate_block * GROUP_BLOCKS)))
    groups = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    few = max(1, math.ceil(queries.count() / query_block))
    asked = packed(chosen(queries).distinct().coalesce(few), query_block).select(F.struct("*").alias("q"), F.col("dim").alias("q_dim"), groups.alias("q_group"))
    held = packed(chosen(vectors), candidate_block).select(
        F.struct("*").alias("c"), F.col("dim").alias("c_dim"), F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(n_groups)).cast("int").alias("c_group")
    )

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q, c = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                yield pa.RecordBatch.from_pandas(_nearest_in_tile(q, c, k), preserve_index=False)

    found = held.join(asked, (F.col("c_dim") == F.col("q_dim")) & (F.col("c_group") == F.col("q_group"))).select("q", "c").mapInArrow(tiles, "query_id long, query_key long, vec_id long, score double")
    nearest_first = Window.partitionBy("query_id", "query_key").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
