"""Byte-level BPE encoding and decoding as a tree reduction over each text.

Long texts are halved until the pieces are small, the pieces are encoded on
their own, and neighbours are joined by encoding a window around their boundary
anew. The window grows until both its ends stand where white space follows
another character: no match of the split pattern crosses such a place, so the
tokens outside the window cannot change. Decoding concatenates bytes.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1 << 16
FIRST_WINDOW = 64

_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file's content; its folder defaults to the environment variable TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as f:
        return f.read()


class ByteBpe:
    """Encoder and decoder over one vocabulary."""

    def __init__(self, vocabulary: bytes, leaf_chars: int = LEAF_CHARS):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._leaf = leaf_chars
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self._lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return self._encode_piece(text)
        middle = len(text) // 2
        left, right = text[:middle], text[middle:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def decode(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())

    def _encode_piece(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode_ordinary(text), np.int32)

    def _join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        width = FIRST_WINDOW
        while True:
            first, last = _first_cut(left, width), _last_cut(right, width)
            if first is not None and last is not None:
                break
            width *= 2
        before = self._tokens_spanning(left_ids[::-1], len(left[first:].encode()))
        after = self._tokens_spanning(right_ids, len(right[:last].encode()))
        middle = self.encode(left[first:] + right[:last]) if width <= self._leaf // 4 else self._encode_piece(left[first:] + right[:last])
        return np.concatenate([left_ids[: len(left_ids) - before], middle, right_ids[after:]])

    def _tokens_spanning(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ids make up exactly n_bytes."""
        if not n_bytes:
            return 0
        return int(np.searchsorted(np.cumsum(self._lengths[ids]), n_bytes)) + 1


def _first_cut(text: str, width: int) -> int | None:
    """The first safe cut within the last width characters; the text's start serves once the window holds it all."""
    if width >= len(text):
        return 0
    found = _SAFE_CUT.search(text, len(text) - width)
    return found.start() if found else None


def _last_cut(text: str, width: int) -> int | None:
    if width >= len(text):
        return len(text)
    found = _SAFE_CUT.search(text, 1, width)
    return found.start() if found else None


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes, leaf_chars: int) -> ByteBpe:
    return ByteBpe(vocabulary, leaf_chars)


def encoder(spark: SparkSession, vocabulary_path: str | None = None, leaf_chars: int = LEAF_CHARS):
    """Function from a text column to a column of token ids; null encodes as an empty text.

    The vocabulary, whose size is fixed, is read once and broadcast.
    """
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value, leaf_chars)
        for texts in batches:
            rows = [codec.encode(t.as_py().decode("utf-8", "replace") if t.is_valid else "") for t in texts.cast(pa.large_binary())]
            yield _lists(rows)

    return encode


def checked_encoder(spark: SparkSession, vocabulary_path: str | None = None):
    """Function from a text column to struct(token_ids, round_trip); round_trip says whether the ids decode to the very text."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("struct<token_ids:array<int>,round_trip:boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value, LEAF_CHARS)
        for texts in batches:
            rows, same = [], []
            for t in texts.cast(pa.large_binary()):
                data = t.as_py() or b""
                rows.append(codec.encode(data.decode("utf-8", "replace")))
                same.append(codec.decode(rows[-1]) == data)
            yield pa.StructArray.from_arrays([_lists(rows), pa.array(same, pa.bool_())], names=["token_ids", "round_trip"])

    return encode


def decoder(spark: SparkSession, vocabulary_path: str | None = None):
    """Function from a column of token ids to the bytes they stand for; null decodes as no bytes."""
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value, LEAF_CHARS)
        for ids in batches:
            yield pa.array([codec.decode(np.asarray(x.values)) if x.is_valid else b"" for x in ids], pa.binary())

    return decode


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(rows) + 1, np.int32)
    np.cumsum([len(r) for r in rows], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else np.zeros(0, np.int32)))


def encode_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", vocabulary_path: str | None = None
) -> DataFrame:
    """One row per input row: doc_id, its token ids, and the bytes decoded from them.

    Null and empty texts have no tokens; repeated rows are encoded one by one;
    other columns are ignored.
    """
    spark = docs.sparkSession
    encode, decode = encoder(spark, vocabulary_path), decoder(spark, vocabulary_path)
    ids = docs.select(F.col(id_column).alias("doc_id"), encode(F.col(text_column)).alias("token_ids"))
    return ids.withColumn("decoded", decode("token_ids"))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Length and digests of encoded documents: enough to compare two runs without their tokens."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
