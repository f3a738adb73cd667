"""Phrases whose words keep company: frequent phrases of up to four words, scored against their parts.

Counting follows the stripes pattern. Every prefix of up to three words keys a
counter of the words that follow it; counters are merged element by element. A
phrase is one element, its count the phrase's frequency. A task first counts its
own texts, so a common phrase leaves it once and not once for each occurrence,
and the elements of one stripe are dealt out over all shards, since a common
prefix is followed by much of the vocabulary. Everything after the counting works
on phrases that reach the minimum frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.llm.text_blocks import Hasher, joined_sums, mix, text_blocks
from almacen.session import new_run_dir

MAX_WORDS = 4
MIN_FREQUENCY = 30
PER_LANGUAGE = 2000
SCALE = 2_000_000
# A phrase gives way to a longer one that has at least this share of its occurrences.
SUBSUMED_PERCENT = 80
UNKNOWN = "und"

# Bytes of text that a task counts at a time, and bytes of text whose phrases make one shard.
FLUSH_BYTES = 4 << 20
# Bytes of elements that a task of a further round merges before it deals them out again.
REDEAL_BYTES = 64 << 20
SHARD_BYTES = 2 << 20
# Shards that stripes are dealt out to at once. More of them are reached in several rounds.
FAN_OUT = 1 << 14

_GAP, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _GAP
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

# An element's key is its language, a line feed and its words; neither line feeds nor tabs occur in words.
_ELEMENT = pa.schema([("key", pa.large_binary()), ("count", pa.int64())])
_STRIPES = "shard int, size bigint, stripes binary"
_CODEC = pa.Codec("zstd", 1)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Lower-cased words of all texts, the row of each, and whether it follows the word before it within a piece."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = _LOWER[np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]]] if held is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    kind = _KIND[data]
    solid = kind == 0
    opens = np.zeros(len(data) + 1, bool)
    opens[offsets] = True
    begins = solid.copy()
    begins[1:] &= ~solid[:-1] | opens[1:-1]
    start = np.flatnonzero(begins)
    ends = np.append(np.cumsum(solid)[start[1:] - 1], solid.sum()) if len(start) else np.zeros(0, np.int64)
    packed = np.concatenate([[0], ends]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(packed), pa.py_buffer(data[solid])])
    breaks = np.cumsum((kind == _BREAK) | opens[:-1])[start]
    joined = np.zeros(len(start), bool)
    joined[1:] = breaks[1:] == breaks[:-1]
    return words, np.searchsorted(offsets, start, "right") - 1, joined


def _sums(texts: pa.Array) -> np.ndarray:
    """What the hash of each text is mixed from."""
    found = [np.zeros(0, np.uint64)]
    for block in text_blocks(texts):
        found.append(Hasher(block.data).sums(block.offsets[:-1], block.offsets[1:]))
    return np.concatenate(found)


def _stripes(texts: pa.Array, langs: pa.Array) -> tuple[pa.Table, np.ndarray]:
    """Elements of the stripes of all texts, and for each language the number of its words; and the sums of all keys."""
    words, row, joined = _words(texts)
    if not len(words):
        return _ELEMENT.empty_table(), np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    word, vocabulary = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    lang = langs.dictionary_encode()
    # The prefix of a first word is its language. A longer prefix goes by its number among all of its length.
    at, prefix = np.arange(len(word)), lang.indices.to_numpy().astype(np.int64)[row]
    keys = pc.binary_join_element_wise(lang.dictionary.cast(pa.large_binary()), _binary(b""), _binary(b"\n"))
    found = [pa.table([keys, pa.array(np.bincount(prefix, minlength=len(keys)))], schema=_ELEMENT)]
    # Phrases overlap, so their sums are put together from those of their words.
    sums, word_sums, gap = _sums(keys), _sums(vocabulary), _sums(pa.array([b" "]))
    all_sums = [sums]
    del words, row, coded
    for n in range(1, MAX_WORDS + 1):
        if n > 1:
            follows = at + 1 < len(word)
            follows[follows] = joined[at[follows] + 1]
            at, prefix = at[follows] + 1, prefix[follows]
        pairs, prefix, count = np.unique(prefix * len(vocabulary) + word[at], return_inverse=True, return_counts=True)
        before, last = pairs // len(vocabulary), pairs % len(vocabulary)
        added = word_sums if n == 1 else joined_sums(gap, np.ones(1, np.int64), word_sums)
        sums = joined_sums(sums[before], pc.binary_length(keys).to_numpy()[before], added[last])
        keys = pc.binary_join_element_wise(keys.take(pa.array(before)), vocabulary.take(pa.array(last)), _binary(b" " if n > 1 else b""))
        found.append(pa.table([keys, pa.array(count)], schema=_ELEMENT))
        all_sums.append(sums)
    return pa.concat_tables(found), np.concatenate(all_sums)


def _binary(value: bytes) -> pa.Scalar:
    return pa.scalar(value, pa.large_binary())


def _merged(parts: list[pa.Table]) -> pa.Table:
    """Stripes merged element by element. Empties the list, so that its tables don't stay beside their copy."""
    whole = pa.concat_tables(parts).combine_chunks()
    parts.clear()
    if not len(whole):
        return whole
    keys = whole["key"].combine_chunks().dictionary_encode()
    count = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(count, keys.indices.to_numpy(), whole["count"].to_numpy())
    return pa.table([keys.dictionary, pa.array(count)], schema=_ELEMENT)


def _packed(length: np.ndarray, count: np.ndarray, keys: memoryview) -> bytes:
    """Lengths of keys, their counts and the keys. Numbers are small, so they shrink most with their equal bytes side by side."""
    numbers = np.concatenate([length, count]).view(np.uint8).reshape(-1, 8).T
    return b"".join([len(length).to_bytes(8, "little"), numbers.tobytes(), keys])


def _unpacked(batch: pa.RecordBatch) -> pa.Table:
    """The elements of all rows."""
    lengths, counts, keys = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)], []
    for size, blob in zip(batch.column("size").to_pylist(), batch.column("stripes")):
        held = memoryview(_CODEC.decompress(blob.as_buffer(), size))
        n = int.from_bytes(held[:8], "little")
        numbers = np.ascontiguousarray(np.frombuffer(held, np.uint8, 16 * n, 8).reshape(8, -1).T).view(np.int64).ravel()
        lengths.append(numbers[:n])
        counts.append(numbers[n:])
        keys.append(held[8 + 16 * n :])
    count, ends = np.concatenate(counts), np.cumsum(np.concatenate(lengths))
    return pa.table([pa.Array.from_buffers(pa.large_binary(), len(count), [None, pa.py_buffer(ends), pa.py_buffer(b"".join(keys))]), pa.array(count)], schema=_ELEMENT)


def _deal(elements: pa.Table, sums: np.ndarray, shards: int) -> Iterator[pa.RecordBatch]:
    """Rows of stripes by shard: every element goes to the shard its hash names, wherever it was counted."""
    if not len(elements):
        return
    # The leading bits decide, so that a shard of one round is divided by the next.
    shard = (mix(sums) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    # Numbers of 16 bits are sorted without comparisons.
    order = np.argsort(shard.astype(np.uint16 if shards <= 1 << 16 else np.uint32), kind="stable")
    filled, first = np.unique(shard[order], return_index=True)
    elements = elements.take(pa.array(order)).combine_chunks()
    keys, count, edges = elements["key"].chunk(0), elements["count"].to_numpy(), [*first.tolist(), len(shard)]
    ends, data = np.frombuffer(keys.buffers()[1], np.int64)[: len(keys) + 1], memoryview(keys.buffers()[2])
    length = np.diff(ends)
    sizes, blobs = [], []
    for a, b in zip(edges, edges[1:]):
        held = _packed(length[a:b], count[a:b], data[ends[a] : ends[b]])
        sizes.append(len(held))
        blobs.append(_CODEC.compress(held, asbytes=True))
    yield pa.record_batch([pa.array(filled.astype(np.int32)), pa.array(sizes, pa.int64()), pa.array(blobs, pa.binary())], ["shard", "size", "stripes"])


def _count_texts(shards: int):
    """Batches of (lang, text) to rows of stripes by shard."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").cast(pa.large_string())
            texts = batch.column("text").cast(pa.large_binary())
            for block in text_blocks(texts, FLUSH_BYTES):
                n = len(block.offsets) - 1
                yield from _deal(*_stripes(texts.slice(block.first, n), langs.slice(block.first, n)), shards)

    return count


def _deal_again(shards: int):
    """Rows of stripes to rows with a finer division."""

    def dealt(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        elements = _merged(held).combine_chunks()
        if len(elements):
            yield from _deal(elements, _sums(elements["key"].chunk(0)), shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(_unpacked(batch))
            if sum(t.nbytes for t in held) > REDEAL_BYTES:
                yield from dealt(held)
                held = []
        if held:
            yield from dealt(held)

    return deal


def _merge_shard(min_frequency: int):
    """All stripes of a shard to the elements that reach the frequency."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [_unpacked(batch) for batch in batches]
        if parts:
            total = _merged(parts)
            kept = total.filter(pc.greater_equal(total["count"], min_frequency))
            yield from kept.cast(pa.schema([("key", pa.binary()), ("count", pa.int64())])).combine_chunks().to_batches()

    return merge


def _rounds(shards: int, fan_out: int) -> list[int]:
    """How many shards each round deals out to: evenly more from round to round, since a round has a task for each shard of the last."""
    n = 1
    while fan_out**n < shards:
        n += 1
    return [*(math.ceil(shards ** (i / n)) for i in range(1, n)), shards]


def count_phrases(
    docs: DataFrame,
    min_frequency: int = MIN_FREQUENCY,
    text_column: str = "text",
    lang_column: str = "lang",
    shard_bytes: int = SHARD_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Phrases of up to four words that occur min_frequency times in a language: lang, phrase, words, count.

    The empty phrase, of 0 words, counts all words of a language. The table is
    written under the checkpoint folder.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit(UNKNOWN)).alias("lang"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // shard_bytes) + 1
    rounds = _rounds(shards, fan_out)
    stripes = texts.mapInArrow(_count_texts(rounds[0]), _STRIPES)
    for before, after in zip(rounds, rounds[1:]):
        stripes = stripes.repartitionById(before, "shard").mapInArrow(_deal_again(after), _STRIPES)
    whole = stripes.repartitionById(shards, "shard").mapInArrow(_merge_shard(min_frequency), "key binary, count bigint")
    key = F.col("key").cast("string")
    phrase = F.substring_index(key, "\n", -1)
    words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    folder = new_run_dir(spark, "phrases")
    lang = F.substring(key, F.lit(1), F.length(key) - F.length(phrase) - 1)
    whole.select(lang.alias("lang"), phrase.alias("phrase"), words.alias("words"), "count").write.parquet(folder)
    return spark.read.parquet(folder)


def collocations(
    docs: DataFrame,
    min_frequency: int = MIN_FREQUENCY,
    per_language: int = PER_LANGUAGE,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """The phrases of each language that most often stand together rather than apart.

    Text is lower-cased (A-Z only) and cut into pieces at punctuation and line
    breaks; phrases never cross pieces. Each phrase of 2 to 4 words is cut in
    two where its parts make the weakest case for it: a counts the phrase, l and
    r the parts, and score is 2,000,000 a / (l + r), rounded down. Phrases that
    mostly occur inside one longer phrase are left out. n counts the language's
    words. Returns ``lang, rank, phrase, a, l, r, n, score``.

    A missing text counts as empty, a missing language as ``und``; repeated rows
    count as often as they occur; other columns are ignored. Empty tables give no rows.
    """
    counted = count_phrases(docs, min_frequency, text_column, lang_column)
    spoken = counted.where("words = 0").select("lang", F.col("count").alias("n"))
    phrases = counted.where("words > 0").select("lang", "phrase", "words", F.col("count").alias("a"))

    # One word more at either end is enough: whatever lies between a phrase and a longer one is at least as frequent.
    word = F.split("phrase", " ")
    inner = F.explode(F.array(F.slice(word, 1, F.col("words") - 1), F.slice(word, F.lit(2), F.col("words") - 1)))
    longer = phrases.where("words > 2").select("lang", "a", inner.alias("part"))
    extended = longer.groupBy("lang", F.array_join("part", " ").alias("phrase")).agg(F.max("a").alias("longest"))
    candidates = phrases.where("words > 1").join(extended, ["lang", "phrase"], "left")
    standing = candidates.where(f"longest is null or 100 * longest < {SUBSUMED_PERCENT} * a")

    cuts = standing.select("lang", "phrase", "a", word.alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    halves = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("tail"),
    )
    part = lambda name, count: phrases.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    scored = halves.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
    score = F.expr(f"(cast({SCALE} as decimal(7,0)) * cast(a as decimal(19,0))) div (cast(l as decimal(19,0)) + r)")
    weakest = scored.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best).cast("bigint"))
    return ranked.where(F.col("rank") <= per_language).join(spoken, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
