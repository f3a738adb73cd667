"""Remove long passages that occur more than once in a collection of texts.

Whether a stretch of bytes occurs twice shows in the order of all suffixes:
equal beginnings stand side by side. The order is built column by column. Each
round puts one more byte in front of every text, which yields the new order
and the common prefixes from the last ones by a single stable sort.

To spread the work, texts are first cut at anchors: the smallest hash among the
short stretches within a window. Equal windows have equal anchors at the same
place, so only windows around equal anchors need to be ordered together, and
columns can be counted from the anchor.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.text_blocks import Block, Hasher, text_blocks, words_of
from almacen.session import checkpoint_dir

MIN_REPEAT_BYTES = 400
ANCHOR_BYTES = 64
GROUP_ROWS = 1024

_BATCH_ROWS = 1 << 14
_PLACE_BITS = np.uint64(30)
_NO_TEXT = 0xFF  # occurs in no UTF-8 text and in no word code
_WORD_BYTES = 8
_WORD_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchored_runs(block: Block, least: int) -> dict[str, np.ndarray]:
    """Runs of windows of ``least`` bytes that share an anchor, with hashes of the anchor and of all the run covers.

    start is the first window's place in its text, n the number of windows, and
    lead how far the anchor stands behind the first window's start.
    """
    names = ("row", "anchor", "cover", "start", "n", "lead")
    n_windows = len(block.data) - least + 1
    if n_windows <= 0:
        return {name: np.zeros(0, np.int64) for name in names}
    hasher, short = Hasher(block.data), min(ANCHOR_BYTES, least)
    begin = np.arange(len(block.data) - short + 1)
    hashes = hasher.of(begin, begin + short)
    # Ties go to the first: the place fills the lowest bits.
    marked = (hashes >> _PLACE_BITS << _PLACE_BITS) | begin.astype(np.uint64)
    anchor = (_smallest(marked, least - short + 1) & np.uint64((1 << 30) - 1)).astype(np.int64)
    row = np.searchsorted(block.offsets, begin[:n_windows], "right") - 1
    fits = begin[:n_windows] + least <= block.offsets[row + 1]
    at, row, anchor = np.flatnonzero(fits), row[fits], anchor[fits]
    fresh = np.ones(len(at), bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(fresh)
    n = np.diff(np.append(first, len(at)))
    start, row, anchor = at[first], row[first], anchor[first]
    cover = hasher.of(start, start + n - 1 + least)
    found = (row, hashes[anchor].view(np.int64), cover.view(np.int64), start - block.offsets[row], n, anchor - start)
    return dict(zip(names, found))


def repeated_windows(group: np.ndarray, symbols: np.ndarray, least: int, n_windows: int) -> np.ndarray:
    """Which windows of each row equal the same window of another row in its group.

    ``symbols`` holds one column of bytes per line, for rows sorted by group.
    Columns are read from the last to the first. ``order`` sorts the rows by
    what follows, and ``common[i]`` is how much rows i - 1 and i of that order
    share; the bytes in front of an order are its Burrows-Wheeler transform.
    """
    n = len(group)
    order = np.arange(n)
    common = np.zeros(n + 1, np.int32)
    found = np.zeros((n_windows, n), bool)
    for column in range(len(symbols) - 1, -1, -1):
        # The order never leaves a group, so group[i] also belongs to the i-th row of the order.
        key = (group << 8) | symbols[column][order]
        same = key[1:] == key[:-1]
        if (key[1:] < key[:-1]).any():
            sort = np.argsort(key, kind="stable")
            key = key[sort]
            same = key[1:] == key[:-1]
            pair = np.flatnonzero(same)
            between = np.empty(2 * len(pair), np.int64)
            between[::2], between[1::2] = sort[pair] + 1, sort[pair + 1] + 1
            shared = np.zeros(n + 1, np.int32)
            if len(pair):
                shared[pair + 1] = np.minimum.reduceat(common, between)[::2] + 1
            order, common = order[sort], shared
        else:
            common[1:n] = np.where(same, common[1:n] + 1, 0)
        if column < n_windows:
            twin = np.flatnonzero(common[1:n] >= least)
            found[column, order[twin]] = True
            found[column, order[twin + 1]] = True
    return found.T


def _aligned(lead: np.ndarray, texts: pa.Array, least: int) -> np.ndarray:
    """Texts as columns of bytes with all anchors in one column."""
    before = least - min(ANCHOR_BYTES, least)
    table = np.full((len(texts), before + least), _NO_TEXT, np.uint8)
    for line, at, text in zip(table, (before - lead).tolist(), texts):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        line[at : at + len(data)] = data
    return np.ascontiguousarray(table.T)


_RUN = "a bigint, b bigint, anchor bigint, cover bigint, start int, n int, lead int"
_SPAN = "a bigint, b bigint, first int, last int"


def _as_batch(columns: dict[str, np.ndarray], ints: tuple[str, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int32() if k in ints else pa.int64()) for k, v in columns.items()})


def _runs(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.asarray(batch.column(i)) for i in range(2))
            for block in text_blocks(batch.column(2)):
                found = anchored_runs(block, least)
                row = found.pop("row") + block.first
                yield _as_batch({"a": a[row], "b": b[row], **found}, ("start", "n", "lead"))

    return run


def _cut(least: int):
    """The text under each wanted run, from rows of a text and its wanted runs."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, text, wanted = (batch.column(i) for i in range(4))
            per_row = np.asarray(wanted.value_lengths())
            row = np.repeat(np.arange(len(per_row)), per_row)
            runs = wanted.flatten()
            start, n = np.asarray(runs.field("start")), np.asarray(runs.field("n"))
            held = [t.as_buffer() for t in text.cast(pa.large_binary())]
            for at in range(0, len(row), _BATCH_ROWS):
                part = slice(at, at + _BATCH_ROWS)
                pieces = [held[r][s : s + k - 1 + least].to_pybytes() for r, s, k in zip(row[part].tolist(), start[part].tolist(), n[part].tolist())]
                fields = {name: runs.field(name)[part] for name in ("anchor", "alone", "crowded", "start", "n", "lead")}
                taken = pa.array(row[part])
                yield pa.RecordBatch.from_pydict({"a": a.take(taken), "b": b.take(taken), **fields, "piece": pa.array(pieces, pa.binary())})

    return cut


def _ordered(least: int):
    """Repeated windows of the runs that stand alone, from rows sorted by anchor."""

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        a, b, anchor, start, n, lead = (np.asarray(batch.column(c)) for c in ("a", "b", "anchor", "start", "n", "lead"))
        group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
        before = least - min(ANCHOR_BYTES, least)
        found = repeated_windows(group, _aligned(lead, batch.column("piece"), least), least, before + 1)
        found &= batch.column("alone").to_numpy(zero_copy_only=False)[:, None]
        # Columns outside a run hold no text, in which rows would agree as well.
        place = np.arange(before + 1) - (before - lead)[:, None]
        found &= (place >= 0) & (place < n[:, None])
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, first = np.nonzero(edge == 1)
        last = np.nonzero(edge == -1)[1] - 1
        shift = start[row] - (before - lead[row])
        return _as_batch({"a": a[row], "b": b[row], "first": first + shift, "last": last + shift}, ("first", "last"))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(w.num_rows for w in waiting) < _BATCH_ROWS:
                continue
            rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
            anchor = np.asarray(rows.column("anchor"))
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole:
                yield spans(rows[:whole])
            waiting = [rows[whole:]]
        if sum(w.num_rows for w in waiting):
            yield spans(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])

    return order


def _hashed_windows(least: int):
    """A hash for every window of a run."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, anchor, start, n = (np.asarray(batch.column(c)) for c in ("a", "b", "anchor", "start", "n"))
            weight = np.where(batch.column("alone").to_numpy(zero_copy_only=False), 1, 2)
            for block in text_blocks(batch.column("piece")):
                rows = np.arange(len(block.offsets) - 1)
                row = np.repeat(rows, n[rows + block.first])
                nth = np.arange(len(row)) - np.searchsorted(row, row)
                at = block.offsets[row] + nth
                window = Hasher(block.data).of(at, at + least).view(np.int64)
                row = row + block.first
                yield _as_batch({"a": a[row], "b": b[row], "anchor": anchor[row], "window": window, "at": start[row] + nth, "weight": weight[row]}, ("at", "weight"))

    return hashed


def repeated_spans(texts: DataFrame, folder: str, least: int = MIN_REPEAT_BYTES, group_rows: int = GROUP_ROWS) -> DataFrame:
    """a, b, first, last: the starts of windows that occur elsewhere too, for texts keyed by a and b.

    Runs with equal text are counted, not compared. Where an anchor has more
    than group_rows different surroundings, its windows are counted by hash
    instead of ordered, so that no task has to hold them together.
    """
    spark = texts.sparkSession

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    runs = kept(texts.where(F.octet_length("text") >= least).select("a", "b", "text").mapInArrow(_runs(least), _RUN), "runs")
    place = F.struct("a", "b", "start", "n", "lead")
    covers = runs.groupBy("anchor", "cover").agg(F.min(place).alias("at"), F.count("*").alias("copies"))
    covers = kept(covers.select("anchor", "cover", "at.*", (F.col("copies") == 1).alias("alone")), "covers")

    again = covers.where("not alone").select("anchor", "cover")
    whole = runs.join(again, ["anchor", "cover"], "left_semi").select("a", "b", F.col("start").alias("first"), (F.col("start") + F.col("n") - 1).alias("last"))

    varied = covers.groupBy("anchor").agg(F.count("*").alias("rows"), F.bool_or("alone").alias("open")).where("rows > 1 and open")
    compared = covers.join(varied.select("anchor", (F.col("rows") > group_rows).alias("crowded")), "anchor")
    wanted = compared.groupBy("a", "b").agg(F.collect_list(F.struct("anchor", "alone", "crowded", "start", "n", "lead")).alias("wanted"))
    read = texts.join(wanted, ["a", "b"]).select("a", "b", "text", "wanted")
    pieces = kept(read.mapInArrow(_cut(least), "a bigint, b bigint, anchor bigint, alone boolean, crowded boolean, start int, n int, lead int, piece binary"), "pieces")

    ordered = pieces.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_ordered(least), _SPAN)
    windows = pieces.where("crowded").mapInArrow(_hashed_windows(least), "a bigint, b bigint, anchor bigint, window bigint, at int, weight int")
    shared = windows.groupBy("anchor", "window").agg(F.sum("weight").alias("times")).where("times > 1").drop("times")
    counted = windows.where("weight = 1").join(shared, ["anchor", "window"], "left_semi").select("a", "b", F.col("at").alias("first"), F.col("at").alias("last"))
    return kept(whole.unionByName(ordered).unionByName(counted), "spans")


def _word_codes(text: str):
    """Each text as the hashes of its words, so that a number of words is a number of bytes."""

    @F.arrow_udf("binary")
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.large_binary())]
            for block in text_blocks(texts):
                words, n = words_of(block), len(block.offsets) - 1
                codes = Hasher(block.data).of(words.start, words.end) & _WORD_BITS
                ends = np.searchsorted(words.row, np.arange(n + 1)) * _WORD_BYTES
                parts.append(pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(codes)]))
            yield pa.concat_arrays(parts).cast(pa.binary())

    return code(text)


def repeated_word_spans(texts: DataFrame, folder: str, min_words: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """a, b, first, last: like repeated_spans, for windows of min_words words and counted in words."""
    spans = repeated_spans(texts.withColumn("text", _word_codes("text")), folder, min_words * _WORD_BYTES, group_rows)
    # Only windows that begin with a word count.
    first, last = F.ceil(F.col("first") / _WORD_BYTES).cast("int"), F.floor(F.col("last") / _WORD_BYTES).cast("int")
    return spans.select("a", "b", first.alias("first"), last.alias("last")).where("first <= last")


def _without(least: int, min_words: int | None):
    def mark(change: np.ndarray, data: bytes, spans: pa.StructArray) -> None:
        """Add 1 where a repeated stretch begins and take 1 off where it ends."""
        first, last = np.asarray(spans.field("first")), np.asarray(spans.field("last"))
        if min_words is None:
            begin, end = first, last + least
        else:
            in_words = spans.field("in_words").to_numpy(zero_copy_only=False)
            begin, end = first[~in_words], last[~in_words] + least
            if in_words.any():
                words = words_of(Block(0, np.frombuffer(data, np.uint8), np.array([0, len(data)])))
                begin = np.append(begin, words.start[first[in_words]])
                end = np.append(end, words.end[last[in_words] + min_words - 1])
        np.add.at(change, begin, 1)
        np.add.at(change, end, -1)

    @F.arrow_udf("struct<n_removed:bigint,n_spans:bigint,kept:binary>")
    def strip(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            removed, n_spans, kept = [], [], []
            for text, held in zip(texts.cast(pa.large_binary()), spans):
                data = text.as_py()
                if held.is_valid:
                    change = np.zeros(len(data) + 1, np.int32)
                    mark(change, data, held.values)
                    gone = np.cumsum(change[:-1]) > 0
                    removed.append(int(gone.sum()))
                    n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                    kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
                else:
                    removed.append(0)
                    n_spans.append(0)
                    kept.append(data)
            columns = [pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.StructArray.from_arrays(columns, names=["n_removed", "n_spans", "kept"])

    return strip


def remove_repeats(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_bytes: int = MIN_REPEAT_BYTES,
    group_rows: int = GROUP_ROWS,
    min_words: int | None = None,
) -> DataFrame:
    """docs with n_bytes, n_removed, n_spans and kept, the UTF-8 bytes that remain of each text.

    A byte goes if a stretch of min_bytes around it also starts anywhere else,
    in the same text or another; all occurrences go, the first included. With
    min_words, so do stretches of that many words that occur again, however few
    bytes they have and whatever space stands between their words. Null texts
    are empty. Repeated rows repeat each other's text, so long ones are
    emptied. Columns of these four names are replaced, all others are kept.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/almacen/repeated-text-{uuid.uuid4().hex[:12]}"
    keys = [F.xxhash64(F.lit(i), id_column, text_column) for i in (1, 2)]
    texts = docs.select(keys[0].alias("a"), keys[1].alias("b"), F.col(text_column).alias("text"))
    found, span = repeated_spans(texts, folder, min_bytes, group_rows), ["first", "last"]
    if min_words is not None:
        in_words = repeated_word_spans(texts, f"{folder}/words", min_words, group_rows)
        found, span = found.withColumn("in_words", F.lit(False)).unionByName(in_words.withColumn("in_words", F.lit(True))), [*span, "in_words"]
    spans = found.groupBy("a", "b").agg(F.collect_list(F.struct(*span)).alias("spans"))
    own = docs.select(F.struct("*").alias("doc"), keys[0].alias("a"), keys[1].alias("b"))
    text = F.coalesce(F.col("doc").getField(text_column), F.lit(""))
    result = own.join(spans, ["a", "b"], "left").select("doc", F.octet_length(text).cast("bigint").alias("n_bytes"), _without(min_bytes, min_words)(text, "spans").alias("r"))
    others = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    return result.select(*others, "n_bytes", "r.*")
