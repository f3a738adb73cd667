"""Quality rules for web text, built around a suffix array of each document's words.

Neighbours in a suffix array share the longest common prefixes, so the repeated
stretches of a text are the runs of words that a suffix shares with a
neighbour. Their union shows how much of a text says something twice; a text is
rejected when that share, or its longest repeat, passes a limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.text_blocks import SPACE, Block, Hasher, mix, text_blocks, totals, words_of

MIN_WORDS = 50
MIN_REPEAT_WORDS = 8
MAX_COVERED_PERCENT = 30
MAX_LONGEST_PERCENT = 20
BASE_WINDOW = 3

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True

_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "covered_words",
    "longest_repeat",
)
RESULT = "struct<" + ",".join(f"{c}:bigint" for c in _COLUMNS) + ">"


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """For each suffix, the most symbols it shares with any other suffix.

    Prefix doubling sorts the suffixes; only those still equal to another take
    part in the next round. The ranks of all rounds then give the common prefix
    of neighbours, longest step first.
    """
    n = len(symbols)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    order = np.argsort(symbols, kind="stable")
    fresh = np.ones(n, bool)
    fresh[1:] = symbols[order[1:]] != symbols[order[:-1]]
    place = np.arange(n)
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, place, 0))
    levels = [rank.copy()]
    step = 1
    while True:
        shared = ~fresh
        shared[:-1] |= ~fresh[1:]
        at = np.flatnonzero(shared)  # places in the order whose suffix equals a neighbour so far
        if not len(at):
            break
        members = order[at]
        after = rank[np.minimum(members + step, n)]
        head = rank[members]
        sort = np.lexsort((after, head))
        members, after, head = members[sort], after[sort], head[sort]
        order[at] = members
        fresh[at[1:]] = (head[1:] != head[:-1]) | (after[1:] != after[:-1])
        fresh[at[0]] = True
        rank[members] = np.maximum.accumulate(np.where(fresh[at], at, 0))
        levels.append(rank.copy())
        step *= 2
    pair = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    left, right = order[pair], order[pair + 1]
    common = np.zeros(len(pair), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = np.minimum(left + common, n), np.minimum(right + common, n)
        common += (1 << k) * ((levels[k][a] == levels[k][b]) & (a < n) & (b < n))
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def _covered(length: np.ndarray, least: int) -> np.ndarray:
    """Which symbols lie in a repeated stretch of at least ``least`` symbols."""
    at = np.flatnonzero(length >= least)
    reach = np.zeros(len(length), np.int64)
    reach[at] = at + length[at]
    return np.maximum.accumulate(reach) > np.arange(len(length))


def _measure(block: Block, least: int) -> np.ndarray:
    """One column of figures for each text of a block, in the order of _COLUMNS."""
    n = len(block.offsets) - 1
    out = np.zeros((len(_COLUMNS), n), np.int64)
    if not len(block.data):
        return out
    words, hasher = words_of(block), Hasher(block.data)
    edges = np.searchsorted(words.row, np.arange(n + 1))
    out[0] = np.diff(edges)
    out[1] = totals(~SPACE[block.data] & ((block.data & 0xC0) != 0x80), block.offsets)
    out[2] = totals(_SYMBOL[block.data], block.offsets)

    breaks = np.flatnonzero(block.data == 10)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(block.data)]
    row = np.searchsorted(block.offsets, starts, "right") - 1
    ends = np.minimum(np.append(breaks, len(block.data))[np.searchsorted(breaks, starts)], block.offsets[row + 1])
    spoken = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, row = starts[spoken], ends[spoken], row[spoken]
    _, once = np.unique(hasher.of(starts, ends) ^ mix(row.astype(np.uint64)), return_index=True)
    out[3] = np.bincount(row, minlength=n) - np.bincount(row[once], minlength=n)

    # Equal words of different texts are different symbols, so no repeat crosses texts.
    length = longest_repeats(hasher.of(words.start, words.end) ^ mix(words.row.astype(np.uint64)))
    out[4] = totals(_covered(np.where(length >= BASE_WINDOW, BASE_WINDOW, 0), BASE_WINDOW), edges)
    out[5] = totals(_covered(length, least), edges)
    np.maximum.at(out[6], words.row, length)
    return out


def repetition_figures(text, min_repeat_words: int = MIN_REPEAT_WORDS):
    """Column of figures on a text: words, characters, symbols, repeated lines and repeated words."""

    @F.arrow_udf(RESULT)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_measure(block, min_repeat_words) for block in text_blocks(texts)]
            table = np.concatenate(parts, axis=1) if parts else np.zeros((len(_COLUMNS), 0), np.int64)
            yield pa.StructArray.from_arrays([pa.array(c) for c in table], names=list(_COLUMNS))

    return measure(text)


def quality_verdicts(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_repeat_words: int = MIN_REPEAT_WORDS,
    max_covered_percent: int = MAX_COVERED_PERCENT,
    max_longest_percent: int = MAX_LONGEST_PERCENT,
) -> DataFrame:
    """One row per input row with its figures, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base rules. Repeated rows
    are judged one by one; other columns are ignored. ``covered_words`` counts
    words inside repeats of at least ``min_repeat_words`` words, and
    ``longest_repeat`` is the longest repeat in words.
    """
    read = docs.select(F.col(id_column).alias("doc_id"), repetition_figures(F.col(text_column), min_repeat_words).alias("f"))
    rows = read.select("doc_id", "f.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    plain = (100 * F.col("covered_words") <= max_covered_percent * F.col("n_words")) & (
        (100 * F.col("longest_repeat") <= max_longest_percent * F.col("n_words"))
        | (F.col("longest_repeat") < min_repeat_words)
    )
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & plain)
