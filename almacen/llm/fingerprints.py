"""Document fingerprints that tell how much of a text is still there after edits.

Context-triggered piecewise hashing: a hash that rolls over the text ends a
piece wherever it meets a condition, so the cuts depend on the few characters
around them and an edit moves only the nearest ones. Each piece gives one
character of a signature. The condition is met about once in every block size
of characters, and the block size follows the length of the text; each text
gets a second signature for twice its block size, so that texts of half or
double the length can be compared as well. The edit distance between two
signatures of one block size says how many pieces differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from almacen.llm.text_blocks import Hasher, text_blocks

WINDOW = 7
# A signature has one to two times as many characters as this, on average.
PIECES = 32
# Signature characters: consecutive letters that any font and any tool shows, past those that need escaping.
_FIRST, _LETTERS = 0x4E00, 1 << 14


def _signature(exponents: np.ndarray, hashes: Hasher, triggers: np.ndarray, offsets: np.ndarray) -> list[str]:
    """One signature for each text of a block, cut where a trigger has as many trailing zero bits as the text's exponent."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    masks = (np.uint64(1) << exponents.astype(np.uint64)) - np.uint64(1)
    cuts = (triggers & masks[row]) == 0
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    cuts[last] = True
    end = np.flatnonzero(cuts) + 1
    start = np.concatenate([[0], end[:-1]])
    letters = (_FIRST + (hashes.of(start, end) % np.uint64(_LETTERS))).astype("<u4").tobytes().decode("utf-32-le")
    bounds = np.searchsorted(end, offsets, "right")
    return [letters[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of every text: block exponent, signature, signature for twice the block size."""
    out: list[str] = []
    for block in text_blocks(texts):
        data, offsets = block.data, block.offsets
        hashes = Hasher(data)
        at = np.arange(1, len(data) + 1)
        begins = np.repeat(offsets[:-1], np.diff(offsets))
        triggers = hashes.of(np.maximum(at - WINDOW, begins), at)
        # Characters, not bytes, set the block size: texts in different scripts stay comparable.
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        length = leads[offsets[1:]] - leads[offsets[:-1]]
        exponents = np.floor(np.log2(np.maximum(length // PIECES, 1))).astype(np.int64)
        fine, coarse = (_signature(exponents + i, hashes, triggers, offsets) for i in (0, 1))
        out += [f"{e}:{a}:{b}" for e, a, b in zip(exponents.tolist(), fine, coarse)]
    return out


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column. A missing text counts as empty; equal texts have equal fingerprints."""
    return pa.array(fingerprints(texts), pa.string())


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of pieces that two fingerprints have in common, from 0 to 1.

    Equal fingerprints give 1. Signatures are compared where both texts have one
    for the same block size; texts whose lengths are too far apart for that give
    0, and a missing fingerprint gives null.
    """
    left, right = (F.split(F.col(c) if isinstance(c, str) else c, ":") for c in (a, b))
    step = left[0].cast("int") - right[0].cast("int")

    def alike(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 0.0).otherwise(1 - F.levenshtein(x, y) / longest)

    same = F.greatest(alike(left[1], right[1]), alike(left[2], right[2]))
    return (
        F.when(F.array_join(left, ":") == F.array_join(right, ":"), 1.0)
        .when(step == 0, same)
        .when(step == 1, alike(left[1], right[2]))
        .when(step == -1, alike(left[2], right[1]))
        .when(step.isNotNull(), 0.0)
    )


def compare_with(docs: DataFrame, versions: dict[str, str], text_column: str = "text") -> DataFrame:
    """Fingerprint every text and other versions of it, and tell how much of the text each version keeps.

    ``versions`` maps a name to the column that holds the other text. Text
    columns give way to ``fingerprint``, ``<name>_fingerprint`` and
    ``near_<name>``; all other columns stay. Every row is judged alone, so
    repeated rows and missing ids do no harm; missing texts count as empty.
    """
    prints = {"fingerprint": fingerprint(text_column), **{f"{name}_fingerprint": fingerprint(c) for name, c in versions.items()}}
    printed = docs.withColumns(prints).drop(text_column, *versions.values())
    return printed.withColumns({f"near_{name}": likeness("fingerprint", f"{name}_fingerprint") for name in versions})
