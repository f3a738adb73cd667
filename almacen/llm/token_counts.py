"""Token counts that follow edits without encoding whole texts again.

A text is kept as segments that no match of the split pattern crosses, under a
tree whose nodes hold the characters and tokens below them. An edit finds its
segments through the tree, encodes only those and as much of their neighbours
as the change can reach, and updates the sums on the way to the root.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almacen.llm.byte_bpe import LEAF_CHARS, ByteBpe, _codec, read_vocabulary

SEGMENT_CHARS = 1024

_CUT = re.compile(r"(?<=\S)[ \n]")


class Edit(NamedTuple):
    """Replace length characters from start (0-based) by new text; places count in the text before any edit."""

    start: int
    length: int
    new: str


class TokenTree:
    """Segments of a text under a tree of sums; node 1 is the root, node i has children 2i and 2i+1."""

    def __init__(self, codec: ByteBpe, text: str, segment_chars: int = SEGMENT_CHARS):
        self._codec, self._text = codec, text
        starts = [0]
        while (found := _CUT.search(text, starts[-1] + segment_chars)) is not None:
            starts.append(found.start())
        self._segments = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])]
        self._width = 1 << (len(self._segments) - 1).bit_length()
        self.encoded_chars = 0
        self._sums = np.zeros((2 * self._width, 2), np.int64)
        for i, segment in enumerate(self._segments):
            self._sums[self._width + i] = len(segment), self._count(segment)
        for node in range(self._width - 1, 0, -1):
            self._sums[node] = self._sums[2 * node] + self._sums[2 * node + 1]
        self.encoded_chars = 0

    @property
    def n_tokens(self) -> int:
        return int(self._sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self._segments)

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self._codec.encode(text)) if text else 0

    def _find(self, place: int) -> tuple[int, int]:
        """The segment that holds the character at place, and where it stands there; the end belongs to the last."""
        if place >= self._sums[1, 0]:
            last = len(self._segments) - 1
            return last, len(self._segments[last])
        node = 1
        while node < self._width:
            node *= 2
            if place >= self._sums[node, 0]:
                place -= int(self._sums[node, 0])
                node += 1
        return node - self._width, place

    def _set(self, segment: int, text: str, tokens: int) -> None:
        self._segments[segment] = text
        node = self._width + segment
        change = np.array([len(text), tokens]) - self._sums[node]
        while node:
            self._sums[node] += change
            node //= 2

    def apply(self, edit: Edit) -> None:
        """Apply an edit whose places count in the present text."""
        total = int(self._sums[1, 0])
        start = min(max(edit.start, 0), total)
        end = min(start + max(edit.length, 0), total)
        first, head = self._find(start)
        last, tail = self._find(end)
        changed = self._segments[first][:head] + edit.new + self._segments[last][tail:]
        # A boundary stays one only between a character and a space or line feed after it.
        while first and not _CUT.match(self._last_char(first) + changed, 1):
            first -= 1
            changed = self._segments[first] + changed
        while last < len(self._segments) - 1 and (not changed or changed[-1].isspace() or not self._segments[last + 1]):
            last += 1
            changed += self._segments[last]
        self._set(first, changed, self._count(changed))
        for emptied in range(first + 1, last + 1):
            self._set(emptied, "", 0)

    def _last_char(self, segment: int) -> str:
        """The character before a segment; a space, which is no boundary, if the one before is empty."""
        return self._segments[segment - 1][-1:] or " "


_FIGURES = ("n_tokens_before", "n_tokens", "n_chars", "n_encoded_chars")


def count_after_edits(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    edits_column: str = "edits",
    vocabulary_path: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """One row per input row: doc_id, tokens before and after its edits, characters after, characters encoded again, and the edited text.

    edits is an array of struct(start, length, new). Places count in the text
    before any edit; edits apply from the last place to the first, overlaps
    included, and places beyond the end mean the end. A null text is empty,
    null edits or fields change nothing; other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in _FIGURES) + ",text:string>")
    def recount(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value, LEAF_CHARS)
        for texts, edits in batches:
            rows = []
            for text, changes in zip(texts, edits):
                tree = TokenTree(codec, text.as_py() or "", segment_chars)
                before = tree.n_tokens
                wanted = [Edit(e["start"] or 0, e["length"] or 0, e["new"] or "") for e in changes.as_py() or [] if e]
                for edit in sorted(wanted, key=lambda e: e.start, reverse=True):
                    tree.apply(edit)
                after = tree.text
                rows.append((before, tree.n_tokens, len(after), tree.encoded_chars, after))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string())], names=[*_FIGURES, "text"])

    return docs.select(F.col(id_column).alias("doc_id"), recount(F.col(text_column), F.col(edits_column)).alias("r")).select("doc_id", "r.*")
