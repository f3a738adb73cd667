"""Texts of an Arrow column as blocks of bytes, and their words, for vectorised work inside tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashes are polynomials over mixed bytes modulo 2^64,
so the hash of any stretch comes from two running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known[:n]


class Block(NamedTuple):
    """Consecutive texts: row number of the first, their bytes, and where each begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of about block_bytes; null counts as an empty text, a longer text makes its own block."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        to = min(to, n)
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


class Hasher:
    """Hashes of any stretches of a block, each from two running sums."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[data] * _power(_BASE, len(data)), out=self._sums[1:])
        self._inverse = _power(_INVERSE, len(data) + 1)

    def sums(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes before the last mixing, which :func:`joined_sums` can put together."""
        return (self._sums[end] - self._sums[start]) * self._inverse[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.sums(start, end))


def joined_sums(left: np.ndarray, left_bytes: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The sums of stretches made of two parts each, from those of the parts."""
    return left + _power(_BASE, int(left_bytes.max(initial=0)) + 1)[left_bytes] * right


class Words(NamedTuple):
    """Where each word of a block begins and ends, and the row it belongs to, counted within the block."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray


def words_of(block: Block) -> Words:
    solid = ~SPACE[block.data]
    if not len(solid):
        none = np.zeros(0, np.int64)
        return Words(none, none, none)
    filled = block.offsets[:-1] < block.offsets[1:]
    first, last = block.offsets[:-1][filled], block.offsets[1:][filled] - 1
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[first] = solid[first]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    ends[last] = solid[last]
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(block.offsets, start, "right") - 1)


def totals(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of flags between consecutive offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]
