"""Text columns as flat byte arrays, and polynomial hashes of any stretch of them.

Arrow hands a Python worker a text column as one buffer of UTF-8 bytes plus
offsets.  The operators of this package work on that buffer with numpy, in
blocks of whole texts, so no Python string is made per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Whole texts are gathered into blocks of about so many bytes; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def flat_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes end to end and the offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()) if column.type != pa.large_binary() else column
    if column.null_count:
        column = column.fill_null("" if column.type == pa.large_string() else b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES, texts: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of up to ``texts`` texts that hold about ``size`` bytes each, covering every text once."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + texts, count)
        yield first, last
        first = last


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()
# A random 64-bit value for each byte, so that texts of few different bytes hash as well as others.
BYTE_VALUES = np.random.default_rng(20240923).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class PrefixHash:
    """Polynomial prefix hashes of a sequence: the hash of any stretch takes two look-ups."""

    def __init__(self, values: np.ndarray):
        """``values``: bytes, or 64-bit numbers that already stand for symbols."""
        up, self._down = _POWERS.to(len(values) + 1)
        terms = BYTE_VALUES[values] if values.dtype == np.uint8 else values
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self._sums[end] - self._sums[start]) * self._down[start]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``start .. start + length - 1`` of every stretch, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
