"""Vectorised views of a batch of texts: words, lines and their 64-bit hashes.

Operators that need per-word work on whole corpora read Arrow string columns as
one flat byte array and compute every word of the batch at once.  Words are the
maximal runs of characters other than space and ``\\t \\n \\v \\f \\r``; a null text
counts as an empty one and has no words.

Hashes are polynomial over the bytes with a fixed table, so the same word has
the same hash in every task, process and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A batch is cut into slices of about this many bytes; one text is never cut.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (bijective)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Texts:
    """A slice of texts: flat UTF-8 ``data`` and the byte ``offsets`` of each text."""

    data: np.ndarray
    offsets: np.ndarray
    powers: tuple[np.ndarray, np.ndarray]

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions of word starts, and the number of words before each text."""
        inside = ~_SPACE[self.data]
        start = inside.copy()
        start[1:] &= ~inside[:-1]
        firsts = self.offsets[:-1][self.offsets[:-1] < self.offsets[1:]]
        start[firsts] = inside[firsts]
        starts = np.flatnonzero(start)
        return starts, np.searchsorted(starts, self.offsets)

    def word_hashes(self, starts: np.ndarray, lower: bool = False, gap: np.ndarray = _SPACE) -> np.ndarray:
        """Hash of each word, optionally with A-Z lower-cased; ``gap`` marks the bytes between words."""
        values = (_LOWER_VALUES if lower else _VALUES)[self.data]
        values[gap[self.data]] = 0
        return self._hashes(values, starts)

    def line_hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, exact-content hash and text number of every ``\\n``-separated line."""
        breaks = self.data == 10
        starts = np.union1d(np.flatnonzero(breaks) + 1, self.offsets[:-1])
        starts = starts[starts < len(self.data)]
        values = _VALUES[self.data]
        values[breaks] = 0
        owner = np.searchsorted(self.offsets, starts, side="right") - 1
        return starts, self._hashes(values, starts), owner

    def span_hashes(self, starts: np.ndarray) -> np.ndarray:
        """Exact-content hash of the spans that begin at ``starts`` and leave no gaps."""
        return self._hashes(_VALUES[self.data], starts)

    def _hashes(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        if not len(starts):
            return np.zeros(0, np.uint64)
        power, inverse = self.powers
        sums = np.add.reduceat(values * power[: len(values)], starts)
        return mix(sums * inverse[starts])


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into bounded slices: first row, end row, texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, raw, body = column.buffers()
    offsets = np.frombuffer(raw, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    longest = int(np.diff(offsets).max())
    powers = _powers(min(int(offsets[-1] - offsets[0]), max(longest, size)) + 1)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(len(column), max(end, row + 1))
        part = offsets[row : end + 1]
        yield row, end, Texts(data[part[0] : part[-1]], part - part[0], powers)
        row = end


def per_text(offsets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text, given the offsets of its items."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]
