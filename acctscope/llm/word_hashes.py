"""Vectorised hashes of words, lines and byte strings in batches of texts.

All functions work on slices of an Arrow text column: one byte array that
holds the texts end to end, and the offsets of the texts in it. Words are
runs of bytes other than space and \\t \\n \\v \\f \\r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20220831).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of about ``size`` bytes; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of any spans of one byte array, equal for equal bytes."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(self.powers) <= len(data):
            size = max(len(data), SLICE_BYTES) + 1
            for name, base in (("powers", BASE), ("inverses", BASE_INVERSE)):
                steps = np.full(size, base)
                steps[0] = 1
                setattr(SpanHasher, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[:len(data)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every span of ``length`` bytes."""
        number = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:number]) * self.inverses[:number])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; no word spans two texts."""
    letter = np.zeros(len(data) + 2, bool)
    letter[1:-1] = ~SPACE[data]
    begins = letter[1:] & ~letter[:-1]
    stops = letter[:-1] & ~letter[1:]
    inner = offsets[1:-1]
    joined = inner[letter[inner] & letter[inner + 1]]
    begins[joined] = stops[joined] = True
    return np.flatnonzero(begins), np.flatnonzero(stops)


def text_of(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the text that holds each position."""
    return np.searchsorted(offsets, positions, "right") - 1
