"""Sets of word shingles of whole texts, and short signatures of these sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from acctscope.llm.word_hashes import LOWER, SpanHasher, mix, text_of, text_slices, word_spans

BANDS = 30
BAND_ROWS = 5
HASHES = BANDS * BAND_ROWS
_random = np.random.default_rng(1997)
FLIPS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
FACTORS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)

SIGNATURES = "node long, n_shingles long, bands array<long>, signature binary"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of all runs of ``width`` words of each text, A-Z in lower case.

    A text with fewer words has its whole sequence as one shingle, a text
    without words has none.
    """
    data = LOWER[data]
    starts, ends = word_spans(data, offsets)
    words = mix(SpanHasher(data).spans(starts, ends))
    bounds = np.searchsorted(text_of(starts, offsets), np.arange(len(offsets)))
    full = max(0, len(words) - width + 1)
    runs = words[:full].copy()
    for i in range(1, width):
        runs = mix(runs) + words[i:full + i]
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if 0 < b - a < width:
            short = words[a:a + 1].copy()
            for i in range(a + 1, b):
                short = mix(short) + words[i]
            sets.append(short)
        else:
            sets.append(np.unique(runs[a:max(a, b - width + 1)]))
    return sets


def add_sets(width: int) -> Callable:
    """Step that replaces ``text`` by ``shingles``, the hashes as bytes."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [c for c in batch.schema.names if c != "text"]
            for row, data, offsets in text_slices(batch["text"]):
                sets = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_pydict(
                    {c: batch[c].slice(row, len(sets)) for c in rest}
                    | {"shingles": pa.array([s.tobytes() for s in sets], pa.binary())}
                )

    return step


def add_signatures(width: int) -> Callable:
    """Step that replaces ``text`` by ``SIGNATURES``; ``node`` is a hash of the whole set."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [c for c in batch.schema.names if c != "text"]
            for row, data, offsets in text_slices(batch["text"]):
                sets = shingle_sets(data, offsets, width)
                sizes = np.array([len(s) for s in sets])
                columns = {c: batch[c].slice(row, len(sets)) for c in rest}
                filled = np.flatnonzero(sizes)
                node, bands, least = np.zeros(len(sets), np.uint64), np.zeros((len(sets), BANDS), np.uint64), None
                signature = np.zeros((len(sets), HASHES), np.uint8)
                if len(filled):
                    everything = np.concatenate(sets)
                    begins = (np.cumsum(sizes) - sizes)[filled]
                    node[filled] = mix(np.add.reduceat(mix(everything), begins) + sizes[filled].astype(np.uint64))
                    low = (everything >> np.uint64(32)).astype(np.uint32)
                    least = np.stack([np.minimum.reduceat((low ^ f) * m, begins) for f, m in zip(FLIPS, FACTORS)], 1)
                    keys = np.zeros((len(filled), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                    for i in range(BAND_ROWS):
                        keys = mix(keys) + least[:, i::BAND_ROWS]
                    bands[filled] = mix(keys)
                    signature[filled] = least * np.uint32(0x9E3779B1) >> np.uint32(24)
                yield pa.RecordBatch.from_pydict(columns | {
                    "node": pa.array(node.view(np.int64), mask=sizes == 0),
                    "n_shingles": sizes,
                    "bands": pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.view(np.int64).ravel())
                    ),
                    "signature": pa.array([s.tobytes() for s in signature], pa.binary()),
                })

    return step
