"""Documents packed into blocks that name each distinct word once.

A block holds a few thousand documents: the distinct words of all of them, and
for each document the numbers of its words in order. Tables of words can then
be joined with some millions of (block, word) rows instead of one row for each
word of the corpus, and a word that stands in every document costs one row per
block, so no word is hot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.llm.tables import stored
from acctscope.llm.word_hashes import SpanHasher, text_slices

BLOCK_BYTES = 12 << 20
BLOCK_SCHEMA = (
    "block long, rows binary, sizes binary, places binary, words array<string>, counts array<long>"
)

Spans = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def unpack(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), dtype)


def pack_places(values: np.ndarray) -> bytes:
    """Small numbers, with all lowest bytes first, which packs them tighter."""
    return pack(values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T)


def unpack_places(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(unpack(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings at the given spans as an Arrow text column."""
    lengths = ends - starts
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    index = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[index]))


class BlockWriter:
    """Collects texts and gives one block row for them.

    ``ranked``: frequent words get small numbers, and ``places`` is read with ``unpack_places``.
    """

    def __init__(self, spans: Spans, table: np.ndarray, ranked: bool = False):
        self.spans, self.table, self.ranked = spans, table, ranked
        self.clear()

    def clear(self) -> None:
        self.bytes = self.words = 0
        self.rows, self.counted, self.sizes, self.hashes = [], [], [], []
        self.known = np.zeros(0, np.uint64)
        self.texts: list[pa.Array] = []

    def add(self, rows: pa.Array, texts: pa.Array, counted: np.ndarray) -> None:
        self.rows.append(np.asarray(rows))
        self.counted.append(counted)
        for _, data, offsets in text_slices(texts):
            data = self.table[data]
            starts, ends = self.spans(data, offsets)
            hashes = SpanHasher(data).spans(starts, ends)
            self.hashes.append(hashes)
            self.sizes.append(np.diff(np.searchsorted(starts, offsets)))
            distinct, first = np.unique(hashes, return_index=True)
            new = ~np.isin(distinct, self.known, assume_unique=True)
            self.texts.append((distinct[new], take_spans(data, starts[first[new]], ends[first[new]])))
            self.known = np.union1d(self.known, distinct[new])
            self.bytes += len(data)

    def block(self) -> pa.RecordBatch:
        sizes = np.concatenate(self.sizes).astype(np.uint32)
        hashes = np.concatenate(self.hashes)
        counted = np.repeat(np.concatenate(self.counted), sizes)
        known = np.concatenate([keys for keys, _ in self.texts])
        words = pa.concat_arrays([text for _, text in self.texts]).take(pa.array(np.argsort(known)))
        places = np.searchsorted(self.known, hashes).astype(np.uint32)
        if self.ranked:
            order = np.argsort(-np.bincount(places, minlength=len(words)), kind="stable")
            places, words = np.argsort(order).astype(np.uint32)[places], words.take(pa.array(order))
        counts = np.bincount(places[counted], minlength=len(words))
        whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        columns = {
            "block": pa.array([uuid.uuid4().int >> 65], pa.int64()),
            "rows": pa.array([pack(np.concatenate(self.rows))], pa.binary()),
            "sizes": pa.array([pack(sizes)], pa.binary()),
            "places": pa.array([(pack_places if self.ranked else pack)(places)], pa.binary()),
            "words": whole(words),
            "counts": whole(pa.array(counts, pa.int64())),
        }
        self.clear()
        return pa.RecordBatch.from_pydict(columns)


def word_blocks(
    docs: DataFrame, spans: Spans, table: np.ndarray, label: str, block_bytes: int = BLOCK_BYTES, ranked: bool = False
) -> DataFrame:
    """Stored blocks of ``docs``, which has the columns row (long), text and counted (boolean).

    ``spans`` finds the words in bytes to which ``table`` has been applied.
    ``counts`` in the result holds how often each word stands in counted rows.
    ``ranked`` blocks take less disk: see ``BlockWriter``, and they are stored in
    buckets by block, so that joins by block leave them where they are.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BlockWriter(spans, table, ranked)
        for batch in batches:
            step = max(1, int(len(batch) * block_bytes / 4 / max(1, batch.nbytes)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                writer.add(part["row"], part["text"], np.asarray(part["counted"].cast(pa.uint8())).astype(bool))
                if writer.bytes >= block_bytes:
                    yield writer.block()
        if writer.rows:
            yield writer.block()

    found = docs.select("row", "text", "counted").mapInArrow(blocks, BLOCK_SCHEMA)
    return stored(found, label, "block") if ranked else stored(found, label)


def block_words(blocks: DataFrame) -> DataFrame:
    """(block, place, word, count): one row for each distinct word of each block."""
    pairs = F.posexplode(F.arrays_zip("words", "counts")).alias("place", "w")
    return blocks.select("block", pairs).select(
        "block", "place", F.col("w.words").alias("word"), F.col("w.counts").alias("count")
    )
