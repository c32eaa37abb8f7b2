"""Word, sign and repetition counts of whole texts, for batches of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from acctscope.llm.word_hashes import SpanHasher, mix, text_of, text_slices, word_spans

SIGNS = np.zeros(256, bool)
SIGNS[[*b"#*$%&|<>"]] = True
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 3


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the ``\\n``-separated lines of all texts; an empty text is one line."""
    breaks = np.flatnonzero(data == 10)
    return np.sort(np.concatenate([offsets[:-1], breaks + 1])), np.sort(np.concatenate([offsets[1:], breaks]))


def statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The ``STATISTICS`` of each text."""
    number = len(offsets) - 1
    hasher = SpanHasher(data)
    starts, ends = word_spans(data, offsets)
    doc = text_of(starts, offsets)
    per_text = lambda at: np.bincount(at, minlength=number)

    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points begun before each byte
    chars = np.bincount(doc, begins[ends] - begins[starts], number).astype(np.int64)

    words = hasher.spans(starts, ends)
    repeated = np.zeros(len(words), bool)
    if len(words) >= WINDOW:
        whole = np.flatnonzero(doc[2:] == doc[:-2])
        windows = mix(mix(mix(words[whole]) + words[whole + 1]) + words[whole + 2]) + mix(doc[whole].astype(np.uint64))
        order = np.argsort(windows)
        same = windows[order[1:]] == windows[order[:-1]]
        twice = np.zeros(len(whole), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        for i in range(WINDOW):
            repeated[whole[twice] + i] = True

    line_starts, line_ends = line_spans(data, offsets)
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_doc = text_of(line_starts, offsets)
    lines = hasher.spans(line_starts, line_ends) + mix(line_doc.astype(np.uint64))
    first = np.unique(lines, return_index=True)[1]
    return {
        "n_words": per_text(doc),
        "word_chars": chars,
        "n_symbols": per_text(text_of(np.flatnonzero(SIGNS[data]), offsets)),
        "n_dup_lines": per_text(line_doc) - per_text(line_doc[first]),
        "n_repeat_words": per_text(doc[repeated]),
    }


def add_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` by ``STATISTICS``."""
    for batch in batches:
        rest = [c for c in batch.schema.names if c != "text"]
        for row, data, offsets in text_slices(batch["text"]):
            number = len(offsets) - 1
            yield pa.RecordBatch.from_pydict(
                {c: batch[c].slice(row, number) for c in rest}
                | {name: pa.array(values, pa.int64()) for name, values in statistics(data, offsets).items()}
            )
