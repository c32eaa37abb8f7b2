"""Byte-level token ids of whole texts, encoding each distinct stretch once.

The tokenizer first splits text into stretches and encodes each by itself. Cuts
that it always makes are found here in vector form: before white space, and
between a letter and a following ASCII sign. The parts between such cuts repeat
a lot, so each distinct part goes through the tokenizer once per worker. A text
that holds an added token of the tokenizer, such as an end mark, is one part.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa

from acctscope.llm.word_blocks import take_spans
from acctscope.llm.word_hashes import SPACE, SpanHasher, text_slices

MEMORY_BITS = 20  # places for parts that a worker remembers, as a power of two
KEPT_IDS = 6 << 20  # ids remembered by a worker; then it starts anew

ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = True
ASCII_SIGN = (np.arange(256) < 128) & ~ASCII_LETTER
SOLID = (np.arange(256) > 32) & (np.arange(256) < 127)  # ASCII signs, letters and digits


def part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of the parts; every text that is not empty starts one."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        before = data[:-1]
        # Letters U+00C0 to U+00FF other than the two signs among them.
        latin = np.zeros(len(before), bool)
        latin[1:] = (data[:-2] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
        cut[1:-1] = (ASCII_LETTER[before] | latin) & ASCII_SIGN[data[1:]] | SOLID[before] & SPACE[data[1:]]
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class PartEncoder:
    """Token ids of texts; remembers the ids of parts seen before.

    A part's place in the memory is given by its hash. A later part with the
    same place takes it over, so memory is bounded and results never change.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(1 << MEMORY_BITS, np.uint64)
        self.begin, self.number = np.zeros(len(self.keys), np.int32), np.zeros(len(self.keys), np.int32)
        self.ids, self.used = np.zeros(1 << MEMORY_BITS, np.uint32), 0

    def learn(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Begin and number of the ids of new parts."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(parts.to_pylist(), add_special_tokens=False)]
        number = np.fromiter(map(len, found), np.int32, len(found))
        total = int(number.sum())
        if self.used + total > len(self.ids):
            self.ids = np.append(self.ids, np.zeros(max(total, len(self.ids)), np.uint32))
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        begin = self.used + np.cumsum(number) - number
        self.used += total
        return begin, number

    def join_marked(self, starts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """``starts`` without those inside texts that hold an added token."""
        whole, joined = data.tobytes(), np.zeros(len(offsets), bool)
        for token in self.added:
            at = whole.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, "right")) - 1
                joined[text] = True
                at = whole.find(token, int(offsets[text + 1]))
        if not joined.any():
            return starts
        text = np.searchsorted(offsets, starts, "right") - 1
        return starts[~joined[text] | (starts == offsets[text])]

    def encode(self, texts: pa.Array):
        """(ids, sizes) for runs of texts: all token ids end to end, and the number of each text."""
        for _, data, offsets in text_slices(texts):
            if self.used > KEPT_IDS:
                self.clear()
            starts = self.join_marked(part_starts(data, offsets), data, offsets)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            hashes = SpanHasher(data).spans(starts, ends)
            place = hashes >> np.uint64(64 - MEMORY_BITS)
            begin, number = self.begin[place], self.number[place]
            missed = np.flatnonzero((self.keys[place] != hashes) | (number == 0))
            if len(missed):
                keys, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
                first = missed[first]
                new_begin, new_number = self.learn(take_spans(data, starts[first], ends[first]))
                begin[missed], number[missed] = new_begin[which], new_number[which]
                place = place[first]
                self.keys[place], self.begin[place], self.number[place] = keys, new_begin, new_number
            upto = np.concatenate([[0], np.cumsum(number, dtype=np.int64)])
            ids = self.ids[np.repeat(begin - upto[:-1], number) + np.arange(upto[-1])]
            yield ids, np.diff(upto[np.searchsorted(starts, offsets)])
