"""The probability of a word sums over every way to cut it into pieces, long pieces included."""

from __future__ import annotations

import math
import random

import numpy as np

from acctscope.llm.spelling import Speller


def all_ways(word: bytes, speller: Speller, pieces: list[bytes], first: bool = True) -> float:
    """Sum over all segmentations, by recursion."""
    if not word:
        return 0.0 if first else math.exp(speller.end)
    table = speller.first if first else speller.further
    return sum(
        math.exp(table[i]) * all_ways(word[len(piece):], speller, pieces, False)
        for i, piece in enumerate(pieces) if word.startswith(piece)
    )


def test_score_equals_the_sum_over_all_segmentations():
    rng = random.Random(2)
    pieces = [b"a", b"b", b"c", b"ab", b"bc", b"abc", b"international", b"nationalabcabcabc", b"abcabcabcabcabcabc"]
    pieces += [bytes([x]) for x in b"internatiol" if bytes([x]) not in pieces]
    pieces = list(dict.fromkeys(pieces))
    speller = Speller(pieces, np.array([rng.random() for _ in pieces]))
    words = [b"abc", b"a", b"cabab", b"internationalab", b"abc" * 5 + b"abcab", b"internationalabcabcabc", b"ba"]
    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    found = speller.run(data, offsets)
    assert np.allclose(found, [math.log(all_ways(w, speller, pieces)) for w in words])
