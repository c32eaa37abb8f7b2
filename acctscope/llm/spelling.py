"""Probability that a word is spelled by pieces of a vocabulary, over all segmentations.

A word is drawn piece by piece: a first piece, further pieces, then an end
mark. Its probability is the sum over every way to cut it into pieces, found
by a forward recursion over byte positions in log space, for many words at a
time. Single bytes are always pieces, so every word has a probability.
"""

from __future__ import annotations

import numpy as np

from acctscope.llm.word_hashes import SpanHasher

USUAL = 12  # bytes up to which pieces are looked up everywhere; longer ones only where they begin
SLICE_BYTES = 1 << 17
SPACE_MARK = "▁"


def vocabulary_pieces(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Distinct pieces without their space mark, and the rank weight that their scores give them."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    weights = {bytes([b]): 1e-6 for b in range(256)}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).strip(SPACE_MARK).encode()
        if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or not piece:
            continue
        score = min(0.0, model.get_score(i))
        weights[piece] = weights.get(piece, 0.0) + 1 / (10 - score)  # scores count down by rank
    return list(weights), np.array(list(weights.values()))


class Speller:
    """Log probabilities of pieces as first piece, as further piece, and of the end mark."""

    def __init__(self, pieces: list[bytes], weights: np.ndarray):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        starts = np.concatenate([[0], ends[:-1]])
        hasher = SpanHasher(data)
        hashes = hasher.spans(starts, ends)
        long = ends - starts > USUAL
        self.long_sizes = np.unique((ends - starts)[long]).tolist()
        self.long_begins = np.unique(hasher.spans(starts[long], starts[long] + USUAL))
        self.order = np.argsort(hashes)
        self.hashes = np.append(hashes[self.order], np.uint64(2**64 - 1))
        self.first_at = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        self.longest_run = int(np.diff(np.append(self.first_at, len(pieces))).max())
        further = weights / weights.sum()
        self.set(weights / weights.sum(), np.append(further * 0.6, 0.4))

    def set(self, first: np.ndarray, further: np.ndarray) -> None:
        """``further`` has the end mark's probability at its end."""
        with np.errstate(divide="ignore"):
            self.first, self.further, self.end = np.log(first), np.log(further[:-1]), np.log(further[-1])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece number of each hash, or -1."""
        at = self.first_at[hashes >> np.uint64(44)]
        found = np.full(len(hashes), -1)
        for _ in range(self.longest_run):
            hit = self.hashes[at] == hashes
            found[hit] = self.order[at[hit]]
            at = np.minimum(at + 1, len(self.order))
        return found

    def edges(self, data: np.ndarray, ends_at: np.ndarray) -> np.ndarray:
        """The piece of each length that starts at each byte, or -1; one row for each length that occurs."""
        hasher = SpanHasher(data)
        starts = np.arange(len(data))
        longer = starts[starts + USUAL < ends_at]
        longer = longer[np.isin(hasher.spans(longer, longer + USUAL), self.long_begins)]
        long = []
        for length in self.long_sizes:
            longer = longer[longer + length <= ends_at[longer]]
            pieces = self.find(hasher.spans(longer, longer + length))
            long += [(length, longer[pieces >= 0], pieces[pieces >= 0])] if (pieces >= 0).any() else []
        found = np.full((long[-1][0] if long else USUAL, len(data)), -1, np.int32)
        for length in range(1, USUAL + 1):
            here = starts[starts + length <= ends_at]
            found[length - 1, here] = self.find(hasher.spans(here, here + length))
        for length, here, pieces in long:
            found[length - 1, here] = pieces
        return found

    def run(self, data: np.ndarray, offsets: np.ndarray, learn: tuple[np.ndarray, np.ndarray] | None = None):
        """Natural log probability of each word; with ``learn``, adds expected piece counts to it."""
        result = np.empty(len(offsets) - 1)
        row = 0
        while row < len(result):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
            part = offsets[row:end + 1]
            result[row:end] = self._run(data[part[0]:part[-1]], part - part[0], learn)
            row = end
        return result

    def _run(self, data, offsets, learn):
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = offsets[:-1][order], lengths[order]
        ends_at = np.repeat(offsets[1:], np.diff(offsets))
        edges = self.edges(data, ends_at)
        weights = np.where(edges >= 0, self.further[edges], -np.inf)
        heads = starts[lengths > 0]
        weights[:, heads] = np.where(edges[:, heads] >= 0, self.first[edges[:, heads]], -np.inf)
        # alpha[p]: log probability of all ways to spell the word's bytes before p.
        alpha = np.full(len(data) + len(starts), -np.inf)
        slot = starts + order  # one place more than bytes for each word
        alpha[slot] = 0.0
        longest = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(longest + 1), "right")
        for p in range(1, longest + 1):
            now, back = active[p], np.arange(1, min(p, len(edges)) + 1)[:, None]
            ways = alpha[slot[:now] + p - back] + weights[back - 1, starts[:now] + p - back]
            top = ways.max(0)
            alpha[slot[:now] + p] = top + np.log(np.exp(ways - top).sum(0))
        total = np.empty(len(starts))
        total[order] = alpha[slot + lengths] + self.end
        if learn is not None:
            self._learn(learn, edges, weights, alpha, slot, starts, lengths, active, longest)
        return np.where(np.diff(offsets) > 0, total, -np.inf)

    def _learn(self, learn, edges, weights, alpha, slot, starts, lengths, active, longest):
        first, further = learn
        beta = np.full(len(alpha), -np.inf)
        beta[slot + lengths] = 0.0
        whole = alpha[slot + lengths]
        for p in range(longest - 1, -1, -1):
            now = active[p + 1]
            ahead = np.arange(1, len(edges) + 1)[:, None]
            inside = p + ahead <= lengths[:now]
            at = starts[:now] + p
            ways = np.where(
                inside, weights[:, at] + beta[np.minimum(slot[:now] + p + ahead, slot[:now] + lengths[:now])], -np.inf
            )
            top = ways.max(0)
            beta[slot[:now] + p] = top + np.log(np.exp(ways - top).sum(0))
            share = np.exp(alpha[slot[:now] + p] + ways - whole[:now])
            pieces = edges[:, at]
            used = pieces >= 0
            into = first if p == 0 else further
            into += np.bincount(pieces[used], share[used], minlength=len(into))
        further[-1] += (lengths > 0).sum()
