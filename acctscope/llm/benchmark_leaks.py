"""Find test items that stand in training documents, also edited or paraphrased.

Every run of ``SEED_WORDS`` words of a test item is a seed, however often it
stands in the corpus, so an item is found in any number of documents. Wherever
a seed stands in a document, the words around it are aligned with the whole
item by local (Smith-Waterman) alignment: each equal word adds one, each
changed, missing or added word takes ``PENALTY``. An item counts as leaked when
the best alignment reaches ``LEAST_SHARE`` of the score of an exact copy. Most
seeds are ordinary phrases; where too few of the words around them are words of
the item to reach that score, the alignment is left out.

Words are runs of letters, digits and non-ASCII characters, A-Z in lower case,
so punctuation doesn't matter. Items with fewer than ``EDITED_WORDS`` words only
count if they stand in a document word for word. Items of one or two words say
too little to be told from ordinary text and are never reported. Test items are
taken in blocks of ``BLOCK_ITEMS``, each held against all documents, so memory
is bounded for any number of items.

Null and empty texts match nothing. Repeated items and rows are reported one
by one; other columns of the documents are not needed. Empty tables give empty
results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.tables import read_text_table, row_key
from acctscope.llm.word_hashes import LOWER, SpanHasher, mix, text_of, text_slices, word_spans

SEED_WORDS = 3
EDITED_WORDS = 8
PENALTY = 0.5
LEAST_SHARE = 0.5
BLOCK_ITEMS = 20_000
PAIRS = 1 << 20  # seeds in texts that are looked at together
WINDOW_WORDS = 1 << 21  # words around them that are looked at together
OWN_BITS = np.uint64(64 - 23)

PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32

LEAKS = "row_key binary, item_id long, share double, first_word long, last_word long"


def plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the text that holds it."""
    data = PLAIN[data]
    starts, ends = word_spans(data, offsets)
    return mix(SpanHasher(data).spans(starts, ends)), text_of(starts, offsets)


def word_runs(words: np.ndarray) -> np.ndarray:
    number = max(0, len(words) - SEED_WORDS + 1)
    runs = words[:number].copy()
    for i in range(1, SEED_WORDS):
        runs = mix(runs) + words[i:number + i]
    return runs


class Items:
    """Words of a block of test items, and an index of their runs."""

    def __init__(self, items: pd.DataFrame):
        self.ids, self.words = [], []
        column = pa.array(items["text"], pa.string())
        for row, data, offsets in text_slices(column):
            words, texts = plain_words(data, offsets)
            for i, own in enumerate(np.split(words, np.searchsorted(texts, np.arange(1, len(offsets) - 1)))):
                if len(own) >= SEED_WORDS:
                    self.ids.append(items["item_id"].iloc[row + i])
                    self.words.append(own)
        runs = [word_runs(w) for w in self.words]
        self.runs = np.concatenate([*runs, np.zeros(0, np.uint64)])
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        self.place = np.concatenate([*(np.arange(len(r)) for r in runs), np.zeros(0, int)])
        order = np.argsort(self.runs, kind="stable")
        self.runs, self.item, self.place = self.runs[order], self.item[order], self.place[order]
        # A small table tells most runs of ordinary text apart from all seeds.
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.runs >> np.uint64(42)] = True
        # Another one has the words of each item, shifted by a number of the item's own.
        self.sizes = np.array([len(w) for w in self.words], int)
        self.shift = mix(np.arange(1, len(runs) + 1, dtype=np.uint64))
        self.own = np.zeros(1 << 23, bool)
        for words, shift in zip(self.words, self.shift):
            self.own[words + shift >> OWN_BITS] = True

    def found(self, runs: np.ndarray) -> np.ndarray:
        """Places in ``runs`` that equal a run of an item."""
        at = np.flatnonzero(self.maybe[runs >> np.uint64(42)])
        if not len(at):
            return at
        near = np.minimum(np.searchsorted(self.runs, runs[at]), len(self.runs) - 1)
        return at[self.runs[near] == runs[at]]

    def slack(self, item: np.ndarray) -> np.ndarray:
        """Words by which a copy may be shifted against the item."""
        return self.sizes[item] // 4 + 4

    def may_align(self, item: np.ndarray, begin: np.ndarray, text: np.ndarray, words: np.ndarray, texts: np.ndarray):
        """Whether enough words of each window are words of its item; never false for a leak."""
        width = self.sizes[item] + 3 * self.slack(item)
        enough = np.zeros(len(item), bool)
        upto = np.cumsum(width)
        row = 0
        while row < len(item):
            end = max(row + 1, int(np.searchsorted(upto, upto[row] + WINDOW_WORDS)))
            size = width[row:end]
            window = np.repeat(np.arange(row, end), size)
            first = np.cumsum(size) - size
            places = np.arange(len(window)) + np.repeat(begin[row:end] - first, size)
            inside = (places >= 0) & (places < len(words))
            places = np.clip(places, 0, len(words) - 1)
            known = self.own[words[places] + self.shift[item[window]] >> OWN_BITS]
            number = np.add.reduceat(known & inside & (texts[places] == text[window]), first, dtype=int)
            enough[row:end] = number >= LEAST_SHARE * self.sizes[item[row:end]]
            row = end
        return enough


def best_alignment(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and last word of the best local alignment of ``item`` in each row of ``windows``."""
    steps = PENALTY * np.arange(windows.shape[1] + 1)
    row = np.zeros((len(windows), windows.shape[1] + 1))
    best, last = np.zeros(len(windows)), np.zeros(len(windows), int)
    for word in item:
        following = np.maximum(row - PENALTY, 0)
        following[:, 1:] = np.maximum(following[:, 1:], row[:, :-1] + np.where(windows == word, 1.0, -PENALTY))
        row = np.maximum.accumulate(following + steps, axis=1) - steps
        top = row.argmax(1)
        score = row[np.arange(len(row)), top]
        better = score > best
        best[better], last[better] = score[better], top[better] - 1
    return best, last


def leaks_in(items: Items, words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int, float, int, int]]:
    """(text, item, share, first word, last word) for each item found in each text."""
    runs = word_runs(words)
    at = items.found(runs)
    at = at[texts[at] == texts[np.minimum(at + SEED_WORDS - 1, len(texts) - 1)]]
    low = np.searchsorted(items.runs, runs[at])
    number = np.searchsorted(items.runs, runs[at], "right") - low
    upto = np.cumsum(number)
    result, row = [], 0
    while row < len(at):
        end = max(row + 1, int(np.searchsorted(upto, upto[row] + PAIRS)))
        result += leaks_at(items, words, texts, at[row:end], low[row:end], number[row:end])
        row = end
    return result


def leaks_at(items: Items, words: np.ndarray, texts: np.ndarray, at: np.ndarray, low: np.ndarray, number: np.ndarray):
    """Leaks around the places ``at``, each holding ``number`` seeds from ``low`` on."""
    seed = np.repeat(low - np.cumsum(number) + number, number) + np.arange(number.sum())
    at, item = np.repeat(at, number), items.item[seed]
    slack = items.slack(item)
    begin = (at - items.place[seed]) // slack * slack - slack
    found = pd.DataFrame({"item": item, "text": texts[at], "begin": begin}).drop_duplicates()
    found = found[items.may_align(*(found[c].to_numpy() for c in ("item", "begin", "text")), words, texts)]
    result = []
    for item, hits in found.groupby("item"):
        own, slack = items.words[item], int(items.slack(item))
        begin, text = hits["begin"].to_numpy(), hits["text"].to_numpy()
        places = begin[:, None] + np.arange(len(own) + 3 * slack)
        inside = (places >= 0) & (places < len(words))
        places = np.clip(places, 0, len(words) - 1)
        windows = np.where(inside & (texts[places] == text[:, None]), words[places], np.uint64(0))
        score, last = best_alignment(own, windows)
        good = np.flatnonzero(score >= (LEAST_SHARE if len(own) >= EDITED_WORDS else 1) * len(own))
        if len(good):
            back = best_alignment(own[::-1], windows[good, ::-1])[1]
            first_word = np.searchsorted(texts, text[good])
            result += zip(
                text[good], [item] * len(good), score[good] / len(own),
                begin[good] + windows.shape[1] - 1 - back - first_word, begin[good] + last[good] - first_word,
            )
    return result


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``LEAKS``: the best match of each test item in each row of ``docs`` (doc_id, text) that holds it."""
    texts = docs.select(row_key().alias("row_key"), "text")
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = [leaks_of_block(texts, Items(items.where(block == i).toPandas())) for i in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def leaks_of_block(texts: DataFrame, items: Items) -> DataFrame:
    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch["text"]):
                found = leaks_in(items, *plain_words(data, offsets))
                if found:
                    text, item, share, first, last = map(list, zip(*found))
                    yield pa.RecordBatch.from_pydict({
                        "row_key": batch["row_key"].take(pa.array(np.array(text) + row)),
                        "item_id": pa.array([items.ids[i] for i in item], pa.int64()),
                        "share": pa.array(share, pa.float64()),
                        "first_word": pa.array(first, pa.int64()), "last_word": pa.array(last, pa.int64()),
                    })

    best = F.max(F.struct("share", "first_word", "last_word")).alias("best")
    return texts.mapInArrow(matched, LEAKS).groupBy("row_key", "item_id").agg(best).select("row_key", "item_id", "best.*")


def documents_without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no test item, unchanged."""
    leaks = find_leaks(docs, benchmark).select(F.col("row_key").alias("_row")).distinct()
    return docs.join(leaks, row_key() == F.col("_row"), "left_anti")


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold test items: which item, how much of it, and where."""
    docs = read_text_table(spark, root, "documents")
    leaks = find_leaks(docs, read_text_table(spark, root, "benchmark"))
    return docs.select("doc_id", row_key().alias("row_key")).join(leaks, "row_key").drop("row_key")
