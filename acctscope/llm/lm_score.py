"""Log probability of documents under a word model that can spell new words.

Words are runs of characters other than ASCII white space, with A-Z in lower
case; every document ends with an end token. The probability of a word is its
discounted share of the training tokens, plus the share given up by all words
times the probability that the word is spelled by pieces of an existing
vocabulary, summed over all segmentations (``spelling``). A whole word is thus
one more edge of its lattice. Piece probabilities start from the ranks in the
vocabulary and are refined on the distinct training words.

Also given is a plain baseline: add-one counts with one share for unseen words.

Null text counts as empty: one end token. A null id is never held out.
Repeated rows are scored one by one. Without any training rows all words are
spelled and the end token is certain. An empty table gives an empty result.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.spelling import Speller, vocabulary_pieces
from acctscope.llm.tables import read_text_table, stored
from acctscope.llm.word_blocks import block_words, unpack, word_blocks
from acctscope.llm.word_hashes import LOWER, word_spans

LEARNING_STEPS = 1
NO_ID = -(1 << 63)

SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def learn_pieces(words: DataFrame, speller: Speller, steps: int = LEARNING_STEPS) -> Speller:
    """Fit piece probabilities to distinct words by expectation maximisation."""
    number = len(speller.order)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(number), np.zeros(number + 1)
        for batch in batches:
            data, offsets = text_bytes(batch["word"])
            speller.run(data, offsets, counts)
        first = np.append(counts[0], 0.0)
        used = np.flatnonzero(first + counts[1])
        yield pa.RecordBatch.from_pydict({"piece": used, "first": first[used], "further": counts[1][used]})

    for _ in range(steps):
        sums = (
            words.select("word").mapInArrow(expected, "piece long, first double, further double")
            .groupBy("piece").agg(F.sum("first").alias("first"), F.sum("further").alias("further"))
            .toPandas()  # one row per piece of the vocabulary at most
        )
        if sums.empty:
            break
        first, further = np.exp(speller.first) * 0.5, np.append(np.exp(speller.further) * 0.5, 0.5)
        pieces = sums["piece"].to_numpy()
        heads = pieces < number
        np.add.at(first, pieces[heads], sums["first"].to_numpy()[heads])
        np.add.at(further, pieces, sums["further"].to_numpy())
        speller.set(first / first.sum(), further / further.sum())
    return speller


def text_bytes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def score_documents(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """One row of ``SCORE_SCHEMA`` for each row of ``docs``; held-out rows teach nothing."""
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("row"), "text",
        (~F.coalesce(held_out, F.lit(False))).alias("counted"),
    )
    blocks = word_blocks(rows, word_spans, LOWER, "lm-blocks")
    words = stored(block_words(blocks).groupBy("word").agg(F.sum("count").alias("count")), "lm-words")
    known = words.where("count > 0")
    times = lambda number: F.count(F.when(F.col("count") == number, 1))
    found = known.agg(F.sum("count"), F.count(F.lit(1)), times(1), times(2)).first()
    # Each count gives up the share that words seen once and twice call for.
    discount = (found[2] + 0.1) / (found[2] + 2 * found[3] + 1)
    ends = rows.where("counted").count()
    tokens, kinds = (found[0] or 0) + ends, found[1] + (ends > 0)

    speller = learn_pieces(known, Speller(*vocabulary_pieces(vocabulary_file)))
    spare = math.log(discount * kinds) if tokens else 0.0

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch["count"].to_numpy()
            spelled = speller.run(*text_bytes(batch["word"])) + spare
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(count - discount, 0))
            value = np.logaddexp(whole, spelled) - math.log(tokens or 1)
            yield pa.RecordBatch.from_pydict(
                {"word": batch["word"], "total": batch["count"], "value": value / math.log(10)}
            )

    values = words.mapInArrow(valued, "word string, total long, value double")
    answers = (
        block_words(blocks).select("block", "place", "word").join(values, "word")
        .groupBy("block").agg(F.collect_list(F.struct("place", "total", "value")).alias("answers"))
    )
    end_value = math.log10((ends - discount) / tokens) if tokens else 0.0

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids = unpack(batch["rows"][row].as_py(), np.int64)
                sizes = unpack(batch["sizes"][row].as_py(), np.uint32)
                places = unpack(batch["places"][row].as_py(), np.uint32)
                answer = batch["answers"][row].values
                number = len(answer) if answer is not None else 0
                total, value = np.zeros(number, np.int64), np.zeros(number)
                if number:
                    at = answer.field("place").to_numpy()
                    total[at], value[at] = answer.field("total").to_numpy(), answer.field("value").to_numpy()
                doc = np.repeat(np.arange(len(sizes)), sizes)
                add = lambda x: np.bincount(doc, x[places], len(sizes))
                yield pa.RecordBatch.from_pydict({
                    "row": ids,
                    "n_tokens": sizes.astype(np.int64) + 1,
                    "n_known": add((total > 0).astype(float)).astype(np.int64) + (ends > 0),
                    "counts": add(np.log10(total + 1.0)) + math.log10(ends + 1),
                    "score": add(value) + end_value,
                })

    scores = blocks.select("block", "rows", "sizes", "places").join(answers, "block", "left").mapInArrow(
        scored, "row long, n_tokens long, n_known long, counts double, score double"
    )
    doc_id = F.when(F.col("row") != NO_ID, F.col("row"))
    return scores.select(doc_id.alias("doc_id"), "*").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counts") - F.col("n_tokens") * math.log10(tokens + kinds + 1)).alias("base_score"),
        "score",
    )


def one_in_seven(doc_id: str = "doc_id") -> Column:
    """A fixed seventh of all documents, by id."""
    return F.crc32(F.col(doc_id).cast("string")) % 7 == 2


def document_likelihood(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from training."""
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return score_documents(read_text_table(spark, root, "documents"), one_in_seven(), vocabulary_file)
