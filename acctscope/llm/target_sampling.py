"""Draw documents so that the sample resembles a target collection.

Each document is described by hashed features: its words and pairs of
neighbouring words, each counted in one of ``buckets`` buckets. A bucket's
gain is the log ratio of its shares in the target texts and in all documents,
kept in one array, and a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and taking the highest scores draws without
replacement, in proportion to the weights' exponentials.

Null text counts as no words. Documents with under ``least_words`` words are
scored but never drawn. Rows with a null id share one noise value; equal rows
are ranked one after another. An empty table gives an empty result, and an
empty target gives gains from the documents alone.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.sorted_ranks import with_exact_ranks
from acctscope.llm.tables import read_text_table, stored

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # after bytes.lower(), which lowers A-Z only
WORDS_AT_ONCE = 100_000
BUCKETS = 10_000


def feature_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of ``text``, and the bucket of each word and each pair of neighbours."""
    words = (m.group() for m in WORD.finditer((text or "").encode().lower()))
    number, last, found = 0, [], [np.zeros(0, np.uint32)]
    while some := list(islice(words, WORDS_AT_ONCE)):
        singles = last + [crc32(word) for word in some]
        seconds = some if last else some[1:]
        pairs = [crc32(b" " + word, before) for before, word in zip(singles, seconds)]
        found += [np.array(singles[len(last):], np.uint32), np.array(pairs, np.uint32)]
        number, last = number + len(some), singles[-1:]
    return number, np.concatenate(found) % np.uint32(buckets)


def with_features(docs: DataFrame, buckets: int) -> DataFrame:
    """(doc_id, n_words, features) with the buckets as an array of 32-bit integers in bytes."""

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [feature_buckets(text.as_py(), buckets) for text in part["text"]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"],
                    "n_words": pa.array([number for number, _ in found], pa.int64()),
                    "features": pa.array([places.astype("<u4").tobytes() for _, places in found], pa.binary()),
                })

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(described, "doc_id long, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for places in batch["features"]:
                total += np.bincount(np.frombuffer(places.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "number": total[used]})

    rows = features.select("features").mapInArrow(counted, "bucket long, number long")
    counts = np.zeros(buckets, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("number").alias("number")).collect():  # one row per bucket
        counts[row["bucket"]] = row["number"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    buckets = len(corpus)
    all_s, all_t = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * all_s / ((s + 1.0) * all_t)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def with_weights(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``features`` as (doc_id, n_words, n_features, weight); the weight is the floored mean gain."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [np.frombuffer(value.as_buffer(), "<u4") for value in batch["features"]]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "n_words": batch["n_words"],
                "n_features": pa.array([len(p) for p in places], pa.int64()),
                "weight": pa.array([int(gains[p].sum()) // max(1, len(p)) for p in places], pa.int64()),
            })

    return features.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")


def sample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``; rank is null if not drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn;
    rank 1 has the highest score, and of equal scores the smallest id comes first.
    """
    features = stored(with_features(docs, buckets), "features")
    aims = with_features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(aims, buckets))

    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    scored = stored(with_weights(features, gains).withColumn("score", F.col("weight") + noise), "scores")

    long_enough = F.col("n_words") >= least_words
    ranked = with_exact_ranks(scored.where(long_enough), "score", "doc_id")
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    short = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of all documents so that their words resemble those of the benchmark."""
    return sample_towards(read_text_table(spark, root, "documents"), read_text_table(spark, root, "benchmark"))
