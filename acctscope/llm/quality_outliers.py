"""Reject documents whose statistics lie far from those of their language and source.

Statistics of each text are put on scales where ordinary texts spread evenly
(``TRANSFORMED``). For each language and source, a centre and covariance are
estimated from the three quarters of the documents that lie closest together
(minimum covariance determinant): starting from medians and quartile ranges,
the estimate is renewed from the rows nearest to it, which lowers the
determinant each time. A document goes when its Mahalanobis distance from that
centre has a chance below ``TAIL`` for normal data. All documents take part;
those that fail the plain rules take no part in the estimates.

A small spread is added to each scale, so that a source whose texts are nearly
alike doesn't reject every slight difference. Languages and sources with fewer
than ``LEAST_ROWS`` documents are judged by their language, or else by all
documents. Null languages and sources are groups like others.

Null and empty texts have no words and fail the plain rules. Repeated rows are
judged one by one and get the same verdict. Empty tables give empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.tables import read_text_table, row_key, stored
from acctscope.llm.text_statistics import STATISTICS, add_statistics

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CORE_SHARE = 0.75
STEPS = 4
LEAST_ROWS = 100
TAIL = 1e-9

# Column, value from the statistics, and the spread that is always allowed.
TRANSFORMED = (
    ("word_length", "ln(word_chars / n_words)", 0.05),
    ("signs", "ln(1 + n_symbols / n_words)", 0.03),
    ("repetition", "n_repeat_words / n_words", 0.1),
    ("equal_lines", "ln(1 + n_dup_lines)", 0.5),
)
SIZE = len(TRANSFORMED)
NAMES = [name for name, _, _ in TRANSFORMED]
FLOORS = np.array([floor for _, _, floor in TRANSFORMED]) ** 2
ESTIMATE = "key string, n long, centre array<double>, inverse array<double>"


def chance_within(distance: float, freedom: int) -> float:
    """Chance that a chi-square value with even ``freedom`` is at most ``distance``."""
    half = distance / 2
    return 1 - math.exp(-half) * sum(half**k / math.factorial(k) for k in range(freedom // 2))


def distance_for(chance_beyond: float, freedom: int) -> float:
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - chance_within(middle, freedom) > chance_beyond else (low, middle)
    return high


# The core rows of normal data spread less than all rows, by this factor.
CORE_FACTOR = CORE_SHARE / chance_within(distance_for(1 - CORE_SHARE, SIZE), SIZE + 2)
LIMIT = distance_for(TAIL, SIZE)


def distance() -> Column:
    """Squared Mahalanobis distance of a row from the estimate beside it."""
    apart = [F.col(name) - F.col("centre")[i] for i, name in enumerate(NAMES)]
    return sum(apart[i] * apart[j] * F.col("inverse")[i * SIZE + j] for i in range(SIZE) for j in range(SIZE))


def first_estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From quartiles of each column: median as centre, quartile range as spread."""
    for batch in batches:
        quartiles = np.array([np.stack(batch[name]) for name in NAMES]).reshape(SIZE, -1, 3)
        spread = ((quartiles[:, :, 2] - quartiles[:, :, 0]) / 1.349) ** 2 + FLOORS[:, None]
        inverse = np.zeros((len(batch), SIZE, SIZE))
        inverse[:, range(SIZE), range(SIZE)] = 1 / spread.T
        yield estimates(batch, quartiles[:, :, 1].T, inverse)


def next_estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From sums and sums of products over the core rows."""
    for batch in batches:
        number = batch["n"].to_numpy()[:, None]
        sums = np.stack(batch["sums"]).reshape(-1, SIZE)
        centre = sums / number
        products = np.stack(batch["products"]).reshape(-1, SIZE, SIZE) / number[:, :, None]
        spread = (products - centre[:, :, None] * centre[:, None, :]) * CORE_FACTOR + np.diag(FLOORS)
        yield estimates(batch, centre, np.linalg.inv(spread))


def estimates(batch: pd.DataFrame, centre: np.ndarray, inverse: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({
        "key": batch["key"], "n": batch["n"],
        "centre": list(centre), "inverse": list(inverse.reshape(len(batch), -1)),
    })


def core_estimates(rows: DataFrame) -> DataFrame:
    """``ESTIMATE`` for each key of ``rows`` (key and the transformed columns)."""
    found = stored(
        rows.groupBy("key").agg(
            F.count(F.lit(1)).alias("n"),
            *(F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in NAMES),
        ).mapInPandas(first_estimates, ESTIMATE),
        "quality-estimates",
    )
    for _ in range(STEPS):
        far = rows.join(found, "key").select("key", "n", *NAMES, distance().alias("distance"))
        # Stored, so that the join can split a key that holds a large part of all rows.
        core = stored(far.groupBy("key").agg(F.percentile_approx("distance", CORE_SHARE).alias("core")), "quality-core")
        sums = far.join(core, "key").where("distance <= core").groupBy("key").agg(
            F.count(F.lit(1)).alias("n"),
            F.array(*(F.sum(a) for a in NAMES)).alias("sums"),
            F.array(*(F.sum(F.col(a) * F.col(b)) for a in NAMES for b in NAMES)).alias("products"),
        )
        found = stored(sums.mapInPandas(next_estimates, ESTIMATE), "quality-estimates")
    return found


def judge_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, plus ``STATISTICS``, base_failed, distance and kept.

    ``docs`` has the columns text, lang and source; others are passed on.
    """
    counted = docs.select("*").mapInArrow(
        add_statistics,
        ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
        + "".join(f", {name} long" for name in STATISTICS),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    counted = stored(
        counted.withColumn("base_failed", failed)
        .withColumns({name: F.when(F.col("n_words") > 0, F.expr(value)) for name, value, _ in TRANSFORMED}),
        "quality-statistics",
    )
    levels = F.array(
        F.to_json(F.struct(F.lit(2).alias("level"), "lang", "source")),
        F.to_json(F.struct(F.lit(1).alias("level"), "lang")),
        F.lit("all"),
    )
    sound = counted.where(~F.col("base_failed"))
    found = core_estimates(sound.select(F.explode(levels).alias("key"), *NAMES))
    enough = found.where((F.col("n") >= CORE_SHARE * LEAST_ROWS) | (F.col("key") == "all"))

    groups = sound.select("lang", "source").distinct().withColumn("keys", levels)
    chosen = (
        groups.select("lang", "source", F.posexplode("keys").alias("level", "key"))
        .join(enough, "key")
        .groupBy("lang", "source")
        .agg(F.min_by(F.struct("centre", "inverse"), "level").alias("best"))
        .select(
            F.col("lang").alias("_lang"), F.col("source").alias("_source"),
            F.col("best.centre").alias("centre"), F.col("best.inverse").alias("inverse"),
        )
    )
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        counted.join(chosen, same, "left")
        .withColumn("distance", F.sqrt(distance()))
        .withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= math.sqrt(LIMIT)))
        .drop("_lang", "_source", "centre", "inverse", *NAMES)
    )


def sound_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, unchanged."""
    judged = judge_documents(docs.select(row_key().alias("_row"), "text", "lang", "source"))
    return docs.join(judged.where("kept").select("_row").distinct(), row_key() == F.col("_row"), "left_semi")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return judge_documents(docs).select(
        "doc_id", *STATISTICS, "base_failed", F.coalesce("kept", F.lit(False)).alias("kept"),
        "distance", "lang", "source",
    )
