"""Clean a corpus of documents and encode it for training.

Each stage takes what its predecessor kept, decides, and is stored before the
next one starts, so a lost executor repeats part of one stage only:

1. quality rules drop documents unlike others of their language and source;
2. line windows that stand earlier in the corpus are cut out of the texts;
3. one document of each group of near copies stays;
4. documents that hold items of the benchmark are dropped;
5. the rest is encoded as pieces.

All stages but the last return the columns of ``documents``. Documents with null
or empty text have too few words and go in the first stage. Other nulls stay as
they are. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.benchmark_leaks import documents_without_leaks
from acctscope.llm.line_windows import drop_repeated_lines
from acctscope.llm.near_duplicates import one_of_each_group
from acctscope.llm.piece_codes import piece_codes
from acctscope.llm.quality_outliers import sound_documents
from acctscope.llm.tables import read_text_table, stored

SHINGLE_WORDS = 5


def drop_outliers(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return sound_documents(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return one_of_each_group(docs, SHINGLE_WORDS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return documents_without_leaks(docs, read_text_table(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return piece_codes(docs)


STAGES = [
    ("quality rules", drop_outliers),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_text_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
