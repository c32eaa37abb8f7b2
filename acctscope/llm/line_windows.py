"""Remove lines that repeat text seen earlier in the corpus.

Every three consecutive lines of a document form a window. A window whose
lines occur more than once anywhere is kept at its first place, in order of
document id and position, and its later occurrences are removed: a line goes
when any removed window covers it, so overlapping windows merge into longer
removed stretches.

Lines are the parts of the text between ``\\n``. Windows of blank lines only
are never removed. Texts with fewer than three lines, empty and null texts
stay as they are. Rows equal in id and text count as one document and get the
same result; other columns of the input are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.tables import read_text_table, row_key, stored

WINDOW = 3


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(row_key, positions): windows of each document that occur earlier elsewhere."""
    lines = docs.select("doc_id", row_key().alias("row_key"), F.split("text", "\n").alias("lines"))
    starts = F.sequence(F.lit(0), F.size("lines") - WINDOW)

    def window_at(i):
        parts = [F.col("lines")[i + k] for k in range(WINDOW)]
        return F.struct(
            i.alias("position"),
            F.xxhash64(*parts).alias("hash_a"),
            F.xxhash64(F.lit(WINDOW), *reversed(parts)).alias("hash_b"),
            (F.trim(F.concat(*parts)) == "").alias("blank"),
        )

    windows = stored(
        lines.where(F.size("lines") >= WINDOW)
        .select("doc_id", "row_key", F.explode(F.transform(starts, window_at)).alias("w"))
        .where(~F.col("w.blank"))
        .select(F.struct("doc_id", "row_key", "w.position").alias("place"), "w.hash_a", "w.hash_b"),
        "line-windows",
    )
    first = (
        windows.groupBy("hash_a", "hash_b")
        .agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("number"))
        .where("number > 1")
        .drop("number")
    )
    return (
        windows.join(first, ["hash_a", "hash_b"])
        .where("place > first")
        .groupBy(F.col("place.row_key").alias("row_key"))
        .agg(F.collect_set("place.position").alias("positions"))
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus n_lines and n_removed_lines."""
    repeated = repeated_windows(docs).select(F.col("row_key").alias("_key"), F.col("positions").alias("_at"))
    joined = docs.withColumn("_row", row_key()).join(repeated, F.col("_row") == F.col("_key"), "left")
    lines = F.split("text", "\n")
    covered = F.array_distinct(F.flatten(F.transform("_at", lambda p: F.sequence(p, p + (WINDOW - 1)))))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), covered)
    kept_text = F.array_join(F.transform(kept, lambda i: F.col("_lines")[i]), "\n")
    return (
        joined.withColumns({
            "_lines": lines,
            "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
            "n_removed_lines": F.when(F.col("_at").isNull(), 0).otherwise(F.size(covered)),
        })
        .withColumn("text", F.when(F.col("_at").isNull(), F.col("text")).otherwise(kept_text))
        .drop("_row", "_key", "_at", "_lines")
    )


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its text after removal of repeated three-line windows."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
