"""Text tables and stored intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.sources.scratch import ScratchTable, bucketed


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Bytes that Spark hands to a Python step at a time. The default of 64 MB, held by both sides
# of several tasks at once, would take more memory than the steps themselves.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, label: str, bucket_key: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps then read files instead of repeating the work, also after an
    executor is lost. With ``bucket_key``, joins by that column don't move the rows.
    """
    conf = df.sparkSession.conf
    usual = conf.get(BATCH_BYTES)
    conf.set(BATCH_BYTES, "8m")
    try:
        return bucketed(df, label, bucket_key) if bucket_key else ScratchTable(df, label).rows
    finally:
        conf.set(BATCH_BYTES, usual)


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """128-bit key of a document row; rows equal in id and text share it."""
    return F.unhex(F.md5(F.concat(
        F.coalesce(F.col(doc_id).cast("string"), F.lit("null")),
        F.when(F.col(text).isNull(), "-").otherwise("+"),
        F.coalesce(F.col(text), F.lit("")),
    )))
