"""Running count of accounts created per month as export lines arrive.

Each line is judged alone by the cleaning rules, so the stream is a plain
streaming aggregate: Spark keeps one count per month in its state store,
versioned with the checkpoint, so a restart resumes exactly where the last
committed batch ended. After every batch the complete (month-sized) result
replaces the sink table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from acctscope.plans.accounts import account_base_frame, monthly_creations_frame
from acctscope.streaming.sources import read_table_stream, stream_folder

FILES_PER_BATCH = 64  # each batch reads and writes the state of every partition, however few lines it has


def start_monthly_counts(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    counts = monthly_creations_frame(account_base_frame(lines))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def monthly_creations_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the account export of ``root`` to completion; return counts per month."""
    base = stream_folder(spark, "monthly_creations", root, "account_export")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    lines = read_table_stream(spark, root, "account_export", files_per_batch=FILES_PER_BATCH)
    start_monthly_counts(lines, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink).select("created_month", "Count")
