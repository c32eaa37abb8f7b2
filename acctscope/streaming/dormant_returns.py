"""Alert when an account signs in again after more than twelve months.

Log lines may arrive in any order, so a late one can fall into an absence that
was reported before. Spark's state therefore keeps the distinct days on which
each account signed in, and every batch states anew the alerts of the accounts it
brought new days for. An account has at most one entry per day, however often it
signs in, and lines of one batch are combined in each task first.

Each batch stores its accounts under its own batch id; a batch repeated after a
stop replaces its rows. An account's current alerts are those of its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acctscope.plans.sign_ins import sign_ins
from acctscope.streaming.sources import read_table_stream, stream_folder

AWAY_MONTHS = 12
BATCH_COLUMN = "batch_id"
FILES_PER_BATCH = 64
STORED_SCHEMA = (
    "user_id string, alerts array<struct<previous_on: date, returned_on: date>>, batch_id long"
)


def start_return_alerts(log: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``log`` is a stream of sign_in_log lines."""
    accounts = sign_ins(log).groupBy("user_id").agg(F.collect_set("signed_in").alias("days"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        days = F.array_sort("days")
        pairs = F.arrays_zip(
            F.slice(days, 1, F.size("days") - 1).alias("previous_on"), F.slice(days, 2, F.size("days") - 1).alias("returned_on")
        )
        alerts = F.filter(pairs, lambda p: p["returned_on"] > F.add_months(p["previous_on"], AWAY_MONTHS))
        (
            batch.where(F.size("days") > 1)  # the first day gives no alert
            .select("user_id", alerts.alias("alerts"), F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink)
        )

    writer = accounts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_return_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts that hold by now."""
    latest = spark.read.schema(STORED_SCHEMA).parquet(sink).groupBy("user_id").agg(F.max_by("alerts", BATCH_COLUMN).alias("alerts"))
    return latest.select("user_id", F.inline("alerts")).withColumn("days_away", F.datediff("returned_on", "previous_on"))


def dormant_return_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sign-in log of ``root`` to completion and return all alerts."""
    base = stream_folder(spark, "dormant_returns", root, "sign_in_log")
    log = read_table_stream(spark, root, "sign_in_log", files_per_batch=FILES_PER_BATCH)
    start_return_alerts(log, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return read_return_alerts(spark, f"{base}/sink")
