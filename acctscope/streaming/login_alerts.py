"""Alert when a newly arrived export shows a last login going back or vanishing.

Export files arrive in date order (an export may span several files). Each
batch stores its alerts together with the latest row of every account seen so
far, under its own batch id. The next batch reads only these latest rows, puts
the new exports behind them and compares neighbours by the rules of the stored
snapshots. So an alert is given once, in the batch of the later export, and a
batch repeated after a stop replaces its rows. Rows of an export that is not
newer than an account's latest one are ignored.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acctscope.plans.snapshots import login_steps_frame, snapshot_rows
from acctscope.session import shared_dir
from acctscope.streaming.sources import read_table_stream

ALERT_COLUMNS = ["user_id", "email", "from_snapshot", "to_snapshot", "from_login", "to_login", "kind"]
BATCH_COLUMN = "batch_id"
STORED_SCHEMA = (
    "user_id string, email string, from_snapshot date, to_snapshot date, "
    "from_login date, to_login date, kind string, latest boolean, batch_id long"
)


def _stored(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(sink)


def _behind_latest(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """``latest`` rows of all accounts, and those of ``rows`` that are newer."""
    both = rows.withColumn("known_date", F.lit(None).cast("date")).unionByName(
        latest.withColumn("known_date", F.col("snapshot_date"))
    )
    known = F.max("known_date").over(Window.partitionBy("user_id"))
    return both.withColumn("known", known).where(
        "known_date IS NOT NULL OR known IS NULL OR snapshot_date > known"
    ).drop("known", "known_date")


def start_login_alerts(snapshots: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """``snapshots`` is a stream of account_snapshots rows, best one whole export per batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = snapshot_rows(batch.repartition("user_id")).drop("created_text").where("snapshot_date IS NOT NULL")
        if batch_id:
            latest = _stored(batch.sparkSession, sink).where((F.col(BATCH_COLUMN) == batch_id - 1) & F.col("latest"))
            rows = _behind_latest(rows, latest.select(
                F.col("to_snapshot").alias("snapshot_date"), "user_id", "email", F.col("to_login").alias("last_login_date")
            ))
        following = F.lead("to_snapshot").over(Window.partitionBy("user_id").orderBy("to_snapshot"))
        (
            login_steps_frame(rows).withColumn("latest", following.isNull())
            .where("latest OR kind IS NOT NULL")
            .withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink)
        )

    writer = snapshots.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return _stored(spark, sink).where("kind IS NOT NULL").select(ALERT_COLUMNS)


def alerts_from_files(
    spark: SparkSession, files: str, pattern: str = "*.parquet", files_per_batch: int = 32
) -> DataFrame:
    """Run the alert stream over the export files matched by ``files`` (oldest first).

    ``files`` is a folder or a glob of folders holding the Parquet files of
    the exports, written in export-date order; each micro-batch takes at most
    ``files_per_batch`` of them. Sink and checkpoint live in the shared
    folder, keyed by ``files``, so running again resumes the same stream.
    """
    key = hashlib.sha1(files.encode()).hexdigest()[:12]
    base = os.path.join(shared_dir(spark), "streams", f"login_regressions-{key}")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    stream = read_table_stream(spark, files, "account_snapshots", files_per_batch=files_per_batch, pattern=pattern)
    start_login_alerts(stream, sink, checkpoint).awaitTermination()
    return read_alerts(spark, sink)
