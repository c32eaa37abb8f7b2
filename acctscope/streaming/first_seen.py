"""First rates-portal row per email, kept as rows arrive.

Each micro-batch is reduced to its first row per email in stored order
(``min_by``, combined map-side, so a shared address costs one row per task),
then anti-joined with the emails already emitted by *earlier* batches and
appended to the sink under its batch id. Writing a batch replaces that batch
id's partition, so a batch replayed after a restart rewrites the same rows:
no email is lost or emitted twice, and an emitted row is never replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acctscope.operators.dedupe import keep_first
from acctscope.plans.extracts import rates_rows
from acctscope.streaming.sources import read_table_stream, stream_folder

BATCH_COLUMN = "batch_id"
FILES_PER_BATCH = 64  # each batch reads the emails of all earlier ones


def _emitted_before(spark: SparkSession, sink: str, batch_id: int) -> DataFrame | None:
    try:
        seen = spark.read.parquet(sink)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None  # nothing has been emitted yet
    return seen.where(F.col(BATCH_COLUMN) < batch_id).select("email")


def _not_in(first: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows of ``first`` with a new email; sorted and merged, as a broadcast would take all of ``seen`` to the driver."""
    return first.join(seen.hint("merge"), first["email"].eqNullSafe(seen["email"]), "left_anti")


def start_first_seen(
    rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream; ``rows`` is a stream of rates_extract rows with their order key."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = keep_first(rates_rows(batch), "email")
        seen = _emitted_before(spark, sink, batch_id)
        if seen is not None:
            first = _not_in(first, seen)
        (
            first.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink)
        )

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_first_seen(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select("email", "rates_permission", "rates_created_date")


def rates_stream_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Stream the rates extract of ``root`` to completion and return the first row per email."""
    base = stream_folder(spark, "rates_first_seen", root, "rates_extract")
    sink, checkpoint = f"{base}/sink", f"{base}/checkpoint"
    rows = read_table_stream(spark, root, "rates_extract", files_per_batch=FILES_PER_BATCH, ordered=True)
    start_first_seen(rows, sink, checkpoint).awaitTermination()
    return read_first_seen(spark, sink)
