"""Latest sign-in and number of sign-ins of every account, kept up to date as log lines arrive.

Spark's state holds the id of every sign-in for good, so a line that is
delivered again never counts twice, however late it comes. Ids are spread over
all tasks, also those of an account that signs in all the time. Behind that, a
streaming aggregate keeps one row per account.

Each batch appends the accounts that it changed under its own batch id; a batch
repeated after a stop replaces its rows. Both values of an account only ever
grow, so its current row is the maximum over what was stored. The state of
long-running streams is best kept in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from acctscope.plans.sign_ins import sign_ins
from acctscope.streaming.sources import read_table_stream, stream_folder

BATCH_COLUMN = "batch_id"
FILES_PER_BATCH = 64


def start_last_logins(log: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``log`` is a stream of sign_in_log lines."""
    accounts = sign_ins(log).dropDuplicates(["signin_id"]).groupBy("user_id").agg(
        F.max("signed_in").alias("last_login"), F.count("*").alias("sign_ins")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(sink)
        )

    writer = accounts.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_last_logins(spark: SparkSession, sink: str) -> DataFrame:
    """The current row of every account."""
    stored = spark.read.schema("user_id string, last_login date, sign_ins long").parquet(sink)
    return stored.groupBy("user_id").agg(F.max("last_login").alias("last_login"), F.max("sign_ins").alias("sign_ins"))


def account_last_login_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream the sign-in log of ``root`` to completion and return every account's row."""
    base = stream_folder(spark, "last_logins", root, "sign_in_log")
    log = read_table_stream(spark, root, "sign_in_log", files_per_batch=FILES_PER_BATCH)
    start_last_logins(log, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
    return read_last_logins(spark, f"{base}/sink")
