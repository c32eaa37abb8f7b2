"""Remove accounts that nobody uses, and the service rows of the people who held them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF
from acctscope.plans.account_history import known_email
from acctscope.plans.accounts import dormant_accounts
from acctscope.plans.jobs import job_dir
from acctscope.plans.quality import EMAIL_COLUMNS
from acctscope.sources.scratch import stored
from acctscope.sources.tables import ROW_ORDER, read_table, table_path

DIRECTORY_TABLES = ("account_export", "account_snapshots")
ACCOUNT_TABLES = (*DIRECTORY_TABLES, "sign_in_log")


def purge_job(spark: SparkSession, root: str, output_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write all tables of ``root`` to ``output_dir`` without accounts dormant at ``as_of``.

    Service rows go if their email belongs to a leaving account and to no staying
    one. Rows that stay are unchanged, those of services also in their order,
    which decides an email's first row. The tables of ``root`` are only read.
    Returns kept and removed rows per table.
    """
    leaving = stored(dormant_accounts(spark, root, as_of).select("user_id"), "leaving-accounts")
    holders = reduce(DataFrame.unionByName, [
        read_table(spark, root, name).select("user_id", known_email("email").alias("_email")) for name in DIRECTORY_TABLES
    ]).where("_email IS NOT NULL").join(leaving.withColumn("leaves", F.lit(True)), "user_id", "left")
    # Stored before the joins, so that Spark can split an email or account that very many rows have.
    emails = stored(
        holders.groupBy("_email").agg(F.every(F.coalesce("leaves", F.lit(False))).alias("gone")).where("gone").select("_email"),
        "leaving-emails",
    )
    counts = []
    for name in (*ACCOUNT_TABLES, *(t for t in EMAIL_COLUMNS if t not in DIRECTORY_TABLES)):
        if name in ACCOUNT_TABLES:
            kept = read_table(spark, root, name).join(leaving, "user_id", "left_anti")
        else:
            rows = read_table(spark, root, name, ordered=True).withColumn("_email", known_email(EMAIL_COLUMNS[name]))
            kept = rows.join(emails, "_email", "left_anti").orderBy(ROW_ORDER).drop("_email", ROW_ORDER)
        columns = read_table(spark, root, name).columns
        kept.select(*columns).write.mode("overwrite").parquet(table_path(output_dir, name))
        # Both counts come from the files' footers.
        before, after = (read_table(spark, folder, name).count() for folder in (root, output_dir))
        counts.append((name, after, before - after))
    return spark.createDataFrame(counts, "table_name string, kept long, removed long")


def dormant_account_purge_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean copies of all tables in the shared folder; returns kept and removed rows per table."""
    return purge_job(spark, root, job_dir(spark, "dormant_account_purge", root, as_of), as_of)
