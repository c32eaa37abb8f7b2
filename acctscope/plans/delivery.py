"""From delivered CSV files to every report.

A delivery is a folder: ``<table>.csv`` for most tables, and one folder of
CSV files for each table that comes in monthly files or dated exports. The job
loads each table once, writes it as Parquet, and makes all reports from these
stored tables, so a lost executor never sends a task back to the CSV files.
All outputs are overwritten by the next run for the same folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF
from acctscope.functions.aggregates import count_when
from acctscope.functions.text import MISSING_TEXT
from acctscope.plans import snapshots
from acctscope.plans.jobs import publish, publish_profile, publish_usage
from acctscope.plans.quality import EMAIL_COLUMNS
from acctscope.sources.files import FILE, MISSING, read_delivered, without_headers
from acctscope.sources.scratch import ScratchTable
from acctscope.sources.tables import ROW_ORDER, TABLES

# Tables delivered as a folder of files: the folder, and the column that names a row's file.
FILE_FOLDERS = {
    "account_snapshots": ("exports/all-users-past/", "source"),
    "venue_hire": ("venue-hire/", "source_file"),
    "form_orders": ("form-orders/", "source_file"),
}


def load_delivery(spark: SparkSession, delivery: str, out: str) -> dict[str, DataFrame]:
    """Load every table of the folder ``delivery`` and store its records under ``out``."""
    loaded = {}
    for name in EMAIL_COLUMNS:
        folder, source_column = FILE_FOLDERS.get(name, ("", None))
        paths = f"{delivery.rstrip('/')}/{folder}*.csv" if folder else f"{delivery.rstrip('/')}/{name}.csv"
        own = [c for c in TABLES[name] if c != source_column]
        loaded[name] = publish(read_delivered(spark, paths, own, folder), f"{out}/tables/{name}")
    return loaded


def delivered_files_frame(loaded: dict[str, DataFrame]) -> DataFrame:
    """One row per delivered file: its rows, distinct emails and the columns it lacks."""
    parts = []
    for name, records in loaded.items():
        email = F.when(F.col(f"{ROW_ORDER}.row") > 0, F.col(EMAIL_COLUMNS[name]))
        parts.append(records.groupBy(F.lit(name).alias("table_name"), F.col(FILE).alias("file")).agg(
            count_when(F.col(f"{ROW_ORDER}.row") > 0).cast("bigint").alias("rows"),
            F.count_distinct(F.when(~email.isin("", MISSING_TEXT), email)).alias("emails"),
            F.max(MISSING).alias("missing_columns"),
        ))
    return reduce(DataFrame.unionByName, parts)


def delivery_job(spark: SparkSession, delivery: str, output_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load a delivery and publish the profile, usage and snapshot reports.

    Returns the published list of delivered files.
    """
    out = output_dir.rstrip("/")
    loaded = load_delivery(spark, delivery, out)
    files = publish(delivered_files_frame(loaded), f"{out}/delivered_files")
    tables = {name: without_headers(df, FILE_FOLDERS.get(name, ("", None))[1]) for name, df in loaded.items()}
    publish_profile(tables["account_export"], out, as_of)
    publish_usage(tables, out, as_of)
    exports = snapshots.snapshot_rows(tables["account_snapshots"].repartition("user_id"))
    # Both reports need each account's exports without copies, which are sorted out once.
    steps = ScratchTable(snapshots.login_steps_frame(exports, "created_text"), "login-steps")
    publish(steps.rows.where("kind IS NOT NULL").drop("created_text"), f"{out}/login_regressions")
    publish(snapshots.active_by_snapshot_frame(steps.rows.select(
        F.col("to_snapshot").alias("snapshot_date"), "created_text", F.col("to_login").alias("last_login_date")
    )), f"{out}/active_by_snapshot")
    steps.delete()
    return files
