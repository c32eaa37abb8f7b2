"""Whole jobs: read the exports, build the tables, publish every report.

Each job writes its outputs as Parquet folders under ``output_dir`` with
overwrite semantics, so a rerun with the same inputs rewrites identical
outputs and never appends. Expensive intermediate tables (the cleaned
accounts, the enriched account table, the usage signatures) are written once
and read back: the write cuts the lineage, every later report starts from
stored data, and a lost executor only costs the tasks of the current stage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF
from acctscope.plans import accounts as acc
from acctscope.plans import quality, snapshots, usage
from acctscope.session import shared_dir
from acctscope.sources.tables import read_table, with_row_order


def publish(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` (replacing what a previous run wrote) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _as_text(df: DataFrame) -> DataFrame:
    """Every column read as text, as the raw exports deliver them."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])


def _text_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    df = _as_text(read_table(spark, root, name))
    return with_row_order(df) if ordered else df


def publish_profile(export: DataFrame, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cleaned accounts plus yearly, login-year and monthly reports; returns the yearly one."""
    base = publish(acc.account_base_frame(export), f"{out}/account_base")
    activity = acc.with_activity(base, as_of)
    by_year = publish(acc.accounts_by_year_frame(activity), f"{out}/accounts_by_year_active_6_12")
    publish(acc.login_year_by_created_year_frame(base), f"{out}/login_year_by_created_year")
    publish(acc.created_year_month_frame(base), f"{out}/created_year_month")
    publish(acc.monthly_creations_frame(base), f"{out}/monthly_creations")
    return by_year


def account_profile_job(spark: SparkSession, root: str, output_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profile the export: cleaned table plus yearly, login-year and monthly reports.

    Returns the published accounts-by-year report (6 and 12 month activity).
    """
    return publish_profile(_text_table(spark, root, "account_export"), output_dir.rstrip("/"), as_of)


def _sources_as_text(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    tables = {
        name: _text_table(spark, root, name, ordered=True)
        for name in (
            "rates_extract", "dog_registrations", "accommodation_bookings", "aux_accounts",
            "room_bookings", "venue_hire", "sports_casual", "sports_seasonal", "form_orders",
            "solicitor_users",
        )
    }
    tables["account_export"] = _text_table(spark, root, "account_export")
    return tables


def publish_usage(tables: dict[str, DataFrame], out: str, as_of, with_matrix: bool = True) -> dict[str, DataFrame]:
    """Enriched account table and every usage report of ``tables`` (extracts with their order key)."""
    enriched = publish(usage.usage_frame(tables, as_of), f"{out}/account_usage_enriched")
    signatures = publish(usage.usage_signatures(enriched), f"{out}/usage_signatures")
    reports = {"enriched": enriched}
    reports["service_usage"] = publish(usage.service_usage_frame(signatures), f"{out}/service_usage")
    reports["service_count_distribution"] = publish(
        usage.distribution_frame(enriched), f"{out}/service_count_distribution"
    )
    reports["source_freshness"] = publish(quality.source_freshness_frame(tables), f"{out}/source_freshness")
    overlap = publish(usage.overlap_long_frame(signatures), f"{out}/service_overlap_long")
    # Every service's own overlap table in one write: one folder per base
    # service (base=<code>), read back with the base as a partition column.
    overlap.select("base", "other", "total", "percent_users").write.mode("overwrite").partitionBy(
        "base"
    ).parquet(f"{out}/overlap_by_service")
    publish(usage.single_service_frame(overlap, reports["service_usage"]), f"{out}/single_service_users")
    if with_matrix:
        publish(usage.aux_activity_frame(signatures), f"{out}/aux_account_activity")
        matrix = publish(usage.co_usage_matrix_frame(overlap), f"{out}/co_usage_matrix")
        publish(usage.co_usage_long_frame(matrix), f"{out}/co_usage_long")
    return reports


def cross_reference_job(spark: SparkSession, root: str, output_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Match every service extract to the accounts and publish all usage reports.

    Returns the published enriched account table.
    """
    out = output_dir.rstrip("/")
    reports = publish_usage(_sources_as_text(spark, root), out, as_of)
    return reports["enriched"].select(*usage.USAGE_COLUMNS)


def dashboard_refresh_job(spark: SparkSession, root: str, output_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh every table the account dashboard shows, all from one as-of date.

    Returns the published service usage table.
    """
    out = output_dir.rstrip("/")
    tables = _sources_as_text(spark, root)
    base = acc.account_base_frame(tables["account_export"])
    yearly = acc.accounts_by_year_frame(acc.with_activity(base, as_of))
    publish(
        yearly.select("created_year", "count", F.col("active_6_months").alias("active"),
                      F.col("percent_active_6").alias("percent_active")),
        f"{out}/accounts_by_year_active_6m",
    )
    publish(acc.monthly_creations_frame(base), f"{out}/monthly_creations")
    reports = publish_usage(tables, out, as_of, with_matrix=False)
    return reports["service_usage"]


def job_dir(spark: SparkSession, name: str, *inputs: object) -> str:
    """The job's folder for these inputs: a rerun replaces its outputs, other inputs have their own."""
    key = hashlib.sha256(repr([str(i) for i in inputs]).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/jobs/{name}-{key}"


def account_profile_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profiling job into the session's shared folder; returns the by-year report."""
    return account_profile_job(spark, root, job_dir(spark, "account_profile", root, as_of), as_of)


def cross_reference_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cross-reference job into the session's shared folder; returns the enriched table."""
    return cross_reference_job(spark, root, job_dir(spark, "cross_reference", root, as_of), as_of)


def dashboard_refresh_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dashboard refresh into the session's shared folder; returns service usage."""
    return dashboard_refresh_job(spark, root, job_dir(spark, "dashboard", root, as_of), as_of)


# ---------------------------------------------------------------------------
# Stored snapshot table.

def ingest_snapshots(spark: SparkSession, batches: DataFrame, target_dir: str) -> DataFrame:
    """Upsert snapshot files into one table keyed by (snapshot_date, user_id).

    ``batches`` holds the rows of one or more delivered export files (column
    ``source`` names the file). Rows are stored partitioned by snapshot date
    and written with dynamic partition overwrite: loading a file replaces
    exactly its snapshot's partition, so reloading a file, loading files in
    any order, or rerunning after a stop always leaves the same table. Nothing
    is committed until a write completes, so a stopped run leaves each
    partition either old or new, never mixed. A manifest of loaded files
    (``<target_dir>/loaded_files``) records the file, its date and row count.
    """
    target = target_dir.rstrip("/")
    rows = snapshots.snapshot_rows(batches)
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(f"{target}/account_snapshots")
    )
    manifest = batches.groupBy("source").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "snapshot_date", snapshots.snapshot_date_of("source")
    )
    (
        manifest.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(f"{target}/loaded_files")
    )
    return stored_snapshots(spark, target)


def stored_snapshots(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored snapshot table."""
    stored = spark.read.parquet(f"{target_dir.rstrip('/')}/account_snapshots")
    return stored.select(
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        "user_id", "email", "created_text", "last_login_date",
    )


def snapshot_ingest_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load every account export of ``root`` into its snapshot table in the shared folder.

    Returns the rows of these exports. Exports loaded earlier and no longer in
    ``root`` stay in the stored table.
    """
    batches = read_table(spark, root, "account_snapshots")
    dates = batches.select(snapshots.snapshot_date_of("source").alias("snapshot_date")).distinct()
    stored = ingest_snapshots(spark, batches, job_dir(spark, "snapshot_store", root))
    return stored.join(F.broadcast(dates), "snapshot_date", "left_semi")  # one row per export
