"""Stored snapshots of the account export and what changes between them.

Several past exports are kept side by side. Comparing them shows how last
sign-in dates move (a date that goes backwards or vanishes points to an
export error), how many accounts were active at each export's own date, and
which accounts appear or disappear between exports.

Every comparison is per account: rows are shuffled once by ``user_id`` and a
``lag`` window orders one account's snapshots (a handful of rows), so no task
ever holds more than one account's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.activity import classify_active
from acctscope.functions.aggregates import count_when
from acctscope.functions.dates import parse_compact_date, snapshot_date_of
from acctscope.functions.text import folder_text
from acctscope.sources.tables import read_table

# File-name stem that precedes the date label of each stored export.
SNAPSHOT_STEM = "AllUsers-"


def _snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_snapshots")


def account_histories(spark: SparkSession, root: str) -> DataFrame:
    """``snapshot_rows`` dealt by account, so that steps per account need no further shuffle."""
    return snapshot_rows(_snapshots(spark, root).repartition("user_id"))


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Distinct (snapshot_date, user_id) rows with email, created text and login date.

    Rows equal in (source, user_id) are copies, so one row per key is kept. They
    come sorted by account and date, as steps along an account's history need them.
    """
    return (
        snapshots.withColumn("snapshot_date", snapshot_date_of("source"))
        .dropDuplicates(["user_id", "snapshot_date"])
        .select(
            "snapshot_date",
            "user_id",
            "email",
            F.col("created_date").alias("created_text"),
            parse_compact_date("last_login").alias("last_login_date"),
        )
    )


def snapshot_long(spark: SparkSession, root: str) -> DataFrame:
    """Every stored export row with its file label and parsed last-login date."""
    snaps = _snapshots(spark, root)
    source = folder_text("source")
    return snaps.select(
        F.regexp_replace(source, "^.*?" + SNAPSHOT_STEM, "").alias("label"),
        folder_text("email").alias("email"),
        parse_compact_date(folder_text("last_login")).alias("last_login_date"),
    )


def login_steps_frame(rows: DataFrame, *more: str) -> DataFrame:
    """Every snapshot of an account with the one before; ``kind`` says if the login goes back or vanishes.

    ``more`` names further columns of ``rows`` to keep.
    """
    history = Window.partitionBy("user_id").orderBy("snapshot_date")
    paired = rows.select(
        "user_id",
        "email",
        F.lag("snapshot_date").over(history).alias("from_snapshot"),
        F.col("snapshot_date").alias("to_snapshot"),
        F.lag("last_login_date").over(history).alias("from_login"),
        F.col("last_login_date").alias("to_login"),
        *more,
    )
    kind = (
        F.when(F.col("from_login").isNull() | F.col("from_snapshot").isNull(), F.lit(None))
        .when(F.col("to_login").isNull(), F.lit("vanished"))
        .when(F.col("to_login") < F.col("from_login"), F.lit("backwards"))
    )
    return paired.withColumn("kind", kind)


def login_regressions_frame(rows: DataFrame) -> DataFrame:
    """Pairs of consecutive snapshots of an account where the login goes back or vanishes."""
    return login_steps_frame(rows).where(F.col("kind").isNotNull())


def login_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose last login moves backwards or disappears between stored exports."""
    return login_regressions_frame(account_histories(spark, root))


def active_by_snapshot_frame(rows: DataFrame) -> DataFrame:
    active = classify_active(
        parse_compact_date("created_text"), "last_login_date", F.col("snapshot_date"), 6
    )
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("accounts"),
        count_when(active == "yes").alias("active"),
        count_when(active.isNull()).alias("unknown"),
    )


def active_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, active and unknown-activity accounts in each export, at its own date."""
    return active_by_snapshot_frame(snapshot_rows(_snapshots(spark, root)))


def snapshot_account_churn_frame(rows: DataFrame) -> DataFrame:
    """Accounts added to and missing from each export compared with the one before.

    Each account's rows are counted by their date and the date of the export
    that held the account before. These counts, at most one for each pair of
    exports, tell how many accounts two neighbouring exports share; the rest
    were added or removed.
    """
    history = Window.partitionBy("user_id").orderBy("snapshot_date")
    pairs = rows.where("snapshot_date IS NOT NULL").select(
        "snapshot_date", F.lag("snapshot_date").over(history).alias("before")
    ).groupBy("snapshot_date", "before").agg(F.count("*").alias("accounts"))
    exports = pairs.groupBy("snapshot_date").agg(
        F.sum("accounts").alias("accounts"),
        F.collect_list(F.struct("before", "accounts")).alias("pairs"),
    )
    order = Window.orderBy("snapshot_date")  # one row per export
    compared = exports.select(
        "snapshot_date", "accounts", "pairs", F.lag("snapshot_date").over(order).alias("previous_date"),
        F.lag("accounts").over(order).alias("previous_accounts"),
    ).where("previous_date IS NOT NULL")
    shared = F.aggregate(
        F.filter("pairs", lambda p: p["before"] == F.col("previous_date")), F.lit(0).cast("long"), lambda n, p: n + p["accounts"]
    )
    return compared.select(
        "snapshot_date", "previous_date", (F.col("accounts") - shared).alias("added"),
        (F.col("previous_accounts") - shared).alias("removed"),
    )


def snapshot_account_churn(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that appear in and disappear from each stored export."""
    return snapshot_account_churn_frame(account_histories(spark, root))


def export_vs_last_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose login in the current export is earlier than, or missing against,
    the latest stored export."""
    snaps = _snapshots(spark, root)
    taken = snapshot_date_of("source")
    latest_date = snaps.agg(F.max(taken).alias("latest_date"))
    latest = snapshot_rows(snaps.join(F.broadcast(latest_date), taken == F.col("latest_date"))).select(
        "user_id", F.col("last_login_date").alias("snapshot_login")
    )
    export = read_table(spark, root, "account_export").dropDuplicates(["user_id"]).select(
        "user_id", "email", parse_compact_date("last_login").alias("export_login")
    )
    joined = export.join(latest, "user_id")
    kind = (
        F.when(F.col("snapshot_login").isNull(), F.lit(None))
        .when(F.col("export_login").isNull(), F.lit("vanished"))
        .when(F.col("export_login") < F.col("snapshot_login"), F.lit("backwards"))
    )
    return joined.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "user_id", "email", "snapshot_login", "export_login", "kind"
    )


def snapshot_wide_frame(rows: DataFrame, dates: list | None = None) -> DataFrame:
    """One row per account, one last-login column per stored export (named by date).

    Keyed by user_id, so each cell holds one value; the account's email of its
    latest export is shown. ``dates`` fixes the columns (and their order);
    without it the distinct snapshot dates are read first (one small job).
    """
    if dates is None:
        dates = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect() if r[0] is not None)
    return rows.groupBy("user_id").agg(
        F.max_by("email", "snapshot_date").alias("email"),
        *(F.max(F.when(F.col("snapshot_date") == d, F.col("last_login_date"))).alias(d.isoformat()) for d in dates),
    )


def snapshot_wide(spark: SparkSession, root: str) -> DataFrame:
    """Last-login date of every account in each stored export, side by side."""
    return snapshot_wide_frame(account_histories(spark, root))
