"""Profile of the account export: cleaning, activity and creation reports.

The export holds one line per directory account with text timestamps
(``yyyyMMddHHmmss.0Z``). Profiling keeps lines whose creation time starts
with '20', parses the dates tolerantly, drops the bulk-migration month
(January 2016) and classifies each account as active or not within 6 and 12
months of an as-of date. All of it is one narrow stage over the scan; each
report adds one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF, as_date, classify_active
from acctscope.functions.aggregates import count_when, ratio
from acctscope.functions.dates import parse_compact_date, parse_compact_month
from acctscope.functions.percent import percent_label
from acctscope.functions.text import normalize_email
from acctscope.operators.totals import add_total_row, small_report
from acctscope.sources.tables import read_table

# Creation month of the bulk migration into the directory; its accounts were
# not created by people and are left out of every profile.
MIGRATION_MONTH = "2016-01-01"
# Creation times of real accounts start with these two characters; header
# text, '#N/A', 'NULL' and other broken lines do not.
VALID_PREFIX = "20"


def _export(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "account_export")


def _parsed(export: DataFrame) -> DataFrame:
    return export.withColumns(
        {
            "_valid_line": F.coalesce(F.col("created_date").startswith(VALID_PREFIX), F.lit(False)),
            "_created_month": parse_compact_month("created_date"),
        }
    )


def account_base_frame(export: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned accounts: parsed dates for every valid export line, repeats kept.

    ``keep`` names extra export columns to carry along (e.g. user_id).
    """
    return (
        _parsed(export)
        .where(F.col("_valid_line"))
        .where(F.col("_created_month") != F.to_date(F.lit(MIGRATION_MONTH)))
        .select(
            "email",
            parse_compact_date("created_date").alias("created_date"),
            F.col("_created_month").alias("created_month"),
            F.substring("created_date", 1, 4).try_cast("int").alias("created_year"),
            parse_compact_date("last_login").alias("last_login_date"),
            "last_login",
            *keep,
        )
    )


def account_base(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned account table: email, creation date/month/year and last-login date."""
    return account_base_frame(_export(spark, root)).drop("last_login")


def account_export_rejects_frame(export: DataFrame) -> DataFrame:
    """Export lines that cleaning drops, each with the reason it was dropped."""
    month = F.col("_created_month")
    reason = (
        F.when(~F.col("_valid_line"), F.lit("bad_line"))
        .when(month == F.to_date(F.lit(MIGRATION_MONTH)), F.lit("migration_month"))
        .when(month.isNull(), F.lit("no_month"))
    )
    return (
        _parsed(export)
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("user_id", "email", "created_date", "last_login", "display_name", "reason")
    )


def account_export_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of dropped export lines with reason bad_line, migration_month or no_month."""
    return account_export_rejects_frame(_export(spark, root))


def with_activity(base: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add active_6 and active_12 ('yes', 'no' or NULL when unknown)."""
    return base.withColumns(
        {
            "active_6": classify_active("created_date", "last_login_date", as_of, 6),
            "active_12": classify_active("created_date", "last_login_date", as_of, 12),
        }
    )


def account_activity_detail(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every cleaned account row classified as active within 6 and 12 months."""
    return with_activity(account_base_frame(_export(spark, root)), as_of).select(
        "email", "created_date", "last_login_date", "active_6", "active_12"
    )


def _yearly_counts(activity: DataFrame) -> DataFrame:
    """Per creation year: rows, active 6 m and active 12 m (NULL when none)."""
    return activity.groupBy("created_year").agg(
        F.count(F.lit(1)).alias("count"),
        F.nullif(count_when(F.col("active_6") == "yes"), F.lit(0)).alias("active_6_months"),
        F.nullif(count_when(F.col("active_12") == "yes"), F.lit(0)).alias("active_12_months"),
    )


def accounts_by_year_frame(activity: DataFrame) -> DataFrame:
    """Accounts per creation year with 6 and 12 month activity, plus a 'Total' row."""
    yearly = _yearly_counts(activity)
    totals = add_total_row(
        yearly, "created_year", ["count", "active_6_months", "active_12_months"]
    )
    report = totals.select(
        "created_year",
        F.col("count").cast("bigint").alias("count"),
        F.col("active_6_months").cast("bigint").alias("active_6_months"),
        ratio("active_6_months", "count").alias("percent_active_6"),
        F.col("active_12_months").cast("bigint").alias("active_12_months"),
        ratio("active_12_months", "count").alias("percent_active_12"),
    )
    return small_report(report, (F.col("created_year") == "Total"), "created_year")


def _activity(spark: SparkSession, root: str, as_of) -> DataFrame:
    return with_activity(account_base_frame(_export(spark, root)), as_of)


def accounts_by_year_active_6_12(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts per creation year with 6- and 12-month active counts and shares."""
    return accounts_by_year_frame(_activity(spark, root, as_of))


def one_window(report: DataFrame, months: int) -> DataFrame:
    suffix = str(months)
    return report.select(
        "created_year",
        "count",
        F.col(f"active_{suffix}_months").alias("active"),
        F.col(f"percent_active_{suffix}").alias("percent_active"),
    )


def accounts_by_year_active_6m(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts per creation year, active in the last 6 months, share, with a total row."""
    return one_window(accounts_by_year_active_6_12(spark, root, as_of), 6)


def accounts_by_year_active_12m(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts per creation year, active in the last 12 months, share, with a total row."""
    return one_window(accounts_by_year_active_6_12(spark, root, as_of), 12)


def percent_labels_frame(yearly: DataFrame) -> DataFrame:
    """Display label of percent_active with one accuracy for the whole column."""
    whole = Window.partitionBy(F.lit(0))
    return yearly.select(
        "created_year", "percent_active", percent_label("percent_active", whole).alias("label")
    )


def percent_labels_by_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Labels such as '47%' or '46.9%' for the yearly 6-month active share."""
    return percent_labels_frame(accounts_by_year_active_6m(spark, root, as_of))


def login_year_by_created_year_frame(base: DataFrame) -> DataFrame:
    """Rows per (last-login year, creation year) with a total row.

    The total row sums every numeric column but the first, as the published
    report does, so its created_year is a sum of years.
    """
    login_year = F.when(
        F.substring("last_login", 1, 4).rlike("^[0-9]{4}$"),
        F.substring("last_login", 1, 4).cast("int"),
    )
    pairs = base.groupBy(login_year.alias("last_login_year"), "created_year").agg(
        F.count(F.lit(1)).alias("Count")
    )
    pairs = pairs.withColumn("created_year", F.col("created_year").cast("bigint"))
    report = add_total_row(pairs, "last_login_year", ["created_year", "Count"])
    return small_report(
        report, F.col("last_login_year") == "Total", F.col("last_login_year").asc_nulls_last(), "created_year"
    )


def login_year_by_created_year(spark: SparkSession, root: str) -> DataFrame:
    """Cross count of accounts by last-login year and creation year, with a total row."""
    return login_year_by_created_year_frame(account_base_frame(_export(spark, root)))


def created_year_month_frame(base: DataFrame) -> DataFrame:
    return base.groupBy("created_year", "created_month").agg(F.count(F.lit(1)).alias("Count"))


def created_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Accounts created per year and calendar month."""
    return created_year_month_frame(account_base_frame(_export(spark, root)))


def monthly_creations_frame(base: DataFrame) -> DataFrame:
    return base.groupBy("created_month").agg(F.count(F.lit(1)).alias("Count"))


def monthly_creations(spark: SparkSession, root: str) -> DataFrame:
    """Monthly series of accounts created (months without accounts are absent)."""
    return monthly_creations_frame(account_base_frame(_export(spark, root)))


def duplicate_email_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Emails held by two or more distinct accounts, with accounts and line counts."""
    export = _export(spark, root)
    return (
        export.groupBy("email")
        .agg(F.count_distinct("user_id").alias("accounts"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("accounts") >= 2)
    )


def email_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Emails that differ only in letter case or surrounding white space."""
    export = _export(spark, root).withColumn("norm_email", normalize_email("email"))
    return (
        export.where(F.col("norm_email").isNotNull())
        .groupBy("norm_email")
        .agg(
            F.count_distinct("email").alias("spellings"),
            F.count_distinct("user_id").alias("accounts"),
        )
        .where(F.col("spellings") >= 2)
    )


def dormant_accounts(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts not used within 12 months of as_of (unknown activity excluded)."""
    base = account_base_frame(_export(spark, root), keep=("user_id",))
    active = classify_active("created_date", "last_login_date", as_of, 12)
    return base.where(active == "no").dropDuplicates(["user_id"]).select(
        "user_id",
        "email",
        "created_date",
        "last_login_date",
        F.datediff(as_date(as_of), F.col("last_login_date")).alias("days_since_login"),
    )


# Quantiles of days since last sign-in and the relative rank error allowed.
RECENCY_QUANTILES = (0.5, 0.9, 0.99)
RECENCY_ACCURACY = 10000


def login_recency_quantiles(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days since last sign-in."""
    base = account_base_frame(_export(spark, root)).where(F.col("last_login_date").isNotNull())
    days = F.datediff(as_date(as_of), F.col("last_login_date"))
    qs = F.array(*[F.lit(q) for q in RECENCY_QUANTILES])
    agg = base.agg(F.percentile_approx(days, qs, RECENCY_ACCURACY).alias("days"))
    return agg.select(F.inline(F.arrays_zip(qs, F.col("days")))).toDF("q", "days").select(
        F.col("q").cast("double").alias("q"), F.col("days").cast("double").alias("days")
    )


def account_email_components(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of directory accounts linked through shared (normalized) emails.

    Nodes are the user_ids of the export and of the stored snapshots; two are
    linked when any of their rows give the same trimmed, lower-cased email.
    """
    from acctscope.operators.components import connected_components

    rows = read_table(spark, root, "account_export").select("user_id", "email").unionByName(
        read_table(spark, root, "account_snapshots").select("user_id", "email")
    )
    nodes = rows.select(F.col("user_id").alias("node"))
    edges = rows.select(F.col("user_id").alias("node"), normalize_email("email").alias("key"))
    found = connected_components(nodes, edges)
    return found.select(F.col("node").alias("user_id"), "component", F.col("size").cast("bigint").alias("size"))
