"""Data-quality reports over the export and the service extracts.

How current each extract is, how many of its dates cannot be read, how many
distinct emails it holds and how many of them match no directory account.
Each report stacks a handful of one-row (or few-row) aggregates, one per
source, so every source is scanned once and only its needed columns are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.aggregates import count_when, max_strict
from acctscope.functions.dates import parse_compact_date, parse_day_month_year, parse_iso_date
from acctscope.functions.text import MISSING_TEXT, folder_text
from acctscope.operators.dedupe import keep_first
from acctscope.plans import extracts as ex
from acctscope.plans.accounts import account_base_frame
from acctscope.plans.usage import load_sources
from acctscope.sources.tables import read_table

# Text shown for a source whose extract carries no usable date.
UNKNOWN_DATE = "Unknown"


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def source_freshness_frame(tables: dict[str, DataFrame], strict: bool = True) -> DataFrame:
    """Latest date per source of ``tables`` (extracts with their order key, and the account export)."""
    spark = tables["account_export"].sparkSession
    latest = max_strict if strict else F.max

    def one(source: str, df: DataFrame, column: str, as_text: bool = False) -> DataFrame:
        value = latest(F.col(column))
        value = value if as_text else F.date_format(value, "yyyy-MM-dd")
        return df.agg(value.cast("string").alias("max_date")).select(
            F.lit(source).alias("source"), "max_date"
        )

    accounts = account_base_frame(tables["account_export"])
    orders = tables["form_orders"].select(folder_text("lodged_date").alias("lodged_date"))
    parts = [
        one("accounts", accounts, "created_date"),
        one("rates", keep_first(ex.rates_rows(tables["rates_extract"]), "email"), "rates_created_date"),
        one("dogs", keep_first(ex.dogs_rows(tables["dog_registrations"]), "email"), "dogs_created_date"),
        one("accommodation", keep_first(ex.accommodation_rows(tables["accommodation_bookings"]), "email"), "accomm_created_date"),
        one("library_room", keep_first(ex.room_rows(tables["room_bookings"]), "email"), "room_booking_date"),
        one("sports", ex.sports_first_by_email_frame(tables["sports_casual"], tables["sports_seasonal"]),
            "sports_created_date"),
        one("orders", orders, "lodged_date", as_text=True),
        one("solicitors", keep_first(ex.solicitors_rows(tables["solicitor_users"]), "email"), "solicitors_created_date"),
    ]
    venue = spark.range(1).select(F.lit("venue").alias("source"), F.lit(UNKNOWN_DATE).alias("max_date"))
    return _stack(parts + [venue])


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest date per source; NULL when any date of that source is missing."""
    return source_freshness_frame(load_sources(spark, root))


def source_freshness_na_rm(spark: SparkSession, root: str) -> DataFrame:
    """Latest date per source, skipping missing dates."""
    return source_freshness_frame(load_sources(spark, root), strict=False)


# (table, column, reading rule) for every date column of the extracts. The
# rule is the one the reports use for that column.
def _date_rules() -> list[tuple[str, str, Column]]:
    return [
        ("account_export", "created_date", parse_compact_date("created_date")),
        ("account_export", "last_login", parse_compact_date("last_login")),
        ("rates_extract", "datetime", parse_day_month_year("datetime", 10)),
        ("dog_registrations", "created_date", parse_day_month_year("created_date", 10)),
        ("accommodation_bookings", "booking_creation_date",
         parse_day_month_year("booking_creation_date", 10)),
        ("aux_accounts", "last_authenticated_date", parse_day_month_year("last_authenticated_date", 10)),
        ("aux_accounts", "created_date", parse_day_month_year("created_date")),
        ("room_bookings", "booking_start_date", parse_day_month_year("booking_start_date")),
        ("sports_casual", "date_created", parse_day_month_year("date_created")),
        ("sports_seasonal", "date_created", parse_day_month_year("date_created")),
        ("solicitor_users", "created_ts", parse_iso_date("created_ts", 10)),
    ]


def extract_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per source date column: rows, missing values and values that are not dates."""
    by_table: dict[str, list[tuple[str, Column]]] = {}
    for table, column, parsed in _date_rules():
        by_table.setdefault(table, []).append((column, parsed))
    parts = []
    for table, rules in by_table.items():
        df = read_table(spark, root, table)
        aggs, rows = [F.count(F.lit(1)).alias("rows")], []
        for i, (column, parsed) in enumerate(rules):
            raw = F.col(column)
            missing = raw.isNull() | raw.isin("", MISSING_TEXT)
            aggs.append(count_when(missing).alias(f"m{i}"))
            aggs.append(count_when(~missing & parsed.isNull()).alias(f"u{i}"))
            rows.append(F.struct(F.lit(column).alias("column"), F.col(f"m{i}").alias("missing"),
                                 F.col(f"u{i}").alias("unparsable")))
        one = df.agg(*aggs).select("rows", F.inline(F.array(*rows)))
        parts.append(one.select(F.lit(table).alias("source"), "column",
                                F.col("rows").cast("bigint").alias("rows"),
                                F.col("missing").cast("bigint").alias("missing"),
                                F.col("unparsable").cast("bigint").alias("unparsable")))
    return _stack(parts)


# Email column of every table that has one.
EMAIL_COLUMNS = {
    "account_export": "email",
    "account_snapshots": "email",
    "rates_extract": "email",
    "dog_registrations": "owner_email",
    "accommodation_bookings": "customer_email",
    "aux_accounts": "profile_email",
    "room_bookings": "profile_email",
    "venue_hire": "profile_email",
    "sports_casual": "registration_email",
    "sports_seasonal": "primary_email_address",
    "form_orders": "email",
    "solicitor_users": "p_uid",
}
# Size of the HyperLogLog sketch, as log2 of its registers: 2^16 registers
# give about 0.4 % relative standard error, so estimates stay well within 2 %
# of the exact count. The sketch is one binary per task (tens of kB), merged
# map-side, whatever the table size.
SKETCH_LG_K = 16


def approx_distinct_emails_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct stored email values per table (HyperLogLog sketch)."""
    parts = [
        read_table(spark, root, table).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LG_K)).cast("double").alias("estimate")
        ).select(F.lit(table).alias("source"), "estimate")
        for table, column in EMAIL_COLUMNS.items()
    ]
    return _stack(parts)


def _extract_emails(spark: SparkSession, root: str) -> DataFrame:
    """(source, email) for every email a service extract holds after its text rule."""
    def o(name: str) -> DataFrame:
        return read_table(spark, root, name, ordered=True)

    sources = {
        "rates": ex.rates_rows(o("rates_extract")),
        "dogs": ex.dogs_rows(o("dog_registrations")),
        "accommodation": ex.accommodation_rows(o("accommodation_bookings")),
        "aux": ex.aux_rows(o("aux_accounts")),
        "library_room": ex.room_rows(o("room_bookings")),
        "venue": ex.venue_rows(o("venue_hire")),
        "sports": ex.sports_rows(o("sports_casual"), "casual").unionByName(
            ex.sports_rows(o("sports_seasonal"), "seasonal")),
        "orders": ex.order_rows(o("form_orders")).where(F.col("class").isNotNull()),
        "solicitors": ex.solicitors_rows(o("solicitor_users")),
    }
    return _stack([df.select(F.lit(name).alias("source"), "email") for name, df in sources.items()])


def unmatched_extract_emails(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: distinct emails, and how many match no cleaned directory account."""
    emails = (
        _extract_emails(spark, root)
        .where(F.col("email").isNotNull() & (F.col("email") != ""))
        .distinct()
    )
    accounts = (
        account_base_frame(read_table(spark, root, "account_export"))
        .select("email").distinct().withColumn("_matched", F.lit(True))
    )
    joined = emails.join(accounts, "email", "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("emails"),
        count_when(F.col("_matched").isNull()).alias("unmatched"),
    )


# Extracts checked for double deliveries, with the id column of tables whose
# rows carry a booking or order id (None: no id column).
EXTRACT_IDS = {
    "rates_extract": None,
    "dog_registrations": None,
    "accommodation_bookings": "booking_ref",
    "aux_accounts": None,
    "room_bookings": None,
    "venue_hire": "booking_id",
    "sports_casual": None,
    "sports_seasonal": None,
    "form_orders": "order_id",
    "solicitor_users": None,
}


def duplicate_rows_frame(df: DataFrame, source: str, id_column: str | None) -> DataFrame:
    """One row: rows, distinct rows, repeated rows and repeated ids of ``df``.

    Rows are grouped by all their columns (NULL equal to NULL), which counts
    exact repeats without a row hash that could collide. The distinct rows
    are then grouped by the id, so one pass serves both counts; each step is
    a sum or count, combined map-side, so a row or id repeated very often is
    reduced in every task before the shuffle.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    if id_column is None:
        per_id = rows.select(F.lit(None).alias("_id"), F.col("_n").alias("_rows"), F.lit(1).alias("_distinct"))
    else:
        per_id = rows.groupBy(F.col(id_column).alias("_id")).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
    repeated = F.col("_id").isNotNull() & (F.col("_rows") > 1)
    stats = per_id.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        count_when(repeated).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(repeated, F.col("_rows") - 1)), F.lit(0)).cast("bigint").alias("extra_id_rows"),
    )
    has_id = F.lit(id_column is not None)
    return stats.select(
        F.lit(source).alias("source"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        F.lit(id_column).cast("string").alias("id_column"),
        F.when(has_id, F.col("repeated_ids").cast("bigint")).alias("repeated_ids"),
        F.when(has_id, F.col("extra_id_rows")).alias("extra_id_rows"),
    )


def extract_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per extract: exact repeated rows, and booking or order ids on several rows.

    ``repeated_rows`` is rows minus distinct rows; ``repeated_ids`` counts ids
    held by more than one row and ``extra_id_rows`` the rows beyond the first
    of each such id (NULL for extracts without an id column).
    """
    return _stack([
        duplicate_rows_frame(read_table(spark, root, name), name, id_column)
        for name, id_column in EXTRACT_IDS.items()
    ])
