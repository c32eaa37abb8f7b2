"""Service extracts reduced to one row per email.

Each service exported its users in its own layout and with its own way of
writing missing values. For every source this module states the text rule,
the email column and the fields taken, parses the dates, and keeps the first
row per email in stored order. The same row sets feed the per-email profile
of the enrichment (``acctscope.operators.enrich``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.dates import parse_day_month_year, parse_iso_date
from acctscope.functions.text import blank_to_null, folder_text, replace_first, table_text
from acctscope.operators.dedupe import keep_first
from acctscope.sources.tables import ROW_ORDER, read_table

# Order form class codes counted as services, code text -> service code.
ORDER_CLASSES = {"BC": "bc", "RC": "rc", "Licence": "licence", "BWOF Renewal": "bwof"}
# A streamlined building consent is a building consent: the first occurrence
# of this code is rewritten to 'BC'.
STREAMLINED_CODE = "BC-Streamline"
SPORTS_SYSTEMS = ("casual", "seasonal")


def _ordered(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name, ordered=True)


# Row sets: email (after the source's text rule), fields, and the order key.

def rates_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        table_text("email").alias("email"),
        table_text("permission").alias("rates_permission"),
        parse_day_month_year(table_text("datetime"), 10).alias("rates_created_date"),
        ROW_ORDER,
    )


def dogs_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        table_text("owner_email").alias("email"),
        table_text("update_type").alias("dogs_update_type"),
        parse_day_month_year(table_text("created_date"), 10).alias("dogs_created_date"),
        ROW_ORDER,
    )


def accommodation_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        table_text("customer_email").alias("email"),
        table_text("booking_status").alias("accomm_booking_status"),
        parse_day_month_year(table_text("booking_creation_date"), 10).alias("accomm_created_date"),
        ROW_ORDER,
    )


def aux_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        table_text("profile_email").alias("email"),
        F.col("customer_number").cast("bigint").alias("aux_customer_number"),
        parse_day_month_year(table_text("last_authenticated_date"), 10).alias("aux_last_login_date"),
        parse_day_month_year(table_text("created_date")).alias("aux_created_date"),
        ROW_ORDER,
    )


def room_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        table_text("profile_email").alias("email"),
        table_text("booking_status").alias("room_booking_status"),
        parse_day_month_year(table_text("booking_start_date")).alias("room_booking_date"),
        ROW_ORDER,
    )


def venue_read_frame(raw: DataFrame) -> DataFrame:
    """Venue bookings with '' and 'NA' made NULL in every text column."""
    text = ["source_file", "venue_name", "event_date", "profile_email", "booking_status"]
    cols = {c: folder_text(c) for c in text if c in raw.columns}
    out = raw.withColumns(cols)
    if "attendee_count" not in out.columns:
        out = out.withColumn("attendee_count", F.lit(None).cast("bigint"))
    return out


def venue_rows(raw: DataFrame) -> DataFrame:
    read = venue_read_frame(raw)
    return read.select(
        F.col("profile_email").alias("email"),
        F.col("booking_status").alias("venue_booking_status"),
        ROW_ORDER,
    )


def sports_rows(raw: DataFrame, system: str) -> DataFrame:
    email = "registration_email" if system == "casual" else "primary_email_address"
    return raw.select(
        table_text(email).alias("email"),
        parse_day_month_year(table_text("date_created")).alias("sports_created_date"),
        ROW_ORDER,
    )


def order_rows(raw: DataFrame) -> DataFrame:
    """Form orders with their class ('bc', 'rc', 'licence', 'bwof' or NULL)."""
    code = replace_first(folder_text("class_code"), STREAMLINED_CODE, "BC")
    mapping = F.create_map(*[F.lit(x) for kv in ORDER_CLASSES.items() for x in kv])
    return raw.select(
        mapping[code].alias("class"),
        folder_text("email").alias("email"),
        code.alias("order_code"),
        folder_text("lodged_date").alias("lodged_date"),
        ROW_ORDER,
    )


def solicitors_rows(raw: DataFrame) -> DataFrame:
    return raw.select(
        blank_to_null("p_uid").alias("email"),
        parse_iso_date(blank_to_null("created_ts"), 10).alias("solicitors_created_date"),
        ROW_ORDER,
    )


# Queries: first row per email of each source.

def rates_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One rates-portal row per email: permission and registration date."""
    return keep_first(rates_rows(_ordered(spark, root, "rates_extract")), "email")


def dogs_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One dog registration per owner email: update type and date."""
    return keep_first(dogs_rows(_ordered(spark, root, "dog_registrations")), "email")


def accommodation_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One accommodation booking per customer email: status and creation date."""
    return keep_first(accommodation_rows(_ordered(spark, root, "accommodation_bookings")), "email")


def aux_accounts_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One auxiliary-system account per email: number, last sign-in and creation dates."""
    return keep_first(aux_rows(_ordered(spark, root, "aux_accounts")), "email")


def room_bookings_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One library room booking per email: status and start date."""
    return keep_first(room_rows(_ordered(spark, root, "room_bookings")), "email")


def venue_hire_read(spark: SparkSession, root: str) -> DataFrame:
    """Stacked venue-hire bookings, columns by name, missing text made NULL."""
    return venue_read_frame(read_table(spark, root, "venue_hire")).select(
        "source_file", "booking_id", "venue_name", "event_date", "profile_email",
        "booking_status", "attendee_count",
    )


def venue_hire_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One venue-hire booking per email with its status (any status)."""
    return keep_first(venue_rows(_ordered(spark, root, "venue_hire")), "email")


def sports_first_by_email_frame(casual: DataFrame, seasonal: DataFrame) -> DataFrame:
    parts = [
        keep_first(sports_rows(raw, system), "email").withColumn("system", F.lit(system))
        for system, raw in (("casual", casual), ("seasonal", seasonal))
    ]
    return reduce(DataFrame.unionByName, parts).select("system", "email", "sports_created_date")


def sports_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """Sports bookers of both systems, first row per email in each, stacked."""
    return sports_first_by_email_frame(
        _ordered(spark, root, "sports_casual"), _ordered(spark, root, "sports_seasonal")
    )


def form_orders_by_class_frame(raw: DataFrame) -> DataFrame:
    rows = order_rows(raw).where(F.col("class").isNotNull())
    return keep_first(rows, ["class", "email"], columns=["order_code", "lodged_date"])


def form_orders_by_class(spark: SparkSession, root: str) -> DataFrame:
    """First form order per email within each counted class (bc, rc, licence, bwof)."""
    return form_orders_by_class_frame(_ordered(spark, root, "form_orders"))


def solicitors_first_by_email(spark: SparkSession, root: str) -> DataFrame:
    """One solicitor-service user per email with the creation date."""
    return keep_first(solicitors_rows(_ordered(spark, root, "solicitor_users")), "email")
