"""Stored tables: one Parquet dataset per export, read by column name.

"First row in file order" matters for several sources (the first registration
of a dog owner, the first booking of a customer). Spark has no row order, so
every read that needs it carries an explicit order key taken at the scan:
the file path and the row position inside the file (``_metadata.row_index``).
That key survives shuffles and makes keep-first deterministic.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the struct column that holds (file, row) for ordering.
ROW_ORDER = "_row_order"

# Every table this library reads, column by column. All columns are text as
# exported except the numeric ids and counts.
_BIGINT = {"customer_number", "booking_id", "attendee_count", "order_id", "signin_id"}
TABLES = {
    "account_export": ["user_id", "email", "created_date", "last_login", "display_name"],
    "account_snapshots": ["source", "user_id", "email", "created_date", "last_login"],
    "rates_extract": ["email", "permission", "datetime", "property_ref"],
    "dog_registrations": ["created_date", "dog_name", "registration_no", "owner_email", "update_type"],
    "accommodation_bookings": ["customer_email", "booking_creation_date", "booking_status", "booking_ref"],
    "aux_accounts": ["customer_number", "profile_email", "last_authenticated_date", "created_date"],
    "room_bookings": ["booking_start_date", "booking_status", "profile_email", "room_name"],
    "venue_hire": [
        "source_file", "booking_id", "venue_name", "event_date", "profile_email",
        "booking_status", "attendee_count",
    ],
    "sports_casual": ["date_created", "registration_email", "field_name"],
    "sports_seasonal": ["date_created", "primary_email_address", "season", "club_name"],
    "form_orders": ["source_file", "order_id", "class_code", "form_name", "email", "lodged_date"],
    "solicitor_users": ["firm_name", "user_name", "p_uid", "created_ts"],
    "sign_in_log": ["signin_id", "user_id", "signed_in_at"],
}


def table_schema(name: str) -> T.StructType:
    """Declared schema of a known table (so reads need no schema inference)."""
    return T.StructType([
        T.StructField(c, T.LongType() if c in _BIGINT else T.StringType(), True)
        for c in TABLES[name]
    ])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Read table ``name`` under ``root``; with ``ordered`` add the file-order key."""
    reader = spark.read.schema(table_schema(name)) if name in TABLES else spark.read
    df = reader.parquet(table_path(root, name))
    return with_row_order(df) if ordered else df


def table_version(spark: SparkSession, root: str, name: str) -> str:
    """Short text that changes when the files of a stored table, their sizes or times change."""
    files = spark.read.parquet(table_path(root, name)).select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    content = files.agg(F.count("*"), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((root, *map(str, content))).encode()).hexdigest()[:16]


def row_order_key() -> Column:
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def with_row_order(df: DataFrame) -> DataFrame:
    """Add ``_row_order`` = (file path, row index in file), taken at the scan."""
    return df.withColumn(ROW_ORDER, row_order_key())
