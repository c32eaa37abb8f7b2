"""Service adoption: how many people start using each service per month.

A person's first use of a service is the earliest readable date on any of
their rows in that service's extract (emails after the extract's text rule;
rows without an email or a readable date are left out). Every dated extract
row is stacked as (service, email, date); the earliest date per service and
email is a ``min`` aggregate, combined map-side in every task, so an email
holding a large share of the rows is reduced before the shuffle. The second
aggregate counts first uses per service and month, a table bounded by
services times months.

Dates used: rates registration, dog registration, accommodation booking
creation, library room booking start, venue event date, sports booking
creation (both systems together), form order lodged date (per order class)
and solicitor account creation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.dates import parse_day_month_year, parse_iso_date
from acctscope.operators.totals import small_report
from acctscope.plans import extracts as ex
from acctscope.plans.services import SERVICE_CODES
from acctscope.sources.tables import read_table


def lodged_date(text: str = "lodged_date"):
    """Form order lodged date: ``yyyy-MM-dd`` or day/month/year text."""
    return F.coalesce(parse_iso_date(text, 10), parse_day_month_year(text, 10))


def dated_use_rows(spark: SparkSession, root: str) -> DataFrame:
    """(service, email, use_date) for every extract row, as each extract reads."""
    def o(name: str) -> DataFrame:
        return read_table(spark, root, name, ordered=True)

    venue = ex.venue_read_frame(o("venue_hire"))
    orders = ex.order_rows(o("form_orders")).where(F.col("class").isNotNull())
    parts = [
        ("rates", ex.rates_rows(o("rates_extract")), "rates_created_date"),
        ("dogs", ex.dogs_rows(o("dog_registrations")), "dogs_created_date"),
        ("accommodation", ex.accommodation_rows(o("accommodation_bookings")), "accomm_created_date"),
        ("library_room", ex.room_rows(o("room_bookings")), "room_booking_date"),
        ("solicitors", ex.solicitors_rows(o("solicitor_users")), "solicitors_created_date"),
    ]
    frames = [
        df.select(F.lit(service).alias("service"), "email", F.col(column).alias("use_date"))
        for service, df, column in parts
    ]
    frames.append(venue.select(
        F.lit("venue").alias("service"), F.col("profile_email").alias("email"),
        parse_day_month_year("event_date").alias("use_date"),
    ))
    for system in ex.SPORTS_SYSTEMS:
        raw = o("sports_casual" if system == "casual" else "sports_seasonal")
        frames.append(ex.sports_rows(raw, system).select(
            F.lit("sports").alias("service"), "email", F.col("sports_created_date").alias("use_date"),
        ))
    frames.append(orders.select(
        F.col("class").alias("service"), "email", lodged_date().alias("use_date"),
    ))
    return reduce(DataFrame.unionByName, frames)


def first_use_frame(rows: DataFrame) -> DataFrame:
    """Earliest use date per service and email."""
    return (
        rows.where(F.col("email").isNotNull() & F.col("use_date").isNotNull())
        .groupBy("service", "email")
        .agg(F.min("use_date").alias("first_use"))
    )


def first_use_by_month_frame(rows: DataFrame) -> DataFrame:
    """New users per service and month, services in registry order."""
    order = F.array_position(F.array(*[F.lit(c) for c in SERVICE_CODES]), F.col("service"))
    monthly = (
        first_use_frame(rows)
        .groupBy("service", F.trunc("first_use", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    return small_report(monthly.withColumn("_ord", order), "_ord", "month").select(
        "service", "month", "new_users"
    )


def service_first_use_by_month(spark: SparkSession, root: str) -> DataFrame:
    """New users of each service per month: first dated extract row per email."""
    return first_use_by_month_frame(dated_use_rows(spark, root))
