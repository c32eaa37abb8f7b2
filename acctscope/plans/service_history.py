"""Questions about order and frequency of service use.

``service_uses`` lists every dated use of every service. Other reports keep the
first row of each email only; here repeated uses count. The reports below it
first reduce the uses to one row per service and email (and day) with an
aggregate that is combined in each task, so an address that holds a large part
of all rows is never gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.aggregates import ratio
from acctscope.functions.dates import parse_day_month_year
from acctscope.functions.text import folder_text
from acctscope.plans import extracts as ex
from acctscope.plans.accounts import account_base_frame
from acctscope.plans.adoption import lodged_date
from acctscope.plans.services import BY_CODE, SERVICE_CODES
from acctscope.sources.scratch import stored
from acctscope.sources.tables import ROW_ORDER, read_table

SERVICE_TABLES = (
    "rates_extract", "dog_registrations", "accommodation_bookings", "room_bookings", "venue_hire",
    "sports_casual", "sports_seasonal", "form_orders", "solicitor_users",
)
NO_SERVICE = "none"
TOP_PERCENTS = (1, 10, 50)


def service_uses_frame(tables: dict[str, DataFrame]) -> DataFrame:
    """(service, email, used_on) for each use in ``tables`` (``SERVICE_TABLES`` by name).

    A row is a use if it passes the service's headline test and has an email and
    a real date. Rows equal in all columns were delivered twice and count once.
    """
    def rows(name: str) -> DataFrame:
        return tables[name].distinct().withColumn(ROW_ORDER, F.lit(None))  # any order will do

    def uses(service: str, read: DataFrame, date: Column | str) -> DataFrame:
        used = read.where(BY_CODE[service].headline())
        return used.select(F.lit(service).alias("service"), "email", (F.col(date) if isinstance(date, str) else date).alias("used_on"))

    venue = ex.venue_read_frame(rows("venue_hire")).select(
        F.col("profile_email").alias("email"), F.col("booking_status").alias("venue_booking_status"), "event_date"
    )
    parts = [
        uses("rates", ex.rates_rows(rows("rates_extract")), "rates_created_date"),
        uses("dogs", ex.dogs_rows(rows("dog_registrations")), "dogs_created_date"),
        uses("venue", venue, parse_day_month_year("event_date")),
        uses("accommodation", ex.accommodation_rows(rows("accommodation_bookings")), "accomm_created_date"),
        uses("library_room", ex.room_rows(rows("room_bookings")), "room_booking_date"),
        uses("sports", ex.sports_rows(rows("sports_casual"), "casual"), "sports_created_date"),
        uses("sports", ex.sports_rows(rows("sports_seasonal"), "seasonal"), "sports_created_date"),
        uses("solicitors", ex.solicitors_rows(rows("solicitor_users")), "solicitors_created_date"),
        ex.order_rows(rows("form_orders")).where("class IS NOT NULL").select(
            F.col("class").alias("service"), "email", lodged_date().alias("used_on")
        ),
    ]
    return reduce(DataFrame.unionByName, parts).where(folder_text("email").isNotNull() & F.col("used_on").isNotNull())


def _service_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in SERVICE_TABLES}


def service_uses(spark: SparkSession, root: str) -> DataFrame:
    """Every dated use of every service, repeated uses included."""
    return service_uses_frame(_service_tables(spark, root))


def service_place() -> Column:
    """Place of ``service`` in report order, which decides between uses of the same day."""
    return F.array_position(F.array(*map(F.lit, SERVICE_CODES)), F.col("service"))


def service_next_steps_frame(uses: DataFrame) -> DataFrame:
    """How many people take up each service directly after each other one, and how many days later."""
    first = uses.groupBy("email", "service").agg(F.min("used_on").alias("since"))
    history = Window.partitionBy("email").orderBy("since", service_place())  # a row per service at most
    steps = first.select(
        "service", F.coalesce(F.lead("service").over(history), F.lit(NO_SERVICE)).alias("next_service"),
        F.datediff(F.lead("since").over(history), "since").alias("days"),
    )
    counts = steps.groupBy("service", "next_service").agg(
        F.count("*").alias("emails"), F.percentile("days", F.lit(0.5)).alias("median_days")
    )
    of_service = F.sum("emails").over(Window.partitionBy("service"))
    return counts.select("service", "next_service", "emails", ratio("emails", of_service).alias("percent_emails"), "median_days")


def service_next_steps(spark: SparkSession, root: str) -> DataFrame:
    """Which service people take up next after each service."""
    return service_next_steps_frame(service_uses(spark, root))


def service_use_concentration_frame(uses: DataFrame) -> DataFrame:
    """Share of each service's uses made by its most frequent 1, 10 and 50 % of users.

    Users are counted by how often they used the service, so the cumulative
    sums run over distinct frequencies, not over users.
    """
    frequencies = uses.groupBy("service", "email").agg(F.count("*").alias("times")).groupBy("service", "times").agg(
        F.count("*").alias("number")
    )
    service = Window.partitionBy("service")
    down_to = service.orderBy(F.desc("times"))
    ranked = frequencies.select(
        "service", "times", "number", F.sum("number").over(service).alias("all_users"),
        F.sum(F.col("times") * F.col("number")).over(service).alias("all_uses"),
        (F.sum("number").over(down_to) - F.col("number")).alias("before"),
    ).select("*", F.explode(F.array(*map(F.lit, TOP_PERCENTS))).alias("top_percent")).withColumn("users", F.expr("(all_users * top_percent + 99) DIV 100"))
    taken = F.greatest(F.least(F.col("users") - F.col("before"), "number"), F.lit(0))
    return ranked.groupBy("service", "top_percent", "users", "all_uses").agg(
        F.sum(taken * F.col("times")).alias("uses")
    ).select("service", "top_percent", "users", "uses", ratio("uses", "all_uses").alias("percent_uses"))


def service_use_concentration(spark: SparkSession, root: str) -> DataFrame:
    """How much of each service's use comes from its most frequent users."""
    return service_use_concentration_frame(service_uses(spark, root))


def accounts_created_for_frame(export: DataFrame, uses: DataFrame) -> DataFrame:
    """New accounts per month by the service they were first used for, and how many were not used since.

    An account's first use is the earliest one by its email on or after the day
    it was created. Accounts and uses are reduced to distinct days per email
    before they meet, so a shared address has no more rows than there are days.
    """
    accounts = account_base_frame(export, keep=("user_id",)).where("created_date IS NOT NULL").dropDuplicates(["user_id"])
    accounts = stored(
        accounts.groupBy("email", "created_date", "created_month", "last_login_date").agg(F.count("*").alias("accounts")),
        "created-accounts",
    )
    used = uses.select("email", F.col("used_on").alias("date"), F.struct("used_on", service_place().alias("place"), "service").alias("use"))
    created = accounts.select("email", F.col("created_date").alias("date"), F.lit(None).cast(used.schema["use"].dataType).alias("use"))
    days = created.unionByName(used).where("email IS NOT NULL").groupBy("email", "date").agg(F.min("use").alias("use"))
    onwards = Window.partitionBy("email").orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    first = stored(
        days.select("email", F.col("date").alias("created_date"), F.first("use", ignorenulls=True).over(onwards).alias("use"))
        .where("use IS NOT NULL"),
        "first-uses",
    )
    last_needed = F.coalesce("use.used_on", "created_date")
    return accounts.join(first, ["email", "created_date"], "left").groupBy(
        "created_month", F.coalesce("use.service", F.lit(NO_SERVICE)).alias("created_for")
    ).agg(
        F.sum("accounts").alias("accounts"),
        F.sum(F.when(F.coalesce(F.col("last_login_date") > last_needed, F.lit(False)), 0).otherwise(F.col("accounts"))).alias("unused_since"),
    )


def accounts_created_for_service(spark: SparkSession, root: str) -> DataFrame:
    """What each month's new accounts were first used for."""
    return accounts_created_for_frame(read_table(spark, root, "account_export"), service_uses(spark, root))
