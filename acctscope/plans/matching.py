"""Links between accounts and service users that exact email matching misses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.dates import parse_day_month_year, parse_iso_date
from acctscope.functions.text import MISSING_TEXT, folder_text, normalize_email
from acctscope.operators.one_slip import one_slip_pairs
from acctscope.plans.quality import EMAIL_COLUMNS
from acctscope.sources.scratch import stored
from acctscope.sources.tables import read_table

EMAILS_PER_TASK = 10_000


def mistyped_email_frame(emails: DataFrame) -> DataFrame:
    """Emails one typing slip away from an account's email.

    ``emails`` has the columns email and has_account, in any spelling and with
    repeats. They are first reduced to distinct normalised emails, so an email
    held by very many rows costs no more than any other.
    """
    normal = emails.select(normalize_email("email").alias("email"), "has_account")
    known = stored(
        normal.where(F.col("email") != MISSING_TEXT.lower()).groupBy("email").agg(F.max("has_account").alias("has_account")),
        "emails",
    )
    # Each email becomes some fifty rows, so tasks are cut by the number of emails and not by their bytes.
    known = known.repartition(known.count() // EMAILS_PER_TASK + 1, "email")
    accounts = known.where("has_account").select(F.col("email").alias("account_email"))
    return one_slip_pairs(known, accounts, "email", "account_email").select("email", "account_email", "has_account")


def mistyped_email_matches(spark: SparkSession, root: str) -> DataFrame:
    """Probable typing errors in the emails of all tables, against the account export."""
    tables = [
        read_table(spark, root, table).select(
            F.col(column).alias("email"), F.lit(table == "account_export").alias("has_account")
        )
        for table, column in EMAIL_COLUMNS.items()
        if table != "account_snapshots"
    ]
    return mistyped_email_frame(reduce(DataFrame.unionByName, tables))


def nearest_dates(wanted: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """For each distinct (key, date) of ``wanted``, the nearest date that ``known`` has for the key.

    It may lie before or after; of two equally near the earlier is taken. Both
    sides are reduced to distinct dates first, so a key has no more rows than
    there are days, however often it occurs.
    """
    days = wanted.select(key, "date", F.lit(None).cast("date").alias("found")).unionByName(
        known.select(key, "date", F.col("date").alias("found"))
    ).groupBy(key, "date").agg(F.max("found").alias("found"))
    history = Window.partitionBy(key).orderBy("date")
    before = F.last("found", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("found", ignorenulls=True).over(history.rowsBetween(0, Window.unboundedFollowing))
    closer = F.datediff("after", "date") < F.datediff("date", "before")
    return days.select(key, "date", before.alias("before"), after.alias("after")).select(
        key, "date", F.when(F.col("before").isNull() | closer, F.col("after")).otherwise(F.col("before")).alias("nearest")
    )


def licence_orders_frame(orders: DataFrame, dogs: DataFrame) -> DataFrame:
    """Licence orders with the nearest date on which the same person registered a new dog."""
    def email(column: str) -> Column:
        return folder_text(column)  # no text and 'NA' match nothing

    lodged = F.coalesce(parse_iso_date("lodged_date", None), F.try_to_date("lodged_date", "dd/MM/yyyy"))
    licences = orders.where("class_code = 'Licence'").dropDuplicates(["order_id"]).select(
        "order_id", "email", "form_name", lodged.alias("lodged_date"), email("email").alias("_email")
    )
    registered = dogs.where("update_type = 'New'").select(
        email("owner_email").alias("_email"), parse_day_month_year("created_date", 10).alias("date")
    ).where("_email IS NOT NULL AND date IS NOT NULL")
    wanted = licences.where("_email IS NOT NULL AND lodged_date IS NOT NULL").withColumn("date", F.col("lodged_date"))
    found = stored(nearest_dates(wanted, registered, "_email").where("nearest IS NOT NULL"), "nearest-dates")
    found = found.withColumnRenamed("date", "lodged_date")
    return licences.join(found, ["_email", "lodged_date"], "left").select(
        "order_id", "email", "form_name", "lodged_date", F.col("nearest").alias("registered_date"),
        F.datediff("lodged_date", "nearest").alias("days_after"),
    )


def licence_orders_by_dog_registration(spark: SparkSession, root: str) -> DataFrame:
    """Whether licence orders follow dog registrations: days from the nearest registration to each order."""
    return licence_orders_frame(read_table(spark, root, "form_orders"), read_table(spark, root, "dog_registrations"))
