"""Reports from the sign-in log: activity over time, return of new accounts, audit of last logins.

The log is the largest table, and a shared kiosk makes a few per cent of all its
lines. Every report therefore first reduces it to one row per account (and
month) with an aggregate that is combined in each task, so that no account is
too frequent for one task, and joins the accounts afterwards. Repeated and late
lines don't change any result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF, as_date
from acctscope.functions.aggregates import ratio
from acctscope.functions.dates import parse_compact_date
from acctscope.plans.accounts import account_base_frame
from acctscope.sources.tables import read_table

ACTIVE_MONTHS = 6


def sign_ins(log: DataFrame) -> DataFrame:
    """(signin_id, user_id, signed_in) of the log lines with an account and a real date."""
    return log.select("signin_id", "user_id", parse_compact_date("signed_in_at").alias("signed_in")).where(
        "user_id IS NOT NULL AND signed_in IS NOT NULL"
    )


def month_number(date: Column | str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def month_start(number: str) -> Column:
    month = F.col(number)
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def accounts_with(export: DataFrame, column: str) -> DataFrame:
    """One row per account of the cleaned export with its creation ``column``, where that is known."""
    base = account_base_frame(export, keep=("user_id",)).where(F.col(column).isNotNull())
    return base.groupBy("user_id").agg(F.min(column).alias(column))


def _last_active_month(date: str) -> Column:
    """Number of the last month at whose end a use on ``date`` is at most ``ACTIVE_MONTHS`` months ago."""
    last = F.last_day(F.add_months(F.trunc(date, "month"), ACTIVE_MONTHS))
    return month_number(date) + ACTIVE_MONTHS - (F.add_months(last, -ACTIVE_MONTHS) > F.col(date)).cast("int")


def monthly_active_frame(export: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts and active accounts at each month end up to ``as_of``.

    Each use keeps an account active for a run of month ends. Uses of one
    month are merged, runs that overlap are cut to what they add, and only the starts
    and ends of runs are counted, so there are never more rows than uses.
    """
    created = accounts_with(export, "created_date").select(
        "user_id", month_number("created_date").alias("created"), _last_active_month("created_date").alias("until")
    )
    used = sign_ins(log).groupBy("user_id", month_number("signed_in").alias("start")).agg(
        F.max(_last_active_month("signed_in")).alias("until")
    )
    runs = (
        used.join(created.select("user_id", "created"), "user_id")
        .select("user_id", F.greatest("start", "created").alias("start"), "until")
        .unionByName(created.select("user_id", F.col("created").alias("start"), "until"))
        .where("until >= start")
    )
    history = Window.partitionBy("user_id").orderBy("until", "start")
    added = runs.select(
        F.greatest("start", F.coalesce(F.lag("until").over(history) + 1, "start")).alias("start"), "until"
    )
    changes = added.select(F.inline(F.array(
        F.struct(F.col("start").alias("month"), F.lit(1).alias("active"), F.lit(0).alias("accounts")),
        F.struct((F.col("until") + 1).alias("month"), F.lit(-1).alias("active"), F.lit(0).alias("accounts")),
    ))).unionByName(created.select(F.col("created").alias("month"), F.lit(0).alias("active"), F.lit(1).alias("accounts")))
    changes = changes.groupBy("month").agg(F.sum("active").alias("active"), F.sum("accounts").alias("accounts"))

    last = month_number(F.date_add(as_date(as_of), 1)) - 1
    months = changes.agg(F.min(F.when(F.col("accounts") > 0, F.col("month"))).alias("first")).where(
        F.col("first") <= last
    ).select(F.explode(F.sequence("first", last)).alias("month"))
    so_far = Window.orderBy("month")  # one row per month
    totals = months.join(changes, "month", "left").select(
        F.last_day(month_start("month")).alias("month_end"),
        F.sum(F.coalesce("accounts", F.lit(0))).over(so_far).alias("accounts"),
        F.sum(F.coalesce("active", F.lit(0))).over(so_far).alias("active"),
    )
    return totals.withColumn("percent_active", ratio("active", "accounts"))


def monthly_active_series(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Accounts active within six months at each month end."""
    return monthly_active_frame(
        read_table(spark, root, "account_export"), read_table(spark, root, "sign_in_log"), as_of
    )


def sign_in_retention_frame(export: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """For each month's new accounts, how many signed in 0, 1, 2 ... months later."""
    accounts = accounts_with(export, "created_month")
    used = sign_ins(log).where(F.col("signed_in") <= as_date(as_of)).select(
        "user_id", month_number("signed_in").alias("month")
    ).distinct()
    months_after = F.col("month") - month_number("created_month")
    returned = used.join(accounts, "user_id").groupBy("created_month", months_after.alias("months_after")).agg(
        F.count("*").alias("returned")
    )
    age = month_number(as_date(as_of)) - month_number("created_month")
    cohorts = accounts.groupBy("created_month").agg(F.count("*").alias("accounts")).where(age >= 0)
    cells = cohorts.select("created_month", F.explode(F.sequence(F.lit(0), age)).alias("months_after"), "accounts")
    return cells.join(returned, ["created_month", "months_after"], "left").select(
        "created_month", "months_after", "accounts", F.coalesce("returned", F.lit(0).cast("long")).alias("returned")
    ).withColumn("percent_returned", ratio("returned", "accounts"))


def sign_in_retention(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each month's new accounts that sign in again in later months."""
    return sign_in_retention_frame(
        read_table(spark, root, "account_export"), read_table(spark, root, "sign_in_log"), as_of
    )


def last_login_audit_frame(export: DataFrame, log: DataFrame) -> DataFrame:
    """Accounts whose exported last login differs from the latest sign-in in the log."""
    latest = sign_ins(log).groupBy("user_id").agg(F.max("signed_in").alias("log_login"))
    accounts = export.select("user_id", "email", parse_compact_date("last_login").alias("export_login"))
    exported, logged = F.col("export_login"), F.col("log_login")
    kind = (
        F.when(exported.isNull(), "missing").when(logged.isNull(), "unlogged")
        .when(exported < logged, "early").otherwise("late")
    )
    return (
        accounts.dropDuplicates(["user_id"]).join(latest, "user_id", "left")
        .where(~exported.eqNullSafe(logged))
        .select("user_id", "email", "export_login", "log_login", kind.alias("kind"))
    )


def last_login_audit(spark: SparkSession, root: str) -> DataFrame:
    """Errors in the exported last-login dates, found by the sign-in log."""
    return last_login_audit_frame(read_table(spark, root, "account_export"), read_table(spark, root, "sign_in_log"))
