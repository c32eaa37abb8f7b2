"""The account directory over time: one table of changes instead of a copy of every export.

The history has one row per *version* of an account: an unbroken series of
exports that hold it with the same values. Each export is compared with the
versions that were open before it, in one join by account. A version that ends is
written once and never read again; only open versions are carried on.

Layout below the history's folder:

* ``ended/valid_to=<date>``: versions that the export of that date ended;
* ``open/0`` and ``open/1``: versions open after the last export and the one before;
* ``loads``: one row per loaded export, written last. An export without its row
  was not loaded to the end, and is loaded again over what it left.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF, as_date
from acctscope.functions.dates import snapshot_date_of
from acctscope.functions.text import MISSING_TEXT, blank_to_null, normalize_email
from acctscope.plans.quality import EMAIL_COLUMNS
from acctscope.session import shared_dir
from acctscope.sources.scratch import ScratchTable, stored
from acctscope.sources.tables import read_table, table_version

VALUES = ["email", "created_text", "last_login_text"]
OPEN_SCHEMA = "user_id string, email string, created_text string, last_login_text string, valid_from date"


def dated_exports(snapshots: DataFrame, export: DataFrame, export_date=DEFAULT_AS_OF) -> DataFrame:
    """(export_date, user_id, *VALUES) for the rows of all exports; '' becomes NULL."""
    def rows(df: DataFrame, date: Column) -> DataFrame:
        return df.select(
            date.alias("export_date"), "user_id", blank_to_null("email").alias("email"),
            blank_to_null("created_date").alias("created_text"), blank_to_null("last_login").alias("last_login_text"),
        )

    return rows(snapshots, snapshot_date_of("source")).unionByName(rows(export, as_date(export_date))).where(
        "export_date IS NOT NULL AND user_id IS NOT NULL"
    )


class AccountHistory:
    """The stored history in ``folder``, created with the first export."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def loaded(self) -> list[dt.date]:
        """Dates of the loaded exports, oldest first."""
        try:
            return sorted(r[0] for r in self.spark.read.schema("export_date date").parquet(f"{self.folder}/loads").collect())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def _open(self, loads: int) -> DataFrame:
        """Versions open after the first ``loads`` exports."""
        if not loads:
            return self.spark.createDataFrame([], OPEN_SCHEMA)
        return self.spark.read.schema(OPEN_SCHEMA).parquet(f"{self.folder}/open/{loads % 2}")

    def add_export(self, date: dt.date, accounts: DataFrame) -> None:
        """Add the export of ``date`` (user_id, *VALUES). A loaded one changes nothing.

        Exports must come in date order, as later versions build on earlier ones.
        """
        loaded = self.loaded()
        if date in loaded:
            return
        if loaded and date < loaded[-1]:
            raise ValueError(f"the export of {date} is older than the last one loaded, of {loaded[-1]}")
        new = accounts.dropDuplicates(["user_id"]).select("user_id", F.struct(*VALUES).alias("new"))
        old = self._open(len(loaded)).select("user_id", F.struct(*VALUES).alias("old"), "valid_from")
        both = ScratchTable(
            old.join(new, "user_id", "full").withColumn("same", F.col("old").eqNullSafe(F.col("new"))), "history-step"
        )
        both.rows.where("old IS NOT NULL AND NOT same").select("user_id", "old.*", "valid_from").write.mode(
            "overwrite"
        ).parquet(f"{self.folder}/ended/valid_to={date}")
        since = F.when(F.col("same"), F.col("valid_from")).otherwise(F.lit(date))
        both.rows.where("new IS NOT NULL").select("user_id", "new.*", since.alias("valid_from")).write.mode(
            "overwrite"
        ).parquet(f"{self.folder}/open/{(len(loaded) + 1) % 2}")
        self.spark.range(1).select(F.lit(date).alias("export_date")).write.mode("append").parquet(f"{self.folder}/loads")
        both.delete()

    def versions(self) -> DataFrame:
        """(user_id, *VALUES, valid_from, valid_to) of every version; valid_to is NULL for open ones."""
        loaded = self.loaded()
        rows = self._open(len(loaded)).withColumn("valid_to", F.lit(None).cast("date"))
        if loaded:
            ended = self.spark.read.schema(f"{OPEN_SCHEMA}, valid_to date").parquet(f"{self.folder}/ended")
            rows = rows.unionByName(ended.where(F.col("valid_to") <= F.lit(loaded[-1])))
        return rows

    def accounts_on(self, date: dt.date) -> DataFrame:
        """The export of ``date`` as it was loaded, without repeated rows."""
        there = (F.col("valid_from") <= F.lit(date)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(date)))
        return self.versions().where(there).select("user_id", *VALUES)


def load_exports(history: AccountHistory, exports: DataFrame) -> None:
    """Add all ``exports`` that are not loaded yet, one at a time in date order."""
    loaded = history.loaded()
    fresh = exports.where(~F.col("export_date").isin(loaded)) if loaded else exports
    by_date = ScratchTable(fresh, "exports", "export_date")
    for (date,) in sorted(by_date.rows.select("export_date").distinct().collect()):  # one row per export
        history.add_export(date, by_date.rows.where(F.col("export_date") == F.lit(date)))
    by_date.delete()


def account_history_run(spark: SparkSession, root: str, export_date=DEFAULT_AS_OF) -> DataFrame:
    """Every version of every account over all stored exports, kept in the shared folder."""
    version = "-".join(table_version(spark, root, name) for name in ("account_snapshots", "account_export"))
    history = AccountHistory(spark, f"{shared_dir(spark)}/jobs/account_history-{export_date}-{version}")
    load_exports(history, dated_exports(
        read_table(spark, root, "account_snapshots"), read_table(spark, root, "account_export"), export_date
    ))
    return history.versions()


def known_email(column: str) -> Column:
    """Normalised email, NULL where there is none."""
    email = normalize_email(column)
    return F.when(email != MISSING_TEXT.lower(), email)


def former_email_frame(export: DataFrame, snapshots: DataFrame, service_emails: DataFrame) -> DataFrame:
    """Emails of services (``email``, any spelling, with repeats) that an account held in an earlier export only."""
    emails = service_emails.select(known_email("email").alias("email"), F.lit(1).alias("rows"), F.lit(False).alias("held"))
    current = export.select(known_email("email").alias("email"), F.lit(0).alias("rows"), F.lit(True).alias("held"))
    # Stored before the join, so that Spark can split an email that very many accounts held.
    unmatched = stored(
        emails.unionByName(current).where("email IS NOT NULL").groupBy("email").agg(
            F.sum("rows").alias("service_rows"), F.max("held").alias("held")
        ).where("service_rows > 0 AND NOT held").select("email", "service_rows"),
        "unmatched-emails",
    )
    former = snapshots.select(known_email("email").alias("email"), "user_id", snapshot_date_of("source").alias("seen"))
    found = former.join(unmatched, "email").groupBy("email", "user_id", "service_rows").agg(F.max("seen").alias("last_seen"))
    accounts = export.dropDuplicates(["user_id"]).select("user_id", F.col("email").alias("current_email"))
    return found.join(accounts, "user_id", "left").select("email", "user_id", "current_email", "last_seen", "service_rows")


def former_email_matches(spark: SparkSession, root: str) -> DataFrame:
    """Service users who match no account only because their account's email has changed."""
    services = [
        read_table(spark, root, table).select(F.col(column).alias("email"))
        for table, column in EMAIL_COLUMNS.items() if table not in ("account_export", "account_snapshots")
    ]
    return former_email_frame(
        read_table(spark, root, "account_export"), read_table(spark, root, "account_snapshots"), reduce(DataFrame.unionByName, services)
    )
