"""How long accounts stay away, and how likely they are to come back.

Both jobs read only the sign-in log for activity and reduce it to a few numbers
per account (or one row per account and day) before anything else.

The forecast is a logistic regression on an account's age, the days since its last
sign-in, and the number of days on which it signed in so far and lately. What
accounts did in an earlier half-year is learned, and applied to the next. The
model is stored and can forecast any later date without learning again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.functions.activity import DEFAULT_AS_OF, as_date
from acctscope.functions.aggregates import ratio
from acctscope.plans.accounts import account_base_frame
from acctscope.plans.sign_ins import accounts_with, month_number, sign_ins
from acctscope.session import shared_dir
from acctscope.sources.scratch import is_complete, stored
from acctscope.sources.tables import read_table, table_version

FORECAST_AS_OF = "2022-02-28"
FORECAST_MONTHS = 6
HABITS = ["age", "last_used", "days_used", "days_used_year", "days_used_half_year"]
NEVER = 10_000  # days since the last sign-in of an account without one


def months_until(start: Column | str, end: Column | str) -> Column:
    """Whole calendar months from ``start`` to ``end``, the day clamped to the month end."""
    start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
    months = month_number(end) - month_number(start)
    return months - (F.add_months(start, months) > end).cast("int")


def return_by_months_away_frame(export: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of absences that end in each month after the last sign-in, among those still going on by then."""
    accounts = account_base_frame(export, keep=("user_id",)).select("user_id").distinct()
    days = sign_ins(log).where(F.col("signed_in") <= as_date(as_of)).select("user_id", "signed_in").distinct()
    history = Window.partitionBy("user_id").orderBy("signed_in")  # a row per day at most
    absences = days.join(accounts, "user_id", "left_semi").select("signed_in", F.lead("signed_in").over(history).alias("back"))
    # Month in which the account came back, and number of months that can be judged by now.
    month_back = months_until("signed_in", F.date_sub("back", 1))
    judged = months_until("signed_in", as_date(as_of))
    last = absences.select(F.least(month_back, judged - 1).alias("last"), (month_back < judged).alias("returned")).where("last >= 0")
    counts = last.groupBy(F.col("last").alias("months_away")).agg(
        F.count("*").alias("ended"), F.count_if(F.coalesce("returned", F.lit(False))).alias("returned")
    )
    # Months in which no absence ended have as many going on as the next one in which some did.
    months = Window.orderBy("months_away")  # one row per month
    filled = counts.select(
        F.col("months_away").alias("last"), "returned", F.sum("ended").over(Window.orderBy(F.desc("months_away"))).alias("away"),
        F.coalesce(F.lag("months_away").over(months) + 1, F.lit(0)).alias("first"),
    ).select("*", F.explode(F.sequence("first", "last")).alias("months_away"))
    rates = filled.select(
        "months_away", "away", F.when(F.col("months_away") == F.col("last"), F.col("returned")).otherwise(0).alias("returned")
    ).withColumn("percent_returned", ratio("returned", "away"))
    return rates.withColumn(
        "percent_still_away", F.product(1 - F.col("percent_returned")).over(months)
    )


def return_by_months_away(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """How likely accounts are to come back after each number of months away."""
    return return_by_months_away_frame(
        read_table(spark, root, "account_export"), read_table(spark, root, "sign_in_log"), as_of
    )


def account_habits(export: DataFrame, log: DataFrame, day: Column) -> DataFrame:
    """(user_id, *HABITS, returned) of the accounts that exist on ``day``, all in days.

    Only sign-ins up to that day shape the habits. ``returned`` says whether the
    account signed in during the ``FORECAST_MONTHS`` after it.
    """
    accounts = accounts_with(export, "created_date").where(F.col("created_date") <= day)
    used = sign_ins(log).where(F.col("signed_in") <= F.add_months(day, FORECAST_MONTHS)).select("user_id", "signed_in").distinct()
    ago = F.datediff(day, "signed_in")
    used = used.groupBy("user_id").agg(
        F.min(F.when(ago >= 0, ago)).alias("last_used"), F.count_if(ago >= 0).alias("days_used"),
        F.count_if(ago.between(0, 364)).alias("days_used_year"), F.count_if(ago.between(0, 179)).alias("days_used_half_year"),
        F.max(ago < 0).alias("returned"),
    )
    return accounts.join(used, "user_id", "left").select("user_id", F.datediff(day, "created_date").alias("age"), *used.columns[1:]).fillna(
        {"last_used": NEVER, "days_used": 0, "days_used_year": 0, "days_used_half_year": 0, "returned": False}
    )


def learn_returns(habits: DataFrame) -> PipelineModel:
    """Model of the chance that an account with certain habits returns.
    """
    logs = ", ".join([
        *(f"ln(1D + {habit}) AS log_{habit}" for habit in HABITS), f"CAST(last_used = {NEVER} AS DOUBLE) AS never",
        # How often the account is used, and how many uses it has missed since the last one.
        "ln(1 + 365 * days_used / (age + 90D)) AS log_rate", "ln(1 + last_used * (days_used + 0.5D) / (age + 90D)) AS log_missed",
    ])
    names = [*(f"log_{habit}" for habit in HABITS), "never", "log_rate", "log_missed"]
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=names, outputCol="logs"),
        PolynomialExpansion(degree=2, inputCol="logs", outputCol="terms"),
        LogisticRegression(featuresCol="terms", labelCol="label", probabilityCol="chances", regParam=1e-4),
    ]).fit(habits.withColumn("label", F.col("returned").cast("double")))


def forecast_returns(habits: DataFrame, model: PipelineModel) -> DataFrame:
    """``habits`` with the probability of a return."""
    chances = vector_to_array("chances")
    return model.transform(habits).select(*habits.columns, F.try_element_at(chances, F.lit(2)).alias("probability"))


def forecast_quality(forecast: DataFrame) -> DataFrame:
    """One row: accounts, mean forecast, share that returned, mean squared error and ranking.

    ``ranked_right`` is the share of pairs of a returned and another account in
    which the returned one has the higher forecast; equal ones count half.
    """
    # Forecasts are counted in steps of a thousandth, so that pairs need a thousand rows only.
    values = forecast.groupBy(F.round("probability", 3).alias("probability")).agg(
        F.count("*").cast("double").alias("accounts"), F.count_if("returned").cast("double").alias("returned")
    ).withColumn("others", F.col("accounts") - F.col("returned"))
    below = F.sum("others").over(Window.orderBy("probability")) - F.col("others") / 2
    p, total, returned, others = F.col("probability"), F.sum("accounts"), F.sum("returned"), F.sum("others")
    return values.withColumn("below", below).agg(
        total.cast("long").alias("accounts"),
        F.try_divide(F.sum(p * F.col("accounts")), total).alias("mean_forecast"),
        F.try_divide(returned, total).alias("share_returned"),
        F.try_divide(F.sum(F.col("returned") * (1 - p) ** 2 + F.col("others") * p ** 2), total).alias("squared_error"),
        F.try_divide(F.sum(F.col("returned") * F.col("below")), returned * others).alias("ranked_right"),
    )


def return_forecast_job(export: DataFrame, log: DataFrame, output_dir: str, as_of=FORECAST_AS_OF) -> DataFrame:
    """Learn return rates, judge them on the half-year before ``as_of``, and forecast the one after it.

    Writes ``model`` (learned from the last half-year), ``quality`` (of a model
    that is half a year older) and ``forecast`` below ``output_dir``. A stored
    model is used again instead of learning a new one. Both half-years need
    accounts to learn from. Returns the forecast.
    """
    spark, out = export.sparkSession, output_dir.rstrip("/")
    half_year, year = (F.add_months(as_date(as_of), -n * FORECAST_MONTHS) for n in (1, 2))
    if not is_complete(spark, f"{out}/quality"):  # written after the model
        last = stored(account_habits(export, log, half_year), "habits")
        older = stored(account_habits(export, log, year), "habits")
        learn_returns(last).write().overwrite().save(f"{out}/model")
        forecast_quality(forecast_returns(last, learn_returns(older))).write.mode("overwrite").parquet(f"{out}/quality")
    forecast = forecast_returns(account_habits(export, log, as_date(as_of)), PipelineModel.load(f"{out}/model"))
    forecast.select("user_id", "probability").write.mode("overwrite").parquet(f"{out}/forecast")
    return spark.read.schema("user_id string, probability double").parquet(f"{out}/forecast")


def return_forecast_run(spark: SparkSession, root: str, as_of=FORECAST_AS_OF) -> DataFrame:
    """How likely each account is to be used in the six months after ``as_of``."""
    version = "-".join(table_version(spark, root, name) for name in ("account_export", "sign_in_log"))
    return return_forecast_job(
        read_table(spark, root, "account_export"), read_table(spark, root, "sign_in_log"),
        f"{shared_dir(spark)}/jobs/return_forecast-{as_of}-{version}", as_of,
    )
