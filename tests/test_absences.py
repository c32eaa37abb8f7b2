"""Absences, forecasts of returns and return alerts on made-up sign-ins."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acctscope.plans import absences
from acctscope.plans.absences import (
    account_habits,
    forecast_quality,
    return_by_months_away_frame,
    return_forecast_job,
)
from acctscope.sources.tables import read_table
from acctscope.streaming.dormant_returns import read_return_alerts, start_return_alerts
from acctscope.streaming.sources import read_table_stream

EXPORT = "user_id string, email string, created_date string, last_login string"
LOG = "signin_id long, user_id string, signed_in_at string"


def test_month_of_return(spark):
    export = spark.createDataFrame([(u, "", "20200101", "") for u in "ab"], EXPORT)
    days = [("a", "20210131"), ("a", "20210228"), ("a", "20210329"), ("b", "20210331"), ("b", "20210331"), ("x", "20210101")]
    log = spark.createDataFrame([(i, *d) for i, d in enumerate(days)], LOG)
    found = [tuple(r) for r in return_by_months_away_frame(export, log, "2021-05-31").orderBy("months_away").collect()]
    # 28 February is one month after 31 January; 29 March is more than one month after 28 February.
    assert found == [(0, 4, 1, 0.25, 0.75), (1, 3, 1, 1 / 3, pytest.approx(0.5))]
    assert return_by_months_away_frame(export, log.limit(0), "2021-05-31").collect() == []


def test_quality_of_a_forecast(spark):
    rows = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.1, False)]
    found = forecast_quality(spark.createDataFrame(rows, "probability double, returned boolean")).first()
    assert found.accounts == 5 and found.share_returned == 0.4
    assert found.mean_forecast == pytest.approx(0.42) and found.squared_error == pytest.approx(0.53 / 5)
    assert found.ranked_right == pytest.approx(5.5 / 6)


def test_forecast_of_returns(spark, data_dir, tmp_path, monkeypatch):
    root, as_of, out = f"{data_dir}/sf0.01", "2022-02-28", str(tmp_path)
    export, log = read_table(spark, root, "account_export"), read_table(spark, root, "sign_in_log")
    # What happens after the day must not matter.
    known = log.where("signed_in_at <= '20220228999999'")
    forecast = return_forecast_job(export.withColumn("last_login", F.lit("")), known, out, as_of)
    truth = account_habits(export, log, F.to_date(F.lit(as_of))).select("user_id", "returned")
    assert forecast.count() == truth.count() == forecast.select("user_id").distinct().count()
    quality = forecast_quality(forecast.join(truth, "user_id")).first()
    assert abs(quality.mean_forecast - quality.share_returned) < 0.08 and quality.ranked_right > 0.75
    assert spark.read.parquet(f"{out}/quality").first().ranked_right > 0.75

    # A stored model is used again, so a log without earlier sign-ins changes the forecast and not the model.
    with monkeypatch.context() as patch:
        patch.setattr(absences, "learn_returns", None)
        assert return_forecast_job(export, log.limit(0), out, as_of).count() == truth.count()


def test_late_lines_correct_and_withdraw_alerts(spark, tmp_path):
    feed, sink = tmp_path / "feed", str(tmp_path / "sink")
    feed.mkdir()

    def deliver(*lines: tuple[str, str]) -> set:
        table = pa.table({
            "signin_id": pa.array([hash(line) for line in lines], pa.int64()),
            "user_id": pa.array([user for user, _ in lines], pa.string()), "signed_in_at": [day for _, day in lines],
        })
        pq.write_table(table, feed / f"{len(list(feed.iterdir()))}.parquet")
        stream = read_table_stream(spark, str(feed), "sign_in_log", files_per_batch=1, pattern="*.parquet")
        start_return_alerts(stream, sink, str(tmp_path / "checkpoint")).awaitTermination()
        return {tuple(r) for r in read_return_alerts(spark, sink).collect()}

    day = dt.date
    first = deliver(("a", "20180101"), ("a", "20210101"), ("b", "20200229"), ("b", "20210228"), (None, "20180101"), ("c", "NULL"))
    assert first == {("a", day(2018, 1, 1), day(2021, 1, 1), 1096)}  # b stayed away for exactly twelve months
    assert deliver(("a", "20190601"), ("b", "20220301")) == {
        ("a", day(2018, 1, 1), day(2019, 6, 1), 516), ("a", day(2019, 6, 1), day(2021, 1, 1), 580),
        ("b", day(2021, 2, 28), day(2022, 3, 1), 366),
    }
    assert deliver(("a", "20181201"), ("a", "20200501"), ("b", "20220301")) == {("b", day(2021, 2, 28), day(2022, 3, 1), 366)}
