"""Column functions and small operators on hand-made rows, odd cases included."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from acctscope.functions.activity import classify_active
from acctscope.functions.aggregates import max_strict
from acctscope.functions.dates import (
    parse_compact_date,
    parse_compact_month,
    parse_day_month_year,
    snapshot_date_of,
)
from acctscope.functions.percent import percent_label
from acctscope.functions.text import blank_to_null, folder_text, normalize_email, replace_first, table_text
from acctscope.operators.dedupe import keep_first
from acctscope.operators.totals import add_total_row

D = dt.date


def test_activity_is_three_valued(spark):
    rows = [
        (None, D(2022, 8, 1)),
        (D(2022, 2, 28), None),
        (D(2021, 1, 1), None),
        (D(2021, 1, 1), D(2022, 2, 28)),
        (D(2021, 1, 1), D(2022, 2, 27)),
    ]
    df = spark.createDataFrame(rows, "created date, login date")
    got = [r[0] for r in df.select(classify_active("created", "login", "2022-08-31", 6)).collect()]
    assert got == [None, "yes", None, "yes", "no"]


def test_cutoff_clamps_to_month_end(spark):
    df = spark.createDataFrame([(D(2021, 8, 31), D(2021, 8, 30))], "created date, login date")
    got = df.select(classify_active("created", "login", "2022-08-31", 12)).first()[0]
    assert got == "yes"


def test_max_strict_propagates_missing(spark):
    df = spark.createDataFrame([(D(2022, 1, 1),), (None,)], "d date")
    assert df.agg(max_strict("d")).first()[0] is None
    assert df.agg(F.max("d")).first()[0] == D(2022, 1, 1)


def test_text_rules(spark):
    df = spark.createDataFrame([(None,), ("",), ("NA",), ("New",), (" NA",)], "s string")
    rows = df.select(table_text("s"), folder_text("s"), blank_to_null("s")).collect()
    assert [r[0] for r in rows] == ["", "", None, "New", " NA"]
    assert [r[1] for r in rows] == [None, None, None, "New", " NA"]
    assert [r[2] for r in rows] == [None, None, "NA", "New", " NA"]


def test_compact_dates_keep_month_of_impossible_day(spark):
    df = spark.createDataFrame(
        [("20220231000000.0Z",), ("20220800",), ("2O210101",), ("",), (None,), ("20160115",)], "s string"
    )
    rows = df.select(parse_compact_date("s"), parse_compact_month("s")).collect()
    assert rows[0][0] is None and rows[0][1] == D(2022, 2, 1)
    assert rows[1][0] is None and rows[1][1] == D(2022, 8, 1)
    assert rows[2] == (None, None)
    assert rows[3] == (None, None)
    assert rows[4] == (None, None)
    assert rows[5] == (D(2016, 1, 15), D(2016, 1, 1))


def test_day_month_year_layouts(spark):
    values = ["27/12/2021 17:12:28", "1/2/2021", "01-02-2021", "1 Feb 2021", "31/04/2021",
              "2021-02-01 10:00", "", None, "NA"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_day_month_year("s", 10)).collect()]
    assert got == [D(2021, 12, 27), D(2021, 2, 1), D(2021, 2, 1), D(2021, 2, 1), None, None, None, None, None]


def test_snapshot_date_from_file_name(spark):
    df = spark.createDataFrame([("exports/all-users-past/AllUsers-2022-01-04.csv",), ("x.csv",)], "s string")
    assert [r[0] for r in df.select(snapshot_date_of("s")).collect()] == [D(2022, 1, 4), None]


def test_replace_first_only(spark):
    df = spark.createDataFrame([("BC-Streamline",), ("BC-Streamline BC-Streamline",), ("RC",)], "s string")
    got = [r[0] for r in df.select(replace_first("s", "BC-Streamline", "BC")).collect()]
    assert got == ["BC", "BC BC-Streamline", "RC"]


def test_normalize_email(spark):
    df = spark.createDataFrame([(" Ann@X.org ",), ("ann@x.org",), ("   ",), (None,), ("a b@x.org",)], "s string")
    got = [r[0] for r in df.select(normalize_email("s")).collect()]
    assert got == ["ann@x.org", "ann@x.org", None, None, "a b@x.org"]


def test_keep_first_uses_row_order_and_null_keys(spark):
    rows = [("a", 2, "second"), ("a", 1, "first"), (None, 5, "n1"), (None, 3, "n0"), ("", 9, "blank")]
    df = spark.createDataFrame(rows, "email string, _row_order long, v string")
    got = {r["email"]: r["v"] for r in keep_first(df, "email").collect()}
    assert got == {"a": "first", None: "n0", "": "blank"}


def test_total_row_sums_every_listed_column(spark):
    df = spark.createDataFrame([(2021, 2020, 3), (2022, 2020, 4)], "login int, created int, n long")
    out = add_total_row(df, "login", ["created", "n"]).collect()
    total = [r for r in out if r["login"] == "Total"][0]
    assert (total["created"], total["n"]) == (4040, 7)


def _labels(spark, shares):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(shares)], "i int, share double")
    w = Window.partitionBy(F.lit(0))
    return [r[0] for r in df.select(percent_label("share", w)).orderBy("i").collect()]


def test_percent_labels_choose_one_accuracy(spark):
    assert _labels(spark, [0.471, 0.469, 0.06]) == ["47.1%", "46.9%", "6.0%"]
    assert _labels(spark, [0.47, 0.06]) == ["47%", "6%"]
    assert _labels(spark, [0.5]) == ["50%"]
    assert _labels(spark, [0.4712, None]) == ["47%", None]
    assert _labels(spark, [0.1225, 0.125]) == ["12.25%", "12.50%"]


class _State:
    """Stand-in for the stream's per-account state."""

    def __init__(self, value=None):
        self.exists, self.get, self.updated = value is not None, value, None

    def update(self, value):
        self.updated = value
