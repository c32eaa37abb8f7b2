"""Duplicate and adoption reports on hand-made rows, against brute-force counts."""

from __future__ import annotations

import collections
import datetime as dt

from acctscope.plans.adoption import first_use_by_month_frame
from acctscope.plans.quality import duplicate_rows_frame

D = dt.date


def test_duplicate_rows_counts_exact_repeats_and_repeated_ids(spark):
    rows = [
        (1, "a", None),
        (1, "a", None),  # exact copy, NULL compared equal to NULL
        (1, "b", None),  # same id, different row
        (2, "c", "x"),
        (None, "d", "y"),
        (None, "d", "y"),  # copy without an id: a repeated row, not a repeated id
        (None, "e", "y"),
        (3, "f", "z"),
        (3, "f", "z"),
        (3, "f", "z"),
    ]
    df = spark.createDataFrame(rows, "id long, name string, note string")
    got = duplicate_rows_frame(df, "t", "id").collect()[0].asDict()

    per_row = collections.Counter(rows)
    per_id = collections.Counter(r[0] for r in rows if r[0] is not None)
    assert got["rows"] == len(rows)
    assert got["distinct_rows"] == len(per_row)
    assert got["repeated_rows"] == len(rows) - len(per_row)
    assert got["id_column"] == "id"
    assert got["repeated_ids"] == sum(1 for n in per_id.values() if n > 1)
    assert got["extra_id_rows"] == sum(n - 1 for n in per_id.values() if n > 1)

    no_id = duplicate_rows_frame(df, "t", None).collect()[0].asDict()
    assert no_id["repeated_rows"] == len(rows) - len(per_row)
    assert no_id["id_column"] is None and no_id["repeated_ids"] is None and no_id["extra_id_rows"] is None


def test_duplicate_rows_of_an_empty_table(spark):
    df = spark.createDataFrame([], "id long, name string")
    got = duplicate_rows_frame(df, "t", "id").collect()[0].asDict()
    assert (got["rows"], got["distinct_rows"], got["repeated_ids"], got["extra_id_rows"]) == (0, 0, 0, 0)


def test_first_use_by_month_takes_earliest_date_per_email(spark):
    rows = [
        ("rates", "a@x", D(2021, 3, 5)),
        ("rates", "a@x", D(2021, 1, 9)),   # earlier row later in the file
        ("rates", "b@x", D(2021, 1, 31)),
        ("rates", "c@x", None),            # unreadable date: left out
        ("rates", None, D(2021, 1, 1)),    # no email: left out
        ("dogs", "a@x", D(2021, 3, 1)),    # same email, other service: counted again
        ("dogs", "a@x", D(2021, 3, 1)),
        ("bc", "d@x", D(2020, 12, 31)),
    ]
    df = spark.createDataFrame(rows, "service string, email string, use_date date")
    got = {(r.service, r.month): r.new_users for r in first_use_by_month_frame(df).collect()}

    first: dict[tuple[str, str], dt.date] = {}
    for service, email, date in rows:
        if email is None or date is None:
            continue
        key = (service, email)
        first[key] = min(first.get(key, date), date)
    expected = collections.Counter((s, d.replace(day=1)) for (s, _), d in first.items())
    assert got == dict(expected)
