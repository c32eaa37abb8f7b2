"""Order and frequency of service use on a few made-up uses."""

from __future__ import annotations

import datetime as dt

import pytest

from acctscope.plans.service_history import (
    accounts_created_for_frame,
    service_next_steps_frame,
    service_use_concentration_frame,
)

USES = "service string, email string, used_on date"


@pytest.fixture(scope="module")
def uses(spark):
    day = dt.date
    rows = [
        ("sports", "a@x", day(2021, 3, 1)), ("rates", "a@x", day(2021, 3, 1)), ("dogs", "a@x", day(2021, 3, 11)),
        ("rates", "a@x", day(2021, 5, 1)), ("rates", "b@x", day(2021, 1, 1)), ("dogs", "b@x", day(2021, 1, 2)),
        ("rates", "c@x", day(2021, 1, 1)), ("sports", "c@x", day(2021, 1, 5)),
    ]
    return spark.createDataFrame(rows, USES)


def test_next_steps(uses):
    found = {(r[0], r[1]): tuple(r)[2:] for r in service_next_steps_frame(uses).collect()}
    # On the same day, rates come before sports.
    assert found == {
        ("rates", "sports"): (2, 2 / 3, 2.0), ("rates", "dogs"): (1, 1 / 3, 1.0),
        ("sports", "dogs"): (1, 0.5, 10.0), ("sports", "none"): (1, 0.5, None), ("dogs", "none"): (2, 1.0, None),
    }


def test_concentration(spark):
    times = [7, 5, 5, 1, 1, 1, 1, 1, 1, 1, 1]
    rows = [("rates", f"{user}@x", dt.date(2021, 1, 1)) for user, number in enumerate(times) for _ in range(number)]
    found = {r.top_percent: (r.users, r.uses, r.percent_uses) for r in
             service_use_concentration_frame(spark.createDataFrame(rows, USES)).collect()}
    assert found == {1: (1, 7, 7 / 25), 10: (2, 12, 12 / 25), 50: (6, 20, 20 / 25)}


def test_first_use_of_new_accounts(spark, uses):
    export = [  # the first two share an email; e was never used; f has no real day of creation
        ("1", "a@x", "20210201", "20210301"), ("2", "a@x", "20210302", "20220101"), ("2", "a@x", "20210302", "20220101"),
        ("3", "c@x", "20210101", None), ("4", "c@x", "20210106", "20210107"), ("5", None, "20210131", "20210131"),
        ("6", "b@x", "20210230", ""),
    ]
    export = spark.createDataFrame(export, "user_id string, email string, created_date string, last_login string")
    found = {(r[0].month, r[1]): tuple(r)[2:] for r in accounts_created_for_frame(export, uses).collect()}
    assert found == {(2, "rates"): (1, 1), (3, "dogs"): (1, 0), (1, "rates"): (1, 1), (1, "none"): (2, 1)}
