"""Sign-in reports on a few hand-made accounts, and the login stream in any order of delivery."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from acctscope.plans.reference_sql import ACCOUNT_LAST_LOGIN_SQL
from acctscope.plans.sign_ins import last_login_audit_frame, monthly_active_frame, sign_in_retention_frame
from acctscope.streaming.last_logins import read_last_logins, start_last_logins
from acctscope.streaming.sources import read_table_stream
from tests.compare import assert_same, duckdb_over, rows_of_duckdb, rows_of_spark


@pytest.fixture(scope="module")
def frames(spark):
    """Made-up accounts: a, b, c and e are real, d is one of the migration month, x is not exported."""
    export = [
        ("a", "20210110090000.0Z", "20211001000000.0Z"), ("b", "20210331090000.0Z", ""), ("c", "20210228000000.0Z", "20210301"),
        ("a", "20210110090000.0Z", "20211001000000.0Z"), ("d", "20160105000000.0Z", None), ("e", "20210230000000.0Z", "20210505"),
    ]
    log = [
        (1, "a", "20210831235959.0Z"), (1, "a", "20210831235959.0Z"), (2, "a", "20210801000000.0Z"), (3, "b", "20210401000000.0Z"),
        (4, "x", "20210401000000.0Z"), (5, None, "20210401000000.0Z"), (6, "c", "20210231000000.0Z"), (7, "c", "NULL"),
        (8, "a", "20210101000000.0Z"), (9, "e", "20210505000000.0Z"), (10, "d", "20220115000000.0Z"),
    ]
    return (
        spark.createDataFrame([(u, f"{u}@x", c, l, "") for u, c, l in export],
                              "user_id string, email string, created_date string, last_login string, display_name string"),
        spark.createDataFrame(log, "signin_id long, user_id string, signed_in_at string"),
    )


def test_month_ends(frames):
    rows = [tuple(r) for r in monthly_active_frame(*frames, as_of="2022-03-30").collect()]
    ends = [dt.date(2021, m + 1, 1) - dt.timedelta(1) for m in range(1, 12)] + [dt.date(2021, 12, 31), dt.date(2022, 1, 31), dt.date(2022, 2, 28)]
    # a: created on 10 January, used in August up to the 31st. b: created on 31 March, used on 1 April. c: created on 28
    # February, which is the first day that counts at the end of August.
    counts = [(1, 1), (2, 2), (3, 3), (3, 3), (3, 3), (3, 3), (3, 2), (3, 3), (3, 2), (3, 1), (3, 1), (3, 1), (3, 1), (3, 1)]
    assert sorted(r[:3] for r in rows) == [(end, *count) for end, count in zip(ends, counts)]
    assert all(r[3] == r[2] / r[1] for r in rows)
    assert monthly_active_frame(*frames, as_of="2020-01-01").collect() == []


def test_retention(frames):
    rows = {(r[0].month, r[1]): tuple(r)[2:] for r in sign_in_retention_frame(*frames, as_of="2021-08-15").collect()}
    assert len(rows) == 8 + 7 + 6
    filled = {key: value for key, value in rows.items() if value[1]}
    # a signs in in its first month and on 1 August; c and e share a cohort, and only e's date can be read.
    assert filled == {(1, 0): (1, 1, 1.0), (1, 7): (1, 1, 1.0), (3, 1): (1, 1, 1.0), (2, 3): (2, 1, 0.5)}


def test_audit(frames):
    found = {r.user_id: (r.export_login, r.log_login, r.kind) for r in last_login_audit_frame(*frames).collect()}
    day = dt.date
    assert found == {
        "a": (day(2021, 10, 1), day(2021, 8, 31), "late"), "b": (None, day(2021, 4, 1), "missing"),
        "c": (day(2021, 3, 1), None, "unlogged"), "d": (None, day(2022, 1, 15), "missing"),
    }
    early = frames[1].selectExpr("signin_id", "user_id", "'20220101' AS signed_in_at")
    assert {r.kind for r in last_login_audit_frame(frames[0].where("user_id = 'a'"), early).collect()} == {"early"}


def test_last_logins_with_lines_delivered_again(spark, data_dir, tmp_path):
    log = pq.read_table(f"{data_dir}/odd/sign_in_log.parquet")
    backwards = log.take(pc.sort_indices(log, sort_keys=[("signed_in_at", "descending")]))
    (tmp_path / "feed").mkdir()

    def run(*parts: pa.Table):
        for part in parts:
            pq.write_table(part, tmp_path / f"feed/{len(list((tmp_path / 'feed').iterdir())):03d}.parquet")
        lines = read_table_stream(spark, str(tmp_path / "feed"), "sign_in_log", files_per_batch=1, pattern="*.parquet")
        start_last_logins(lines, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()

    half = len(log) // 2
    run(backwards.slice(0, half), backwards.slice(half // 2, half))
    run(backwards.slice(half), log.slice(0, 500))
    run()
    got = read_last_logins(spark, str(tmp_path / "sink"))
    expected = rows_of_duckdb(duckdb_over(f"{data_dir}/odd"), ACCOUNT_LAST_LOGIN_SQL, got.columns)
    assert_same(rows_of_spark(got, got.columns), expected, "last logins")
