"""Typing slips: the join finds what comparing all pairs finds."""

from __future__ import annotations

import random

from acctscope.plans.matching import mistyped_email_frame, mistyped_email_matches
from acctscope.plans.quality import EMAIL_COLUMNS
from tests.compare import assert_same, duckdb_over, rows_of_duckdb, rows_of_spark

NORMAL_EMAILS = " UNION ALL ".join(
    f"SELECT lower(trim({column})) AS email, {table == 'account_export'} AS own FROM {table}"
    for table, column in EMAIL_COLUMNS.items() if table != "account_snapshots"
)
# Emails that are plain ASCII, for which bytes and characters are the same.
ALL_PAIRS_SQL = f"""
WITH known AS (SELECT email, bool_or(own) AS own FROM ({NORMAL_EMAILS}) WHERE email NOT IN ('', 'na') GROUP BY email)
SELECT a.email, b.email AS account_email, a.own AS has_account
FROM known a JOIN known b ON b.own AND abs(length(a.email) - length(b.email)) <= 1 AND levenshtein(a.email, b.email) = 1
WHERE a.email = strip_accents(a.email) AND b.email = strip_accents(b.email)
"""


def one_slip(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(1)
    emails = ["".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(300)] + ["NA", "na", "nb", " ", "", "É ", "aab", "ab"]
    rows = [(e, rng.random() < 0.5) for e in emails] + [(None, True), ("  AB\t", True), ("ab", False)]
    accounts = {e.strip().lower() for e, own in rows if e and own} - {"", "na"}
    known = {e.strip().lower() for e, _ in rows if e} - {"", "na"}
    expected = sorted((e, a, e in accounts) for e in known for a in accounts if one_slip(e, a))
    frame = mistyped_email_frame(spark.createDataFrame(rows, "email string, has_account boolean"))
    assert sorted(tuple(r) for r in frame.collect()) == expected
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_forms_are_never_broadcast(spark):
    emails = spark.createDataFrame([("ann@x.nz", True), ("anne@x.nz", False)], "email string, has_account boolean")
    frame = mistyped_email_frame(emails)
    joins = [line for line in frame._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line]
    assert all("SortMergeJoin" in line for line in joins if "_form" in line) and any("_form" in line for line in joins)
    assert [tuple(r) for r in frame.collect()] == [("anne@x.nz", "ann@x.nz", False)]


def test_matches_in_the_tables(spark, data_dir):
    found = mistyped_email_matches(spark, f"{data_dir}/odd")
    plain = found.where("octet_length(email) = char_length(email)"
                        " AND octet_length(account_email) = char_length(account_email)")
    assert_same(
        rows_of_spark(plain, found.columns), rows_of_duckdb(duckdb_over(f"{data_dir}/odd"), ALL_PAIRS_SQL, found.columns), "slips"
    )
