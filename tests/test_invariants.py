"""Properties the reports must keep on the stored tables."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from acctscope.plans import accounts, quality, usage
from acctscope.plans.services import SERVICE_CODES


def test_usage_invariants(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tables = usage.load_sources(spark, root)
    enriched = usage.usage_frame(tables).cache()
    sig = usage.usage_signatures(enriched)
    overlap = {(r.base, r.other): r.total for r in usage.overlap_long_frame(sig).collect()}
    for a in SERVICE_CODES:
        for b in SERVICE_CODES:
            if a != b:
                assert overlap[(a, b)] == overlap[(b, a)]
    dist = usage.distribution_frame(enriched).collect()
    assert sum(r.count_accounts for r in dist) == enriched.count()
    base_rows = accounts.account_base(spark, root).count()
    assert enriched.where(F.col("_base_row")).count() == base_rows
    headline = {r.service: r.total for r in usage.service_usage_frame(sig).collect()}
    for code in SERVICE_CODES:
        if code != "venue":
            assert overlap[(code, "none")] <= headline[code]
    enriched.unpersist()


def test_active_12_covers_active_6(spark, data_dir):
    report = accounts.accounts_by_year_active_6_12(spark, f"{data_dir}/sf0.01").collect()
    for r in report:
        assert (r.active_12_months or 0) >= (r.active_6_months or 0)


def test_distinct_email_estimates_within_two_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = {r.source: r.estimate for r in quality.approx_distinct_emails_by_source(spark, root).collect()}
    con = duckdb.connect()
    for table, column in quality.EMAIL_COLUMNS.items():
        exact = con.execute(
            f"SELECT count(DISTINCT {column}) FROM read_parquet('{root}/{table}.parquet')"
        ).fetchone()[0]
        assert abs(est[table] - exact) <= 0.02 * exact, table


def test_recency_quantiles_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    base = accounts.account_base(spark, root).where(F.col("last_login_date").isNotNull())
    days = sorted(r[0] for r in base.select(F.datediff(F.lit("2022-08-31").cast("date"), "last_login_date")).collect())
    n = len(days)
    for r in accounts.login_recency_quantiles(spark, root).collect():
        lo = sum(1 for d in days if d < r.days)
        hi = sum(1 for d in days if d <= r.days)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
