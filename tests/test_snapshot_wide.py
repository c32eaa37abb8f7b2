"""The wide snapshot table equals its reference SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from acctscope.plans import snapshots
from acctscope.plans.reference_sql import snapshot_wide_sql

from tests.compare import assert_same, duckdb_over, rows_of_duckdb, rows_of_spark


def test_snapshot_wide(spark, data_dir):
    root = f"{data_dir}/odd"
    df = snapshots.snapshot_wide(spark, root)
    dates = [c for c in df.columns if c not in ("user_id", "email")]
    assert dates == sorted(dates)
    spark_rows = rows_of_spark(df, df.columns)
    ref = rows_of_duckdb(duckdb_over(root), snapshot_wide_sql(dates), df.columns)
    assert_same(spark_rows, ref, "snapshot_wide")
    assert df.select("user_id").distinct().count() == df.count()
    assert df.where(F.col("user_id").isNull()).count() <= 1


def test_histories_are_sorted_once(spark, data_dir):
    plan = snapshots.login_regressions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Sort [") == 1
