"""Whole jobs: published folders hold the same tables as the single reports."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from acctscope.plans import jobs, usage
from acctscope.plans.services import SERVICE_CODES

from tests.compare import assert_same, rows_of_spark


def test_cross_reference_job_publishes_every_service_overlap(spark, data_dir):
    root = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="xref-")
    jobs.cross_reference_job(spark, root, out)
    stored = spark.read.parquet(f"{out}/overlap_by_service")
    assert {r.base for r in stored.select("base").distinct().collect()} == set(SERVICE_CODES)
    for code in ("rates", "bwof"):
        expected = usage.overlap_for(spark, root, code)
        cols = expected.columns
        got = stored.where(F.col("base") == code).select(*cols)
        assert_same(rows_of_spark(got, cols), rows_of_spark(expected, cols), f"{code}_overlap")


def test_each_input_has_its_own_stored_snapshots(spark, data_dir):
    """The second input holds one export only; the first result stays whole."""
    root = f"{data_dir}/odd"
    other = tempfile.mkdtemp(prefix="exports-")
    snapshots = spark.read.parquet(f"{root}/account_snapshots.parquet")
    last = snapshots.agg(F.max("source")).first()[0]
    snapshots.where(F.col("source") == last).write.parquet(f"{other}/account_snapshots.parquet")
    first = jobs.snapshot_ingest_upsert(spark, root)
    number = first.count()
    second = jobs.snapshot_ingest_upsert(spark, other)
    assert second.select("snapshot_date").distinct().count() == 1
    assert first.count() == number > second.count()


def test_a_second_run_leaves_the_first_result_readable(spark, data_dir):
    first = jobs.account_profile_run(spark, f"{data_dir}/odd")
    jobs.account_profile_run(spark, f"{data_dir}/sf0.001")
    assert first.where("created_year = 'Total'").count() == 1


def test_orders_are_scanned_once(spark, data_dir):
    plan = usage.account_usage(spark, f"{data_dir}/odd")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 11  # the accounts and ten extracts
