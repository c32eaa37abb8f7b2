"""Streams give the batch results, in any batch size, across a restart."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from acctscope.plans import accounts, extracts, snapshots
from acctscope.streaming import first_seen, monthly
from acctscope.streaming.first_seen import read_first_seen, start_first_seen
from acctscope.streaming.login_alerts import alerts_from_files, read_alerts, start_login_alerts
from acctscope.streaming.monthly import start_monthly_counts
from acctscope.streaming.sources import read_table_stream, stream_folder

from tests.compare import assert_same, rows_of_spark


def _write_chunks(table, folder: str, sizes: list[int], start: int = 0) -> int:
    """Write consecutive slices of ``table`` as part-NNN.parquet files, oldest first."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, size in enumerate(sizes):
        pq.write_table(table.slice(offset, size), f"{folder}/part-{start + i:03d}.parquet")
        offset += size
        time.sleep(0.02)
    return offset


def test_first_seen_stream_across_restart(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    table = pq.read_table(f"{root}/rates_extract.parquet")
    work = tempfile.mkdtemp(prefix="first-seen-")
    feed, sink, ckpt = f"{work}/feed", f"{work}/sink", f"{work}/ckpt"
    n = table.num_rows
    first_part = [n // 5, n // 7, 13]
    used = _write_chunks(table, feed, first_part)

    def run():
        rows = read_table_stream(spark, feed, "rates_extract", files_per_batch=1,
                                 pattern="part-*.parquet", ordered=True)
        start_first_seen(rows, sink, ckpt).awaitTermination()

    run()
    rest = table.slice(used)
    _write_chunks(rest, feed, [rest.num_rows // 2, rest.num_rows - rest.num_rows // 2], start=len(first_part))
    run()
    run()
    expected = extracts.rates_first_by_email(spark, root)
    cols = expected.columns
    assert_same(rows_of_spark(read_first_seen(spark, sink), cols), rows_of_spark(expected, cols), "first seen")


def test_monthly_stream_any_order(spark, data_dir):
    root = f"{data_dir}/odd"
    table = pq.read_table(f"{root}/account_export.parquet")
    shuffled = table.take(pc.sort_indices(table, sort_keys=[("user_id", "descending")]))
    work = tempfile.mkdtemp(prefix="monthly-")
    feed, sink, ckpt = f"{work}/feed", f"{work}/sink", f"{work}/ckpt"
    n = shuffled.num_rows
    used = _write_chunks(shuffled, feed, [n // 3, n // 4])

    def run():
        lines = read_table_stream(spark, feed, "account_export", files_per_batch=1, pattern="part-*.parquet")
        start_monthly_counts(lines, sink, ckpt).awaitTermination()

    run()
    _write_chunks(shuffled.slice(used), feed, [n - used], start=2)
    run()
    got = spark.read.parquet(sink)
    expected = accounts.monthly_creations(spark, root)
    assert_same(rows_of_spark(got, expected.columns), rows_of_spark(expected, expected.columns), "monthly")


def test_login_alert_stream_equals_regressions(spark, data_dir):
    root = f"{data_dir}/odd"
    table = pq.read_table(f"{root}/account_snapshots.parquet")
    work = tempfile.mkdtemp(prefix="alerts-")
    sources = sorted(set(table.column("source").to_pylist()))
    for i, source in enumerate(sources):
        part = table.filter(pc.equal(table.column("source"), source))
        os.makedirs(f"{work}/file-{i:03d}")
        pq.write_table(part, f"{work}/file-{i:03d}/data.parquet")
        time.sleep(0.02)
    got = alerts_from_files(spark, f"{work}/file-*")
    expected = snapshots.login_regressions(spark, root)
    cols = expected.columns
    assert_same(rows_of_spark(got, cols), rows_of_spark(expected, cols), "alerts")


def test_login_alerts_carry_one_row_per_account_to_the_next_batch(spark, tmp_path):
    # Accounts made up for this test: b is missing from the second export, which is delivered again at the end.
    exports = [
        ("2021-09-01", {"a": "20210801", "b": "20210802"}), ("2022-01-04", {"a": None}),
        ("2022-04-01", {"a": "20220301", "b": "20210701"}), ("2022-01-04", {"a": None}),
    ]
    for i, (day, logins) in enumerate(exports):
        rows = [(f"AllUsers-{day}.csv", user, f"{user}@x.nz", "20200101000000.0Z", login and f"{login}000000.0Z") for user, login in logins.items()]
        columns = ["source", "user_id", "email", "created_date", "last_login"]
        table = pa.table({c: pa.array([r[n] for r in rows], pa.string()) for n, c in enumerate(columns)})
        _write_chunks(table, str(tmp_path / "feed"), [len(rows)], start=i)
    sink = str(tmp_path / "sink")
    feed = read_table_stream(spark, str(tmp_path / "feed"), "account_snapshots", files_per_batch=1, pattern="*.parquet")
    start_login_alerts(feed, sink, str(tmp_path / "checkpoint")).awaitTermination()
    found = [(r.user_id, str(r.from_snapshot), str(r.to_snapshot), r.kind) for r in read_alerts(spark, sink).collect()]
    assert sorted(found) == [("a", "2021-09-01", "2022-01-04", "vanished"), ("b", "2021-09-01", "2022-04-01", "backwards")]
    carried = spark.read.parquet(sink).where("latest").groupBy("batch_id").count().collect()
    assert sorted(map(tuple, carried)) == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_streams_read_a_folder_of_part_files(spark, data_dir, tmp_path):
    root = str(tmp_path)
    for name in ("rates_extract", "account_export"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    emails = first_seen.rates_stream_first_seen(spark, root).select("email").collect()
    assert sorted(map(str, emails)) == sorted(map(str, extracts.rates_first_by_email(spark, root).select("email").collect()))
    counts = monthly.monthly_creations_stream(spark, root).collect()
    assert sorted(map(str, counts)) == sorted(map(str, accounts.monthly_creations(spark, root).select("created_month", "Count").collect()))


def test_emails_of_earlier_batches_are_not_broadcast(spark):
    first, seen = (spark.createDataFrame([(e,) for e in emails], "email string") for emails in ((None, "a", "b"), (None, "b")))
    new = first_seen._not_in(first, seen)
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert [r.email for r in new.collect()] == ["a"]


def test_part_files_are_counted_in_one_batch(spark, data_dir, tmp_path):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/account_export.parquet")
    lines.repartition(5).write.parquet(f"{tmp_path}/account_export.parquet")
    monthly.monthly_creations_stream(spark, str(tmp_path))
    base = stream_folder(spark, "monthly_creations", str(tmp_path), "account_export").removeprefix("file:")
    assert [name for name in os.listdir(f"{base}/checkpoint/commits") if name.isdigit()] == ["0"]
