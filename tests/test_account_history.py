"""The history of accounts, former emails and the removal of dormant accounts."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acctscope.plans.account_history import VALUES, AccountHistory, dated_exports, former_email_frame, load_exports
from acctscope.plans.extracts import rates_first_by_email
from acctscope.plans.purge import purge_job
from acctscope.sources.tables import TABLES, read_table
from tests.compare import assert_same, rows_of_spark

DAYS = [dt.date(2021, month, 1) for month in range(1, 6)]


def accounts(spark, *rows: tuple[str, str]):
    return spark.createDataFrame([(u, e, "20200101", None) for u, e in rows], f"user_id string, {', '.join(f'{v} string' for v in VALUES)}")


def test_versions_of_accounts(spark, tmp_path, monkeypatch):
    history = AccountHistory(spark, str(tmp_path))
    assert history.versions().collect() == []
    # Made-up exports: b changes its email, a leaves and comes back with equal values.
    exports = [
        accounts(spark, ("a", "a@x"), ("b", "b@x"), ("b", "b@x")), accounts(spark, ("a", "a@x"), ("b", "new@x")),
        accounts(spark, ("b", "new@x")), accounts(spark, ("a", "a@x"), ("b", "new@x")),
    ]
    for day, export in zip(DAYS, exports):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):  # stopped just before the end
            patch.setattr(spark, "range", lambda n: (_ for _ in ()).throw(KeyboardInterrupt))
            history.add_export(day, export)
        history.add_export(day, export)
        history.add_export(day, accounts(spark, ("z", "z@x")))  # loaded already
    expected = {
        ("a", "a@x", DAYS[0], DAYS[2]), ("a", "a@x", DAYS[3], None), ("b", "b@x", DAYS[0], DAYS[1]), ("b", "new@x", DAYS[1], None),
    }
    found = history.versions().collect()
    assert len(found) == 4 and {(r.user_id, r.email, r.valid_from, r.valid_to) for r in found} == expected
    for day, export in zip(DAYS, exports):
        assert sorted(history.accounts_on(day).collect()) == sorted(export.distinct().collect(), key=tuple)
    with pytest.raises(ValueError):
        history.add_export(dt.date(2020, 1, 1), exports[0])


def test_exports_are_rebuilt(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    exports = dated_exports(read_table(spark, root, "account_snapshots"), read_table(spark, root, "account_export"))
    history = AccountHistory(spark, str(tmp_path))
    for _ in range(2):
        load_exports(history, exports)
    for day in history.loaded():
        wanted = exports.where(F.col("export_date") == F.lit(day)).drop("export_date").distinct()
        assert_same(rows_of_spark(history.accounts_on(day), wanted.columns), rows_of_spark(wanted, wanted.columns), str(day))


def test_former_emails(spark):
    export = spark.createDataFrame([("1", "New@x"), ("2", "held@x"), ("4", None)], "user_id string, email string")
    snapshots = [
        ("f-2021-01-01.csv", "1", "Old@x "), ("f-2021-02-01.csv", "1", "old@x"), ("f-2021-01-01.csv", "3", "OLD@x"),
        ("f-2021-01-01.csv", "1", "held@x"), ("f-2021-01-01.csv", "2", "unused@x"), ("f-2021-01-01.csv", "4", "NA"),
    ]
    snapshots = spark.createDataFrame(snapshots, "source string, user_id string, email string")
    services = spark.createDataFrame([(e,) for e in ("old@x", " oLd@x", "held@x", "new@x", "na", "", None)], "email string")
    found = {tuple(r) for r in former_email_frame(export, snapshots, services).collect()}
    assert found == {("old@x", "1", "New@x", dt.date(2021, 2, 1), 2), ("old@x", "3", None, dt.date(2021, 1, 1), 2)}


def test_cleaned_tables_stay_as_stored(spark, data_dir, tmp_path):
    root, out, again = f"{data_dir}/odd", str(tmp_path / "clean"), str(tmp_path / "again")
    counts = {r.table_name: (r.kept, r.removed) for r in purge_job(spark, root, out).collect()}
    assert set(counts) == set(TABLES) and sum(removed for _, removed in counts.values())
    for name, (kept, removed) in counts.items():
        stored, cleaned = pq.read_table(f"{root}/{name}.parquet"), pq.read_table(f"{out}/{name}.parquet")
        assert len(stored) == kept + removed and len(cleaned) == kept
        assert set(map(str, cleaned.to_pylist())) <= set(map(str, stored.select(cleaned.column_names).to_pylist()))
    assert all(r.removed == 0 for r in purge_job(spark, out, again).collect())
    # The first row of each email is still the first.
    wanted, left = (rates_first_by_email(spark, folder) for folder in (root, out))
    assert not rows_of_spark(left, wanted.columns) - rows_of_spark(wanted, wanted.columns)
