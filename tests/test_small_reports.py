"""Usage reports of eight made-up accounts, with every expected cell worked out by hand.

Rates users: a, b, c, d. New dogs: a, b, e. Accommodation: a, f. Accounts g and h use nothing.
"""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from acctscope.plans import published, shareable, usage
from acctscope.plans.matching import licence_orders_frame
from acctscope.plans.services import MATRIX_CODES
from acctscope.sources.tables import ROW_ORDER, TABLES, table_schema

ROWS = {
    "account_export": [(e, f"{e}@x.nz", f"2021{m:02}05120000.0Z", "20220801120000.0Z" if e in "abcg" else "20210901", e)
                       for m, e in enumerate("abcdefgh", 1)],
    "rates_extract": [(f"{e}@x.nz", "Owner", "01/02/2021 10:00:00", "r") for e in "abcda"],
    "dog_registrations": [("01/03/2021 10:00", "Rex", "1", f"{e}@x.nz", "New") for e in "abe"],
    "accommodation_bookings": [(f"{e}@x.nz", "01/04/2021", "Confirmed", "1") for e in "af"],
}
NOTHING_ELSE = {"rates": (2, 4), "dogs": (1, 3), "accommodation": (1, 2)}


@pytest.fixture(scope="module")
def tables(spark):
    names = [name for name in TABLES if name not in ("account_snapshots", "sign_in_log")]
    frames = {n: spark.createDataFrame(ROWS.get(n, []), table_schema(n)).coalesce(1) for n in names}
    order = F.struct(F.monotonically_increasing_id().alias("row"))
    return {n: df if n == "account_export" else df.withColumn(ROW_ORDER, order) for n, df in frames.items()}


@pytest.fixture(scope="module")
def overlap(tables):
    return usage.overlap_long_frame(usage.usage_signatures(usage.usage_frame(tables)))


def test_co_usage_matrix(overlap):
    # Of 4 rates users 2 have dogs and 1 booked; of 3 dog owners 2 are rates users and 1 booked; of 2 bookers 1 each.
    shares = {"rates": {"dogs": 50.0, "accommodation": 25.0}, "dogs": {"rates": 67.0, "accommodation": 33.0},
              "accommodation": {"rates": 50.0, "dogs": 50.0}}
    cell = lambda product, base: None if base == product or base not in shares else shares[base].get(product, 0.0)
    matrix = usage.co_usage_matrix_frame(overlap)
    assert {r["product"]: r.asDict() for r in matrix.collect()} == {
        p: {"product": p, **{base: cell(p, base) for base in MATRIX_CODES}} for p in MATRIX_CODES
    }
    long = {(r["product"], r["variable"]): r["value"] for r in usage.co_usage_long_frame(matrix).collect()}
    assert long == {(p, base): cell(p, base) for p in MATRIX_CODES for base in MATRIX_CODES}


def test_published_reports(spark, tables, tmp_path):
    cells = published.published_reports_job(tables, str(tmp_path)).collect()
    found = {(r.report, r["item"], r.heading): r.value for r in cells}
    assert len(found) == len(cells) and len({r.report for r in cells}) == 15
    of = lambda report: {key[1:]: value for key, value in found.items() if key[0] == report}
    assert of("accounts_by_year_active_6m") == {
        (year, heading): value for year in ("2021", "Total")
        for heading, value in (("Accounts created", "8"), ("Accounts still active", "4"), ("Percent active", "50%"))
    }
    # g and h use no service, c, d, e and f one, b two and a three.
    assert {key[0]: value for key, value in of("service_count_distribution").items() if key[1][0] == "%"} == {
        "0": "25%", "1": "50%", "2": "12%", "3": "12%"
    }
    rates = of("rates_overlap")
    assert rates["Dogs", "Accounts that also do this"] == "2" and rates["Accomm booking", "Percent of accounts"] == "25%"
    assert rates["None (Rates is the only thing)", "Percent of accounts"] == "50%"
    assert of("bc_overlap")["Dogs", "Percent of accounts"] is None
    alone = of("single_service_users")
    assert (alone["Dogs", "Accounts that do nothing else"], alone["Dogs", "Percent of accounts"]) == ("1", "33%")
    table = spark.read.parquet(f"{tmp_path}/rates_overlap")
    assert table.columns == ["Product", "Accounts that also do this", "Percent of accounts"]
    assert [r[0] for r in table.collect()][-2:] == ["Solicitors rates balance", "None (Rates is the only thing)"]


def test_shareable_usage(spark, tables, tmp_path):
    secret = b"made up for this test"
    table = shareable.shareable_usage_job(tables, str(tmp_path), secret, min_group=2)
    person = lambda e: hmac.new(secret, f"{e}@x.nz".encode(), hashlib.sha256).hexdigest()
    # c and d use the same service and g and h none, but only c and g were still active: no two persons are alike.
    assert table.collect() == []
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/withheld_rows").collect()] == [(0, 8)]
    early = shareable.shareable_usage_job(tables, str(tmp_path), secret, "2021-12-31", min_group=2)
    assert {r.person for r in early.collect()} == {person(e) for e in "cdgh"}
    table = shareable.shareable_usage_job(tables, str(tmp_path), secret, min_group=1)
    services = {"a": "rates,dogs,accommodation", "b": "rates,dogs", "c": "rates", "d": "rates", "e": "dogs", "f": "accommodation"}
    assert {tuple(r) for r in table.collect()} == {
        (person(e), 2021, "yes" if e in "abcg" else "no", services.get(e, "")) for e in "abcdefgh"
    }
    repeated = dict(tables, account_export=tables["account_export"].union(tables["account_export"].where("user_id = 'h'")))
    assert shareable.shareable_usage_job(repeated, str(tmp_path), secret, min_group=2).count() == 0  # rows aren't persons
    plan = shareable.with_persons(tables["account_export"], secret)._jdf.queryExecution().toString()
    written = b"".join(p.read_bytes() for p in tmp_path.rglob("*") if p.is_file())
    for text in (secret, b"@x.nz"):
        assert text not in written and text.hex() not in plan.lower() and text.decode() not in plan
    assert not any("persons" in name for name in os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))


def test_nearest_registration(spark):
    orders = [
        (1, "Licence", "a@x", "2021-05-10"), (2, "Licence", "a@x", "12/05/2021"), (3, "Licence", "a@x", "2020-01-01"),
        (4, "Licence", "a@x", "31/02/2021"), (5, "Licence", "b@x", "2021-05-10"), (6, "Licence", "NA", "2021-05-10"),
        (7, "BC", "a@x", "2021-05-10"), (1, "Licence", "a@x", "2021-05-10"), (8, "Licence", None, "2021-05-10"),
        (9, "Licence", "a@x", "2021-05-20"),
    ]
    orders = spark.createDataFrame([("f", i, c, "form", e, d) for i, c, e, d in orders], table_schema("form_orders"))
    dogs = [("a@x", "08/05/2021 10:00", "New"), ("a@x", "16/05/2021 10:00", "New"), ("a@x", "10/05/2021 10:00", "Change"),
            ("NA", "10/05/2021 10:00", "New"), (None, "10/05/2021 10:00", "New"), ("b@x", "", "New"), ("a@x", "08/05/2021 11:00", "New")]
    dogs = spark.createDataFrame([(d, "Rex", "1", e, u) for e, d, u in dogs], table_schema("dog_registrations"))
    found = {r.order_id: (str(r.registered_date), r.days_after) for r in licence_orders_frame(orders, dogs).collect()}
    nothing = ("None", None)
    assert found == {
        1: ("2021-05-08", 2), 2: ("2021-05-08", 4), 3: ("2021-05-08", -493), 4: nothing, 5: nothing, 6: nothing, 8: nothing,
        9: ("2021-05-16", 4),
    }
