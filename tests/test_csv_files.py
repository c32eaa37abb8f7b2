"""Delivered CSV files: values are kept as they are and columns are found by name."""

from __future__ import annotations

from acctscope.plans.delivery import delivered_files_frame, load_delivery
from acctscope.plans.quality import EMAIL_COLUMNS
from acctscope.sources import ROW_ORDER, read_delivered, read_extract
from acctscope.sources.tables import TABLES


def test_values_survive(spark, tmp_path):
    # Made up for this test: signs that CSV uses itself, and both kinds of empty value.
    (tmp_path / "a.csv").write_bytes(
        b'name,note\n"a ""quoted"", one","two\nlines"\n, end space \n"",""""""\n"\r\nx",\\\n'
    )
    rows = read_extract(spark, str(tmp_path / "a.csv"), ["name", "note"]).orderBy(ROW_ORDER)
    assert [tuple(r)[:2] for r in rows.collect()] == [
        ('a "quoted", one', "two\nlines"), (None, " end space "), ("", '""'), ("\r\nx", "\\"),
    ]


def test_columns_are_matched_by_name(spark, tmp_path):
    files = {
        "m-1.csv": "id,email,count\n1,a@x,5\n2,b@x,\n",
        "m-2.csv": "email,id\r\nc@x,3\r\n",
        "m-3.csv": '﻿new,email,other,count,id,last\nn,"d@x",o,7,4,"l,l"\nn,e@x\n"",,"",8,6,z\n',
        "m-4.csv": "id,email,count\n",
        "m-5.csv/part-0.csv": "id,email\n7,g@x\n",
        "m-5.csv/part-1.csv": "id,email\n8,h@x\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    rows = read_extract(spark, f"{tmp_path}/*.csv", ["id", "email", "count"], "source_file", "monthly/")
    assert [tuple(r) for r in rows.orderBy(ROW_ORDER).drop(ROW_ORDER).collect()] == [
        ("1", "a@x", "5", "monthly/m-1.csv"), ("2", "b@x", None, "monthly/m-1.csv"), ("3", "c@x", None, "monthly/m-2.csv"),
        ("4", "d@x", "7", "monthly/m-3.csv"), (None, "e@x", None, "monthly/m-3.csv"), ("6", None, "8", "monthly/m-3.csv"),
        ("7", "g@x", None, "monthly/m-5.csv"), ("8", "h@x", None, "monthly/m-5.csv"),
    ]
    headers = read_delivered(spark, f"{tmp_path}/*.csv", ["id", "email", "count"]).where(f"{ROW_ORDER}.row = 0")
    found = {(r["_file"], r["_missing_columns"]) for r in headers.collect()}
    assert found == {("m-1.csv", ""), ("m-2.csv", "count"), ("m-3.csv", ""), ("m-4.csv", ""), ("m-5.csv", "count")}


def test_list_of_delivered_files(spark, tmp_path):
    folders = {"account_snapshots": ("exports/all-users-past", "source"), "venue_hire": ("venue-hire", "source_file"),
               "form_orders": ("form-orders", "source_file")}
    for name in EMAIL_COLUMNS:
        folder, source = folders.get(name, (".", None))
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        header = ",".join(c for c in TABLES[name] if c != source)
        (tmp_path / folder / f"{name}.csv").write_text(header + "\n")
    (tmp_path / "venue-hire/bookings-2020-01.csv").write_text("profile_email,booking_id\na@x,1\na@x,2\nNA,3\n,4\n\"\",5\n")
    loaded = load_delivery(spark, str(tmp_path), str(tmp_path / "out"))
    found = {r.file: tuple(r) for r in delivered_files_frame(loaded).collect()}
    assert len(found) == len(EMAIL_COLUMNS) + 1
    assert found["venue-hire/bookings-2020-01.csv"] == (
        "venue_hire", "venue-hire/bookings-2020-01.csv", 5, 1, "venue_name,event_date,booking_status,attendee_count"
    )
    assert found["rates_extract.csv"] == ("rates_extract", "rates_extract.csv", 0, 0, "")
