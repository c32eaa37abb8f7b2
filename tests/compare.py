"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from acctscope.sources.tables import TABLES


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET threads TO 1")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.date().isoformat() if v.time() == dt.time() else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of_spark(df: DataFrame, columns: list[str]) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duckdb(con: duckdb.DuckDBPyConnection, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(spark_rows: Counter, duck_rows: Counter, label: str) -> None:
    if spark_rows == duck_rows:
        return
    only_spark = list((spark_rows - duck_rows).elements())[:5]
    only_duck = list((duck_rows - spark_rows).elements())[:5]
    raise AssertionError(
        f"{label}: {sum(spark_rows.values())} spark rows vs {sum(duck_rows.values())} reference rows\n"
        f"only in spark: {only_spark}\nonly in reference: {only_duck}"
    )
