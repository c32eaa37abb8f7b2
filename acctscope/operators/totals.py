"""Totals rows and small report helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_total_row(
    df: DataFrame,
    label_col: str,
    sum_cols: list[str],
    label: str = "Total",
) -> DataFrame:
    """Append a row that sums ``sum_cols``, with ``label`` in ``label_col``.

    ``label_col`` becomes text so it can hold the label; other columns of the
    total row are NULL. Meant for aggregated report tables, whose size is
    bounded by the number of groups, not by the input.
    """
    body = df.withColumn(label_col, F.col(label_col).cast("string"))
    total = df.agg(*[F.sum(c).alias(c) for c in sum_cols]).withColumn(label_col, F.lit(label))
    return body.unionByName(total, allowMissingColumns=True).select(*body.columns)


def small_report(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a report table of a few rows in one task, without a range shuffle."""
    return df.coalesce(1).sortWithinPartitions(*order)
