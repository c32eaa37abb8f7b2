"""Percent labels whose accuracy is chosen once for a whole column.

A column of shares is labelled with the fewest decimals that still tell its
distinct values apart: with values 47.1 % and 46.9 % the labels keep one
decimal, with 47 % and 6 % none. The accuracy is a property of the column (or
of each group of rows), so it is computed over a window of the report rows.
Report tables hold a handful of rows per group, which keeps that window small.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Gaps below this size are treated as ties: accuracy falls back to 1 %.
SMALLEST_GAP = 1.5e-8


def label_accuracy(values: Column) -> Column:
    """Accuracy (1, 0.1, 0.01, ...) for an array of percent values (already x100)."""
    vals = F.array_sort(F.array_distinct(F.filter(values, lambda x: x.isNotNull())))
    n = F.size(vals)
    gaps = F.zip_with(
        F.slice(vals, 2, F.greatest(n - 1, F.lit(0))),
        F.slice(vals, 1, F.greatest(n - 1, F.lit(0))),
        lambda hi, lo: hi - lo,
    )
    gap = F.array_min(gaps)
    step = F.pow(F.lit(10.0), F.floor(F.log10(gap)) - 1)
    tens = F.forall(vals, lambda v: F.pmod(F.bround(v / step, 0), F.lit(10.0)) == 0)
    step = F.when(tens, step * 10).otherwise(step)
    return (
        F.when(n < 2, F.lit(1.0))
        .when(gap < SMALLEST_GAP, F.lit(1.0))
        .otherwise(F.least(step, F.lit(1.0)))
    )


def format_percent(value: Column, accuracy: Column) -> Column:
    """value (x100) rounded half-to-even to a multiple of accuracy, e.g. '46.9%'."""
    digits = F.greatest(F.round(-F.log10(accuracy)), F.lit(0.0)).cast("int")
    rounded = F.bround(value / accuracy, 0) * accuracy
    fmt = F.concat(F.lit("%."), digits.cast("string"), F.lit("f%%"))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.printf(fmt, rounded))


def percent_label(share: Column | str, over: WindowSpec) -> Column:
    """Label for ``share`` (a ratio, 0.47 = 47 %) with one accuracy per window."""
    share = F.col(share) if isinstance(share, str) else share
    value = share * 100.0
    accuracy = label_accuracy(F.collect_list(value).over(over))
    return format_percent(value, accuracy)


def label_value(label: Column | str) -> Column:
    """The number written in a percent label, '46.9%' -> 46.9."""
    label = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(label, "%$", "").try_cast("double")
