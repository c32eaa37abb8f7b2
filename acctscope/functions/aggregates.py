"""Aggregate expressions with the null handling the reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def max_strict(c: Column | str) -> Column:
    """Greatest value, or NULL as soon as any value is NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.count_if(c.isNull()) > 0, F.lit(None)).otherwise(F.max(c))


def count_when(predicate: Column) -> Column:
    """Rows for which ``predicate`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(predicate, F.lit(False)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(n.cast("double"), d.cast("double"))
