"""Keep the first row per key in stored order.

Implemented as an aggregate, ``min_by(row, order)`` grouped by the key, rather
than a ``row_number()`` window: the aggregate runs partially on the map side,
so a key held by a third of all rows (a shared desk address) is reduced to one
row per task before the shuffle instead of being sorted in a single task.
NULL is a key value of its own, as in ``GROUP BY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.sources.tables import ROW_ORDER


def keep_first(
    df: DataFrame,
    keys: list[str] | str,
    order: Column | str = ROW_ORDER,
    columns: list[str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` value: the row with the smallest ``order``.

    ``columns`` are the other columns to keep (default: all but the order key).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = F.col(order) if isinstance(order, str) else order
    if columns is None:
        columns = [c for c in df.columns if c not in keys and c != ROW_ORDER]
    if not columns:
        return df.select(*keys).distinct()
    payload = F.struct(*[F.col(c) for c in columns])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(payload, order).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])
    )
