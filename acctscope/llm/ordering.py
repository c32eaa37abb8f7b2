"""Running totals over a whole table in a stated order, without one global task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acctscope.llm.tables import stored


def with_running_totals(df: DataFrame, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """``df`` plus, for each name in ``totals``, the sum over all earlier rows.

    Rows are dealt to partitions by ranges of ``order`` and stored with their
    partition's number. Sums run inside each partition; the sums of whole
    earlier partitions come from a table with one row per partition. Rows that
    tie in ``order`` are taken in any order, so ``order`` should be unique
    except for rows that are equal in all columns.
    """
    parts = stored(
        df.withColumns({f"_{name}": value for name, value in totals.items()})
        .repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id()),
        "ordered",
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy("_part").agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in totals))
    offsets = sums.select(
        "_part",
        *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals),
    )
    return (
        parts.withColumns({name: F.coalesce(F.sum(f"_{name}").over(inside), F.lit(0)) for name in totals})
        .join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in totals})
        .drop("_part", *(f"_{name}" for name in totals), *(f"_before_{name}" for name in totals))
    )
