"""Exact ranks of all rows by parallel sorting with regular samples.

1. Every partition sorts its rows: a run.
2. Rows at regular distances in all runs are the samples; every
   ``SAMPLES_PER_CUT``-th of them, in order, cuts the order into segments.
3. Each row moves to the task of its segment, which sorts what it gets.
4. The sizes of all earlier segments, added to a row's place in its own,
   give its rank.

Segments are nearly equal however the values are spread: rows that tie in the
first column are told apart by the second.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctscope.llm.tables import stored

SAMPLES_PER_CUT = 32
SEGMENT_ROWS = 4_000_000
PLACE_BITS = 33  # monotonically_increasing_id: partition number above, place in the partition below


def sort_key(high: int, low: int | None) -> tuple[int, bool, int]:
    return -high, low is not None, low or 0


def with_exact_ranks(rows: DataFrame, highest: str, then: str) -> DataFrame:
    """``rows`` plus ``rank``: 1, 2, 3 ... by ``highest`` descending, then ``then`` ascending (nulls first).

    Both are columns of whole numbers; ``highest`` is never null. Rows equal in both are ranked in any order.
    """
    spark = rows.sparkSession
    order = [F.desc(highest), F.asc_nulls_first(then)]
    place = F.monotonically_increasing_id()
    runs = stored(rows.sortWithinPartitions(*order).withColumn("_place", place), "runs")

    number = runs.count()
    segments = max(int(spark.conf.get("spark.sql.shuffle.partitions")), number // SEGMENT_ROWS + 1)
    distance = max(1, number // (segments * SAMPLES_PER_CUT))
    position = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    samples = runs.where(position % distance == distance - 1).select(highest, then)
    keys = sorted(sort_key(*row) for row in samples.collect())  # about SAMPLES_PER_CUT for each segment
    each = max(1, -(-len(keys) // segments))
    cuts = keys[each - 1:-1:each]

    def with_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = zip(batch[highest].to_pylist(), batch[then].to_pylist())
            found = [bisect_left(cuts, sort_key(*value)) for value in values]
            yield batch.append_column("_segment", pa.array(found, pa.int32()))

    schema = runs.drop("_place").schema
    dealt = runs.drop("_place").mapInArrow(with_segments, schema.add("_segment", "integer"))
    merged = stored(
        dealt.repartitionById(len(cuts) + 1, "_segment").sortWithinPartitions(*order).withColumn("_place", place),
        "segments",
    ).withColumn("_part", F.shiftright("_place", PLACE_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = merged.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")
    )
    return (
        merged.join(F.broadcast(before), "_part")  # one row per segment
        .withColumn("rank", position + F.col("_before") + 1)
        .drop("_place", "_part", "_segment", "_before")
    )
