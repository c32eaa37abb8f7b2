"""Even contiguous shards of documents that keep equal texts together.

Equal texts form one group. Groups are put in order of their smallest
document id and cut into contiguous shards so that the largest shard is as
small as possible: the smallest capacity is found by binary search, where a
greedy pass that fills one shard after another tells whether a capacity is
enough.

A greedy pass needs only the group ends next to its cuts. The search therefore
reads a coarse index of the ends first (at most ``INDEX_ROWS`` rows, whatever
the data size) and then finer indexes of the stretches where cuts can still
fall, until every cut is exact. All work on rows is done by DataFrame
operations.

Null text counts as no bytes and groups with the empty text. Documents with a
null id come first. Repeated rows are placed one by one, in the same shard.
An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.ordering import with_running_totals
from acctscope.llm.tables import read_text_table, stored

INDEX_ROWS = 8192


class EndIndex:
    """Sorted group ends, some of them left out.

    ``open[i]`` tells that ends were left out between ``ends[i - 1]`` and
    ``ends[i]``.
    """

    def __init__(self, total: int):
        self.ends, self.open = [0, total], [False, True]

    def cut(self, limit: int, hopeful: bool) -> int:
        """Largest known end up to ``limit``; if hopeful, a left-out end may lie at ``limit``."""
        i = bisect_right(self.ends, limit)
        if hopeful and i < len(self.ends) and self.open[i]:
            return limit
        return self.ends[i - 1]

    def greedy_cuts(self, capacity: int, shards: int, hopeful: bool = False) -> list[int]:
        cuts = [0]
        for _ in range(shards):
            cuts.append(self.cut(cuts[-1] + capacity, hopeful))
        return cuts

    def smallest_capacity(self, shards: int, hopeful: bool) -> int:
        low, high = 0, self.ends[-1]
        while low < high:
            middle = (low + high) // 2
            if self.greedy_cuts(middle, shards, hopeful)[-1] >= self.ends[-1]:
                high = middle
            else:
                low = middle + 1
        return low

    def undecided(self, shards: int) -> list[tuple[int, int]]:
        """Open stretches in which a cut of the best solution may still fall."""
        low = self.greedy_cuts(self.smallest_capacity(shards, True), shards)
        high = self.greedy_cuts(self.smallest_capacity(shards, False), shards, True)
        found = set()
        for a, b in zip(low[1:], high[1:]):
            first, last = bisect_right(self.ends, a), bisect_right(self.ends, b)
            found.update(i for i in range(first, min(last + 1, len(self.ends))) if self.open[i])
        return [(self.ends[i - 1], self.ends[i]) for i in sorted(found)]

    def refine(self, stretches: list[tuple[int, int]], rows: list[tuple[int, int]]) -> None:
        """Replace ``stretches`` by the (end, number of ends) rows read for them."""
        known = dict(zip(self.ends, self.open))
        for _, end in stretches:
            known.pop(end)
        known.update({end: number > 1 for end, number in rows})
        self.ends = sorted(known)
        self.open = [known[end] for end in self.ends]


def minimax_cuts(ends: DataFrame, total: int, shards: int, index_rows: int = INDEX_ROWS) -> list[int]:
    """The ``shards - 1`` inner cuts, as sums of sizes, that minimise the largest shard.

    ``ends`` has one column ``end``: the sum of sizes up to and with each group.
    """
    index = EndIndex(total)
    while stretches := index.undecided(shards):
        width = max(1, sum(b - a for a, b in stretches) // index_rows)
        merged: list[list[int]] = []
        for a, b in stretches:
            if merged and merged[-1][1] == a:
                merged[-1][1] = b
            else:
                merged.append([a, b])
        inside, stretch = F.lit(False), F.lit(0)
        for number, (a, b) in enumerate(merged):
            here = (F.col("end") > a) & (F.col("end") <= b)
            inside, stretch = inside | here, F.when(here, number).otherwise(stretch)
        rows = (
            ends.where(inside)
            .groupBy(stretch.alias("stretch"), F.floor((F.col("end") - 1) / width).alias("bin"))
            .agg(F.max("end").alias("end"), F.count(F.lit(1)).alias("number"))
            .collect()  # about index_rows rows
        )
        index.refine(stretches, [(r["end"], r["number"]) for r in rows])
    return index.greedy_cuts(index.smallest_capacity(shards, False), shards)[1:-1]


def shard_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every row of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("same_text"),
        ),
        "shard-rows",
    )
    # Stored, so that the join can split a text that very many documents have.
    first = stored(rows.groupBy("same_text").agg(F.min("doc_id").alias("first_id")), "shard-texts")
    placed = stored(
        with_running_totals(
            rows.join(first, "same_text"),
            ["first_id", "same_text", "doc_id"],
            {"bytes_before": F.col("size"), "rows_before": F.lit(1)},
        ),
        "shard-order",
    )
    groups = placed.groupBy("same_text").agg((F.min("bytes_before") + F.sum("size")).alias("end"))
    groups = stored(groups.select("end"), "shard-groups")
    total = groups.agg(F.max("end")).first()[0] or 0
    cuts = minimax_cuts(groups, total, shards) if total else []
    shard = sum(((F.col("bytes_before") >= cut).cast("int") for cut in cuts), F.lit(0))
    placed = placed.withColumn("shard", shard)
    starts = placed.groupBy("shard").agg(F.min("rows_before").alias("shard_start"))
    return placed.join(F.broadcast(starts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("rows_before") - F.col("shard_start")).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard, slot, size and checksum of every document, in 16 shards of nearly equal bytes."""
    return shard_by_bytes(read_text_table(spark, root, "documents"))
