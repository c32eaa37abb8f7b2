"""Groups of documents whose word shingles are nearly the same.

Two documents are linked when their shingle sets share at least
``PERCENT`` % of their union, and linked documents form groups.

Documents with equal sets are one node from the start, so thousands of copies
cost no pairs. Nodes that agree in all rows of any of 30 bands of their
minimum hashes fall into one bucket. Pairs of a bucket go through a sequence of
tests: signatures are compared batch by batch, and a pair is dropped as soon as
the chance that it is similar enough, given the matches so far, is below
``MISS`` (uniform prior). Survivors are confirmed on their full sets.

Not all pairs of a bucket are needed to find its groups. First each node is
tried with the most similar center of its buckets. Then only pairs that are still in
different groups are tried, all of them and on full sets, so no link between
groups is lost.
A pair of just 80 % similarity shares no bucket with a chance below 0.00001.

Null and empty texts have no shingles and are linked with nothing. Null ids
count as larger than all others. Repeated rows and ids belong to one group when
their texts do. Empty tables give empty results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.shingle_sets import HASHES, add_sets, add_signatures
from acctscope.llm.tables import read_text_table, row_key, stored
from acctscope.operators.components import link_components

PERCENT = 80
MISS = 1e-9
BLOCK_BYTES = 8 << 20  # of shingle sets that are compared at once
BATCH = 15  # hashes compared between two looks at the posterior


def least_matches(number: int, similarity: float, miss: float) -> int:
    """Fewest matches among ``number`` hashes at which a pair may still be similar enough.

    With a uniform prior, the posterior chance of reaching ``similarity`` after
    m matches is that of at most m successes in ``number`` + 1 draws.
    """
    chance = 0.0
    for m in range(number + 1):
        chance += math.comb(number + 1, m) * similarity**m * (1 - similarity) ** (number + 1 - m)
        if chance >= miss:
            return m
    return number


LOOKS = [(n, least_matches(n, PERCENT / 100, MISS)) for n in range(BATCH, HASHES + 1, BATCH)]


def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures pass every look."""
    for batch in batches:
        a, b = (
            np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, HASHES)
            for c in ("signature_a", "signature_b")
        )
        alive, matches = np.arange(len(batch)), np.zeros(len(batch), int)
        for upto, least in LOOKS:
            part = slice(upto - BATCH, upto)
            matches = matches + (a[alive, part] == b[alive, part]).sum(1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive)).append_column("matches", pa.array(matches))


def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full sets are similar enough."""
    for batch in batches:
        keep = np.zeros(len(batch), bool)
        for row, (a, b) in enumerate(zip(batch["shingles_a"], batch["shingles_b"])):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            if len(a) > len(b):
                a, b = b, a
            at = np.searchsorted(b, a)
            common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
            keep[row] = 100 * common >= PERCENT * (len(a) + len(b) - common)
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def on_both(pairs: DataFrame, values: DataFrame, *columns: str) -> DataFrame:
    """``pairs`` with ``columns`` of both nodes, named ``_a`` and ``_b``."""
    for side in "ab":
        named = values.select(F.col("node").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns))
        pairs = pairs.join(named, side)
    return pairs


def near_duplicate_groups(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, component_id, leads) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id of the row's group; ``leads`` marks one
    row of each group, with that id.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(
        docs.select("doc_id", row_key().alias("row_key"), "text").mapInArrow(
            add_signatures(width),
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key binary, "
            "node long, n_shingles long, bands array<long>, signature binary",
        ),
        "signatures",
    )
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(
        F.min_by(F.struct("row_key", "n_shingles", "bands", "signature"), "row_key").alias("first")
    ).select("node", "first.*")
    places = stored(nodes.select("node", F.explode("bands").alias("bucket")), "bands")
    # Aggregates are stored before they are joined, so that the join can split a frequent bucket.
    shared = stored(places.groupBy("bucket").agg(F.count(F.lit(1)).alias("number")).where("number > 1"), "shared-buckets")
    places = stored(places.join(shared, "bucket"), "buckets")
    near = places.select("node").distinct()
    signed = nodes.select("node", "n_shingles", "signature", "row_key").join(near, "node", "left_semi")
    signed = stored(signed, "candidates")
    sets = stored(
        docs.select(row_key().alias("row_key"), "text")
        .join(signed.select("row_key", "node"), "row_key")
        .select("node", "text")
        .mapInArrow(add_sets(width), "node long, shingles binary"),
        "shingles",
    )

    sized = 100 * F.least("n_shingles_a", "n_shingles_b") >= PERCENT * F.greatest("n_shingles_a", "n_shingles_b")
    closest = (
        on_both(pairs_with_centers(places), signed, "n_shingles", "signature").where(sized)
        .select("a", "b", "signature_a", "signature_b").mapInArrow(promising, "a long, b long, matches long")
        .groupBy("b").agg(F.max_by("a", F.struct("matches", "a")).alias("a"))
    )
    first = stored(on_both(closest, sets, "shingles").mapInArrow(confirmed, "a long, b long"), "links")
    groups = link_components(first).rows
    rest = stored(links_between_groups(places, groups, sets), "links")
    groups = link_components(first.unionByName(rest)).rows

    placed = rows.select("doc_id", "row_key", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    leaders = placed.where("component IS NOT NULL").groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("leader")
    )
    leads = F.col("leader").isNull() | (F.col("leader.row_key") == F.col("row_key"))
    return placed.join(leaders, "component", "left").select(
        "doc_id", "row_key", "n_shingles",
        F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
        leads.alias("leads"),
    )


def pairs_with_centers(places: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node b with the centers of its buckets.

    The center of a bucket is the node that shares most buckets with others: of
    a text and its edited copies, the one that is nearest to most of them.
    """
    central = places.groupBy("node").agg(F.sum("number").alias("company"))
    centers = stored(
        places.join(central, "node").groupBy("bucket").agg(F.max_by("node", F.struct("company", "node")).alias("a")),
        "bucket-centers",
    )
    return places.join(centers, "bucket").where("node <> a").select("a", F.col("node").alias("b")).distinct()


def links_between_groups(places: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between nodes that share a bucket but no group.

    The nodes of a bucket outside its largest group form that group's pool.
    Each pool is held against the group and against itself on full sets, in
    blocks of bounded size; only links come out. A bucket that a single group
    fills adds nothing to a pool.
    """
    placed = places.select("bucket", "node").join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    counts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("number"))
    mixed = stored(counts.groupBy("bucket").agg(
        F.max_by("component", F.struct("number", "component")).alias("main"), F.count(F.lit(1)).alias("groups")
    ).where("groups > 1"), "mixed-buckets")
    pool = stored(
        placed.join(mixed, "bucket").where("component <> main").select("main", "node", "component").distinct(), "pools"
    )
    members = placed.select(F.col("component").alias("main"), "node", "component").distinct().join(
        pool.select("main").distinct(), "main", "left_semi"
    )
    sized = sets.withColumn("size", F.octet_length("shingles"))
    everyone = stored(members.unionByName(pool).join(sized, "node"), "pool-sets")
    blocks = stored(everyone.groupBy("main").agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("blocks")), "pool-blocks")
    packed = everyone.join(blocks, "main").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))

    def pack(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("main", "block").agg(
            F.collect_list(F.struct("node", "component", "shingles")).alias(name)  # about BLOCK_BYTES
        ).select("main", name)

    return pack(packed.where("component <> main"), "pool").join(pack(packed, "all"), "main").select(
        "pool", "all"
    ).mapInArrow(links_of_blocks, "a long, b long")


def links_of_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of the pool, a link to each other group that it has links with."""
    for batch in batches:
        for row in range(len(batch)):
            left, right = batch["pool"][row].values, batch["all"][row].values
            nodes, groups = (right.field(c).to_numpy() for c in ("node", "component"))
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in right.field("shingles")]
            sizes = np.array([len(s) for s in sets])
            shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(shingles)
            shingles, owners = shingles[order], owners[order]
            found = []
            for node, group, own in zip(*(left.field(c) for c in ("node", "component", "shingles"))):
                own = np.frombuffer(own.as_buffer(), np.uint64)
                begin = np.searchsorted(shingles, own)
                number = np.searchsorted(shingles, own, "right") - begin
                before = np.cumsum(number) - number
                hits = owners[np.repeat(begin - before, number) + np.arange(number.sum())]
                common = np.bincount(hits, minlength=len(sets))
                linked = 100 * common >= PERCENT * (len(own) + sizes - common)
                linked = np.flatnonzero(linked & (groups != group.as_py()))
                first = linked[np.unique(groups[linked], return_index=True)[1]]
                found += [(node.as_py(), other) for other in nodes[first].tolist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])


def one_of_each_group(docs: DataFrame, width: int) -> DataFrame:
    """``docs`` with one row of each group; rows without words all stay."""
    groups = near_duplicate_groups(docs, width).where("leads").select(
        F.col("row_key").alias("_row"), (F.col("n_shingles") > 0).alias("_words")
    ).distinct()
    kept = docs.join(groups, row_key() == F.col("_row"))
    one = kept.where("_words").dropDuplicates(["_row"])  # repeated rows share their key
    return one.unionByName(kept.where("NOT _words")).drop("_row", "_words")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, on two-word shingles; one document of each group is kept."""
    groups = near_duplicate_groups(read_text_table(spark, root, "documents"), 2)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )
