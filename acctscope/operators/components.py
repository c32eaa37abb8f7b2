"""Connected components of large graphs.

Links are rewritten round by round into stars around the smallest node of each
component: every node first passes its smallest neighbour to its larger
neighbours, then to its smaller ones. The number of rounds grows with the
logarithm of the longest chain. Both steps are ``min`` aggregates and joins
with one row per node. The aggregates are stored before they are joined: a
node with links to a third of all nodes then costs one partial row per task, and
the join can split its rows. Each round is written to the shared folder, so a
lost executor only repeats the current round, and deleted when the next one is
written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctscope.sources.scratch import ScratchTable, stored


def link_components(links: DataFrame) -> ScratchTable:
    """Stored (node, component) for every node of ``links`` but the smallest of each component.

    ``links`` has the columns ``a`` and ``b``. ``component`` is the smallest
    node that can be reached.
    """
    state = ScratchTable(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = None
    while (now := _fingerprint(state.rows)) != seen:
        seen = now
        smallest = ScratchTable(_smallest_neighbours(state.rows), "smallest")
        raised = ScratchTable(_to_larger(state.rows, smallest.rows), "links")
        lowest = ScratchTable(raised.rows.groupBy("high").agg(F.min("low").alias("smallest")), "smallest")
        following = ScratchTable(_to_smaller(raised.rows, lowest.rows), "links")
        for table in (state, smallest, raised, lowest):
            table.delete()
        state = following
    state.rows = state.rows.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return state


def _fingerprint(links: DataFrame) -> tuple:
    """Changes whenever the set of links does."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _smallest_neighbours(links: DataFrame) -> DataFrame:
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    return both.groupBy("node").agg(F.min("other").alias("smallest"))


def _to_larger(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour or itself."""
    return (
        links.join(smallest, links["low"] == smallest["node"])
        .select("high", F.least("low", "smallest").alias("low"))
        .distinct()
    )


def _to_smaller(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    others = links.join(smallest, "high").where("low <> smallest").select(
        F.col("low").alias("high"), F.col("smallest").alias("low")
    )
    return smallest.withColumnRenamed("smallest", "low").unionByName(others).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): component = smallest node id of its connected set.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``key``: nodes
    that share a key are linked (rows with a NULL key link nothing).
    """
    edges = edges.where(F.col("key").isNotNull()).select("node", "key")
    first = stored(edges.groupBy("key").agg(F.min("node").alias("a")), "first-nodes")
    found = link_components(edges.join(first, "key").select("a", F.col("node").alias("b"))).rows
    labels = stored(nodes.distinct().join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    ), "labels")
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "sizes")
    return labels.join(sizes, "component").select("node", "component", "size")
