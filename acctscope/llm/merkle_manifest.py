"""Manifest that shows for each document whether its received copy is the recorded one.

Every document is hashed to a leaf. The leaves of one language, in id order,
form a tree: each run of ``RUN`` consecutive nodes is hashed to their parent
until one node, the subroot, remains. The subroots, in order of language, form
the top tree, whose last node is the root of the whole dataset.

The levels are stored as rows that name their parent and hold the hashes of
their siblings. A recursive query climbs from the leaves to the root, appends
the siblings it passes (the proof) and folds the hash of the received copy
with them. If it arrives at the recorded root, the copy is unchanged. The
documents of one bottom run climb together, as their way up is the same. A node with
many leaves below it is stored in several copies and each run uses one of
them, so that no join key holds more than ``LEAVES_PER_COPY`` leaves.

Null values are hashed as such and differ from empty ones. Null ids come
first, and rows with equal ids are put in order of their hashes, so repeated rows
are leaves of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.llm.ordering import with_running_totals
from acctscope.llm.tables import stored

RUN = 8
LEAVES_PER_COPY = 8192
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NODE = ("id", "tree", "size", "pos", "hash", "leaves")
LINK = "id string, copy int, earlier string, later string, up string, up_copies int"
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

CLIMB = """
WITH RECURSIVE climb (run, up, up_copies, path, folded) AS (
    SELECT run, up, up_copies, path, folded FROM {runs}
    UNION ALL
    SELECT c.run, n.up, n.up_copies, concat(c.path, unhex(concat(n.earlier, n.later))),
           transform(c.folded, h -> unhex(sha2(concat(n.earlier, lower(hex(h)), n.later), 256)))
    FROM climb c JOIN {links} n ON n.id = c.up AND n.copy = pmod(hash(c.run), c.up_copies)
)
SELECT run, path, folded FROM climb WHERE up = {root}
"""


def leaf_hash(**replaced: Column) -> Column:
    """Hash of a document's ``FIELDS``; ``replaced`` gives other values for some of them."""

    def field(name: str) -> Column:
        value = replaced.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def joined(hashes: Column) -> Column:
    return F.array_join(hashes, "")


def siblings(hashes: str) -> tuple[Column, Column]:
    """Hashes before and after place ``i`` of a run."""
    return (
        joined(F.slice(hashes, F.lit(1), F.col("i"))).alias("earlier"),
        joined(F.slice(hashes, F.col("i") + 2, F.lit(RUN))).alias("later"),
    )


def in_runs(nodes: DataFrame, *more: str) -> DataFrame:
    """One row for each run of consecutive nodes of a tree, with its nodes in order."""
    return nodes.groupBy("tree", "size", F.floor(F.col("pos") / RUN).alias("run_pos")).agg(
        F.array_sort(F.collect_list(F.struct("pos", "hash", "leaves", "id", *more))).alias("nodes"),
        F.sum("leaves").alias("leaves"),
    )


def parents(runs: DataFrame, level: str) -> DataFrame:
    """The node above each run; the only leaf of a tree stands for itself."""
    hashes = F.col("nodes.hash")
    return runs.select(
        F.concat_ws("/", F.lit(level), F.col("run_pos").cast("string"), "tree").alias("id"), "tree",
        F.ceil(F.col("size") / RUN).alias("size"), F.col("run_pos").alias("pos"),
        F.when(F.col("size") == 1, hashes[0]).otherwise(F.sha2(joined(hashes), 256)).alias("hash"), "leaves", "nodes",
    )


def copies(leaves: str) -> Column:
    return F.ceil(F.col(leaves) / LEAVES_PER_COPY).cast("int")


def levels_above(nodes: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Build and store the levels above ``nodes``: the last node of each tree, and each node's link to its parent."""
    tops, links, level = [nodes.where("size = 1").select(*NODE)], [nodes.sparkSession.createDataFrame([], LINK)], 0
    while not nodes.where("size > 1").isEmpty():
        level += 1
        above = stored(parents(in_runs(nodes.where("size > 1")), f"{label}{level}"), f"manifest-{label}{level}")
        below = above.select(F.posexplode("nodes").alias("i", "node"), "nodes", F.col("id").alias("up"), "leaves")
        links.append(below.select(
            "node.id",
            F.explode(F.sequence(F.lit(0), copies("node.leaves") - 1)).alias("copy"),
            *siblings("nodes.hash"), "up", copies("leaves").alias("up_copies"),
        ))
        nodes = above.select(*NODE)
        tops.append(nodes.where("size = 1"))
    return reduce(DataFrame.unionByName, tops), stored(reduce(DataFrame.unionByName, links), f"manifest-{label}-links")


def climb(runs: DataFrame, links: DataFrame, root: str) -> DataFrame:
    """(run, path, folded) for every run of leaves: the siblings passed on its way to ``root``, and what it folds to.

    All hashes are bytes here, half as long as their text.
    """
    spark = runs.sparkSession
    only = F.col("hash") == F.col("nodes.hash")[0]  # the only leaf of its tree is not hashed again
    fold = lambda node, i: F.when(only, node["received"]).otherwise(F.sha2(F.concat(
        joined(F.slice("nodes.hash", F.lit(1), i)), node["received"], joined(F.slice("nodes.hash", i + 2, F.lit(RUN)))
    ), 256))
    start = runs.select(
        F.col("id").alias("run"), F.col("id").alias("up"), F.lit(1).alias("up_copies"),
        F.lit(b"").alias("path"), F.transform("nodes", lambda node, i: F.unhex(fold(node, i))).alias("folded"),
    )
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return stored(spark.sql(CLIMB, runs=start, links=links, root=root), "manifest-climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)


def check_received(docs: DataFrame, **received: Column) -> DataFrame:
    """Check the received copy of every document against the manifest of ``docs``.

    ``received`` gives the received values of fields that may have changed.
    Returns doc_id, leaf, subroot, root, proof_sha256 (hash of all siblings
    from leaf to root), folded_root and verified.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col("lang")), F.lit(""))  # null comes first
    leaves = docs.select("doc_id", tree.alias("tree"), leaf_hash().alias("hash"), leaf_hash(**received).alias("received"))
    placed = stored(with_running_totals(leaves, ["tree", "doc_id", "hash"], {"pos": F.lit(1)}), "manifest-leaves")
    trees = stored(placed.groupBy("tree").agg(F.min("pos").alias("start"), F.count("*").alias("size")), "manifest-trees")
    leaf_nodes = placed.join(trees, "tree").withColumns(
        {"pos": F.col("pos") - F.col("start"), "leaves": F.lit(1), "id": F.lit("")}
    )
    runs = stored(parents(in_runs(leaf_nodes, "doc_id", "received"), "run"), "manifest-runs")

    subroots, links = levels_above(runs.select(*NODE), "level")
    subroots = stored(subroots, "manifest-subroots")
    in_top_tree = with_running_totals(subroots.drop("pos"), ["tree"], {"pos": F.lit(1)}).withColumns(
        {"tree": F.lit(""), "size": F.lit(subroots.count()).cast("long")}
    )
    top, top_links = levels_above(stored(in_top_tree.select(*NODE), "manifest-top"), "top")
    root = top.first() or {"id": "", "hash": ""}

    climbed = climb(runs, links.unionByName(top_links), root["id"])
    return (
        runs.join(climbed, runs["id"] == climbed["run"])
        .join(subroots.select("tree", F.col("hash").alias("subroot")), "tree")
        .select(F.posexplode("nodes").alias("i", "node"), "nodes", "subroot", "path", "folded")
        .select("*", *siblings("nodes.hash"))
        .select(
            "node.doc_id", F.col("node.hash").alias("leaf"), "subroot", F.lit(root["hash"]).alias("root"),
            F.sha2(F.concat("earlier", "later", F.lower(F.hex("path"))), 256).alias("proof_sha256"),
            F.lower(F.hex(F.col("folded")[F.col("i")])).alias("folded_root"),
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
