"""Account clusters equal a plain union-find over the same links."""

from __future__ import annotations

from acctscope.operators.components import connected_components
from acctscope.plans import accounts


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        if k is not None:
            by_key.setdefault(k, []).append(n)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_chain_and_isolated_nodes(spark):
    # A chain a-b-c-d through three keys, a pair, a node without key.
    edges = [("d", "k3"), ("c", "k3"), ("c", "k2"), ("b", "k2"), ("b", "k1"), ("a", "k1"),
             ("x", "k9"), ("y", "k9"), ("z", None)]
    nodes = spark.createDataFrame([(n,) for n in "abcdxyz"], "node string")
    e = spark.createDataFrame(edges, "node string, key string")
    got = {r.node: (r.component, r.size) for r in connected_components(nodes, e).collect()}
    assert got == _union_find(list("abcdxyz"), edges)


def test_email_components_match_union_find(spark, data_dir):
    root = f"{data_dir}/odd"
    got = {r.user_id: (r.component, r.size) for r in accounts.account_email_components(spark, root).collect()}
    rows = (
        spark.read.parquet(f"{root}/account_export.parquet").select("user_id", "email")
        .unionByName(spark.read.parquet(f"{root}/account_snapshots.parquet").select("user_id", "email"))
        .collect()
    )

    def norm(e):
        if e is None:
            return None
        n = e.strip().lower()
        return n or None

    nodes = sorted({r.user_id for r in rows})
    assert got == _union_find(nodes, [(r.user_id, norm(r.email)) for r in rows])


def test_long_chain_is_one_cluster(spark):
    # Accounts 0..500, each sharing one address with the next.
    pairs = [(f"{n + step:04d}", n) for n in range(500) for step in (0, 1)]
    edges = spark.createDataFrame(pairs, "node string, key int")
    found = connected_components(edges.select("node"), edges)
    assert [tuple(r) for r in found.select("component", "size").distinct().collect()] == [("0000", 501)]


def test_a_frequent_key_is_split(spark):
    """A third of all nodes share one key; without broadcasts, the joins deal its rows to several tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    usual = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        nodes = spark.range(60_000).selectExpr("id AS node")
        edges = nodes.repartition(16).selectExpr("node", "if(node % 3 = 0, 0, node) AS key")
        found = connected_components(nodes, edges)
        assert found.where("component = 0").count() == 20_000 and found.count() == 60_000
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in usual.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
