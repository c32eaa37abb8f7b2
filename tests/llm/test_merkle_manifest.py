"""The manifest's hashes, proofs and verdicts against trees built in plain Python."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

from acctscope.llm import merkle_manifest
from acctscope.llm.merkle_manifest import check_received
from tests.llm.texts import documents

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row: dict) -> str:
    return digest(*("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in FIELDS))


def tree(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top hash, and for each leaf the (earlier, later) siblings of every level."""
    paths, below = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        parents, covered = [], []
        for start in range(0, len(hashes), 8):
            run = hashes[start:start + 8]
            for i in range(len(run)):
                for member in below[start + i]:
                    paths[member].append(("".join(run[:i]), "".join(run[i + 1:])))
            parents.append(digest(*run))
            covered.append([member for part in below[start:start + 8] for member in part])
        hashes, below = parents, covered
    return hashes[0], paths


def expected(rows: list[dict]) -> Counter:
    trees = {}
    for lang in sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode())):
        own = [r for r in rows if r["lang"] == lang]
        own.sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r)))
        trees[lang] = own, *tree([leaf(r) for r in own])
    root, upper = tree([subroot for _, subroot, _ in trees.values()])
    found = Counter()
    for (own, subroot, paths), above in zip(trees.values(), upper):
        for row, path in zip(own, paths):
            folded = leaf(row | {"text": row["received"]})
            for earlier, later in path + above:
                folded = digest(earlier, folded, later)
            proof = digest(*(side for pair in path + above for side in pair))
            found[row["doc_id"], leaf(row), subroot, root, proof, folded, folded == root] += 1
    return found


def check(docs) -> None:
    received = F.when(F.length("text") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    rows = [r.asDict() for r in docs.withColumn("received", received).collect()]
    assert Counter(tuple(r) for r in check_received(docs, text=received).collect()) == expected(rows)


def test_proofs_equal_plain_trees(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEAVES_PER_COPY", 16)  # so that upper nodes have copies
    docs = documents(spark)
    odd = F.when(F.col("doc_id") == 3, "a lone language").when(F.col("doc_id").between(4, 12), "").otherwise(F.col("lang"))
    check(docs.withColumn("lang", odd).withColumn("n_chars", F.when(F.col("doc_id") != 9, F.col("n_chars"))))


def test_many_languages_and_few_documents(spark):
    docs = documents(spark)
    check(docs.withColumn("lang", F.col("doc_id").cast("string")))
    check(docs.where("doc_id = 11"))
    check(docs.where("doc_id in (11, 12, 14)"))


def test_empty_table_and_unchanged_copies(spark):
    assert check_received(documents(spark, [])).collect() == []
    assert all(r.verified for r in check_received(documents(spark)).collect())
