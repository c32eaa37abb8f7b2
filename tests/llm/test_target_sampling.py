"""Weights, draws and exact ranks against plain Python."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256
from zlib import crc32

from acctscope.llm import target_sampling
from acctscope.llm.sorted_ranks import with_exact_ranks
from acctscope.llm.target_sampling import feature_buckets, sample_towards
from tests.llm.texts import documents, invented_texts

LOWERED = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWERED))
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(feature.encode()) % 10000 for feature in words + pairs]


def expected(docs: list, target: list) -> Counter:
    corpus = Counter(b for _, text in docs for b in features(text)[1])
    aim = Counter(b for text in target for b in features(text)[1])
    all_s, all_t = sum(corpus.values()) + 10000, sum(aim.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * all_s / ((corpus[b] + 1) * all_t)))
    rows = []
    for doc_id, text in docs:
        number, found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        chance = int(sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((chance + 0.5) / 4294967296)))
        rows.append((number, doc_id, len(found), weight, weight + noise))
    fit = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1] is not None, r[1] or 0, r))
    drawn = len(fit) * 25 // 100
    ranked = Counter((*r[1:], i + 1 if i < drawn else None) for i, r in enumerate(fit))
    return ranked + Counter((*r[1:], None) for r in rows if r[0] < 20)


def test_draws_equal_plain_python(spark, monkeypatch):
    docs = [(i, t) for i, t in invented_texts() if i not in (5, 7)]  # ids with several rows tie
    docs += [(950, "Über ÉCOLE x" * 30), (951, "a-b_c 1٣ " * 15), (952, "A\x00b\x7fc" * 9)]
    target = [docs[3][1], "Some words that no document has", None, ""]
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    assert Counter(tuple(r) for r in sample_towards(documents(spark, docs), aim).collect()) == expected(docs, target)
    monkeypatch.setattr(target_sampling, "WORDS_AT_ONCE", 7)
    for _, text in docs:
        number, found = feature_buckets(text, 10000)
        assert (number, Counter(found.tolist())) == (features(text)[0], Counter(features(text)[1]))


def test_empty_documents_and_repeated_ids(spark):
    aim = spark.createDataFrame([("some words",)], "text string")
    assert sample_towards(documents(spark, []), aim).collect() == []
    rows = sample_towards(documents(spark), aim.limit(0)).collect()
    assert len(rows) == len(invented_texts())
    ranks = [r["rank"] for r in rows if r["rank"]]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_ranks_of_ties_and_skewed_values(spark):
    rng = random.Random(5)
    values = [(rng.choice([7, 7, 7, rng.randint(-5, 5)]), i if i % 50 else None) for i in range(3000)]
    ranked = with_exact_ranks(spark.createDataFrame(values, "score long, id long"), "score", "id").collect()
    order = sorted(values, key=lambda v: (-v[0], v[1] is not None, v[1] or 0))
    assert [(r["score"], r["id"]) for r in sorted(ranked, key=lambda r: r["rank"])] == order
    assert [r["rank"] for r in sorted(ranked, key=lambda r: r["rank"])] == list(range(1, 3001))
