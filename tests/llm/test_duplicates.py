"""Near copies, repeated passages and repeated lines equal brute-force results."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from acctscope.llm import repeated_passages
from acctscope.llm.line_windows import drop_repeated_lines
from acctscope.llm.near_duplicates import near_duplicate_groups, one_of_each_group
from acctscope.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import documents, invented_texts


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    runs = [tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    return frozenset(runs) if words else frozenset()


@pytest.mark.parametrize("width", [2, 5])
def test_groups_equal_all_pairs(spark, width):
    rows = invented_texts()
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    order = lambda i: (i is None, i)
    expected = Counter()
    for (doc_id, _), s, g in zip(rows, sets, group):
        ids = [d for (d, _), other in zip(rows, group) if other == g] if s else [doc_id]
        expected[doc_id, len(s), min(ids, key=order)] += 1
    found = near_duplicate_groups(documents(spark), width).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    if width == 5:
        kept = one_of_each_group(documents(spark), width)
        without_words = sum(not s for s in sets)
        assert kept.count() == len({g for g, s in zip(group, sets) if s}) + without_words


def without_repeated_strings(rows: list) -> Counter:
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    expected = Counter()
    for (doc_id, _), t in zip(rows, texts):
        gone = [False] * len(t)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[doc_id, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()] += 1
    return expected


def test_passages_equal_all_strings(spark):
    found = remove_repeated_passages(documents(spark)).drop("kept").collect()
    assert Counter(map(tuple, found)) == without_repeated_strings(invented_texts())


def test_no_key_of_a_common_passage_is_compared_in_one_task(spark, monkeypatch):
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage, limit, compare = letters(300), 16 << 10, repeated_passages.compare_runs

    def compare_few(runs):
        sizes = Counter()
        for key, part in zip(runs["key"].to_pylist(), runs["bytes"].to_pylist()):
            sizes[key] += len(part)
        assert max(sizes.values()) <= limit
        return compare(runs)

    monkeypatch.setattr(repeated_passages, "compare_runs", compare_few)
    monkeypatch.setattr(repeated_passages, "KEY_BYTES", limit, raising=False)
    rows = [(i, letters(250) + passage + letters(250)) for i in range(300)]
    found = remove_repeated_passages(documents(spark, rows)).drop("kept").collect()
    assert Counter(map(tuple, found)) == without_repeated_strings(rows)


def test_later_line_windows_go(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, ""), (6, "\n\n\n"), (7, "q\nb\nc\nd")]
    found = {r.doc_id: r.text for r in drop_repeated_lines(documents(spark, rows)).collect()}
    assert found == {1: "a\nb\nc\nd", 2: "x\ny", 3: "b\nc", 4: None, 5: "", 6: "\n\n\n", 7: "q"}


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert near_duplicate_groups(empty, 2).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
