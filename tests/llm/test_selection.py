"""Quality verdicts, benchmark leaks, page texts and shards on small invented rows."""

from __future__ import annotations

import random
import time
from itertools import combinations

from acctscope.llm.benchmark_leaks import find_leaks
from acctscope.llm.main_text import cut_edges, evidence, least_cut, main_text, with_main_text
from acctscope.llm.page_blocks import page_blocks
from acctscope.llm.quality_outliers import judge_documents
from acctscope.llm.tables import row_key
from acctscope.llm.text_shards import shard_by_bytes
from tests.llm.texts import documents, invented_texts


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(120))
    rows = [(i, text()) for i in range(200)]
    rows += [(1000 + i, text().replace(" ", " ### ")) for i in range(5)] + [(2000, None), (2001, ""), (2002, "short")]
    found = {r.doc_id: r for r in judge_documents(documents(spark, rows)).collect()}
    assert all(found[i].kept for i in range(200))
    assert not any(found[1000 + i].kept for i in range(5))
    assert all(found[i].base_failed and not found[i].kept for i in (2000, 2001, 2002))
    assert judge_documents(documents(spark, [])).count() == 0


def test_exact_and_edited_items_are_found(spark):
    rng = random.Random(4)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]
    item, other = words(40), words(40)
    edited = [w if i % 6 else "changed" for i, w in enumerate(item)]
    rows = [(i, " ".join(words(100))) for i in range(20)]
    rows += [(50, " ".join(words(30) + item + words(30))), (51, " ".join(words(9) + edited)), (52, None), (53, "")]
    tests = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, "of"), (4, None)], "item_id long, text string")
    docs = documents(spark, rows)
    leaks = find_leaks(docs, tests).join(docs.select("doc_id", row_key().alias("row_key")), "row_key").collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(50, 1), (51, 1)}
    exact = next(r for r in leaks if r.doc_id == 50)
    assert (exact.share, exact.first_word, exact.last_word) == (1.0, 30, 69)
    assert find_leaks(documents(spark, []), tests).count() == 0


def test_edited_item_is_found_in_any_number_of_documents(spark):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]
    item = words(40)
    edited = [w if i % 5 else "changed" for i, w in enumerate(item)]
    rows = [(i, " ".join(words(20) + edited + words(20))) for i in range(50)] + [(90, " ".join(words(80)))]
    docs = documents(spark, rows)
    leaks = find_leaks(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    found = leaks.join(docs.select("doc_id", row_key().alias("row_key")), "row_key").collect()
    assert {r.doc_id for r in found} == set(range(50))
    assert all(0.5 <= r.share < 1 for r in found)


PAGE = (
    "<html><body><header>Site</header><nav><a href=x>Home</a></nav><div class=ad>Buy now, this is a long advert</div>"
    "<article><h1>Title &amp; more</h1><p>A first   paragraph<br>of <b>text</b><p>Short.</p><script>x='</p>'</script>"
    "<div class=comments><p>A long comment by a reader</p></div></article><footer>&copy; 2020"
)


def test_short_items_are_found_word_for_word_only(spark):
    rows = [(1, "He asked: who wrote the red book? Nobody knew."), (2, "who wrote the green book"), (3, "the red book who wrote")]
    items = spark.createDataFrame([(1, "Who wrote the red book?"), (2, "red book")], "item_id long, text string")
    docs = documents(spark, rows)
    found = find_leaks(docs, items).join(docs.select("doc_id", row_key().alias("row_key")), "row_key").collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found] == [(1, 1, 2, 6)]


def test_many_end_tags_without_start_tags_are_fast():
    page = "<div>" * 2000 + "<p>The text stays.</p>" + "</section></b>" * 50_000
    began = time.perf_counter()
    assert [b.text for b in page_blocks(page)] == ["The text stays."]
    assert time.perf_counter() - began < 5  # a search for each tag would take minutes


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: (r.text, r.n_chars) for r in with_main_text(pages).collect()}
    expected = "Title & more\n\nA first paragraph of text\n\nShort."
    assert found == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}


def test_names_of_wrappers_do_not_drop_the_article():
    story = ["The river rose by two metres in one night, and the old bridge did not hold. " * 3 + str(i) for i in range(4)]
    inner = "".join(f"<p>{p}</p>" for p in story)
    aside = "<div class=comments><p>A comment of a reader, which is no part of the article above</p></div>"
    for page in (
        f"<div class='content has-sidebar'>{inner}{aside}</div>",
        f"<div class='main no-comments'>{inner}</div>{aside}",
        f"<form id=form1><div>{inner}</div>{aside}</form>",
        f"<div class='sidebar-right'><article>{inner}</article>{aside}</div>",
        f"<div class='content share'>{inner}</div>{aside}",
    ):
        assert main_text(f"<html><body>{page}</body></html>") == "\n\n".join(story), page
    long = "A paragraph without links that is far too long for a notice. " * 20
    assert main_text(f"<p>{'Another text. ' * 90}</p><div class=notice><p>{long}</p></div>").endswith(long.strip())


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(5)
    for _ in range(200):
        size = rng.randint(1, 7)
        costs = [rng.uniform(-2, 2) for _ in range(size)]
        edges = {e: rng.uniform(0, 1.5) for e in combinations(range(size), 2) if rng.random() < 0.5}
        price = lambda kept: sum(c if not k else 0 for c, k in zip(costs, kept) if c > 0) + sum(
            -c for c, k in zip(costs, kept) if c < 0 and k) + sum(w for (a, b), w in edges.items() if kept[a] != kept[b])
        best = min(price([bool(n >> i & 1) for i in range(size)]) for n in range(1 << size))
        assert abs(price(least_cut(costs, edges)) - best) < 1e-6
    blocks = page_blocks(PAGE)
    assert len(least_cut([evidence(b) for b in blocks], cut_edges(blocks))) == len(blocks) and main_text("<p") == ""


def test_shards_keep_equal_texts_and_are_minimal(spark):
    rows = invented_texts()
    found = shard_by_bytes(documents(spark), 4).collect()
    assert len(found) == len(rows)
    slots: dict[int, list] = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    first = lambda t: min((i for i in groups[t] if i is not None), default=-1)
    sizes = [len(groups[t]) * (len(t.encode()) + 1) for t in sorted(groups, key=first)]

    def fits(limit: int) -> bool:
        shards, room = 1, limit
        for s in sizes:
            shards, room = (shards, room - s) if s <= room else (shards + 1, limit - s)
        return shards <= 4 and max(sizes) <= limit

    largest = max(sum(r.size for r in found if r.shard == shard) for shard in slots)
    assert fits(largest) and not fits(largest - 1)
    assert shard_by_bytes(documents(spark, [])).count() == 0
