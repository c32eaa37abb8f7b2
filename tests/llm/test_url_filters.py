"""Verdicts on page URLs against rules and lists applied one by one."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from acctscope.llm import url_filters
from acctscope.llm.url_filters import SITE_RULES, canonical_url, judge_urls

URLS = [
    "http://a.example.org/x", "https://www.a.example.org/x/", "http://A.Example.org:80/x?utm_source=f#top",
    "http://a.example.org/x?b=2&a=1&ref=q", "https://a.example.org/x?a=1&b=2", "http://a.example.org/other",
    "http://example.com/en/1", "http://www.example.com/en/1", "http://m.www.example.com/en/", "http://notexample.com/en/1",
    "http://shop.net/es/1", "http://shop.net/fr/?x", "http://shop.net/de/1", "http://com", "http://com/", "http://x.com?a/b",
    "HTTP://SHOP.NET/es/", "no scheme/at all", "", None, "http://", "http:///path", "a://b://c.com/d", "http://a.example.org/x",
    "http://é.net/fr/ü", "http://x.net/es/a\nb",
]
LISTED = ["https://a.example.org/x/#part", "http://a.example.org/x?b=2&a=1", "http://shop.net/es/1", None, "junk", "http://a.example.org/x"]


def plain_rule(host: str, path: str):
    fits = [r for r in SITE_RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return max(fits, key=lambda r: len(r.name), default=None)


@pytest.mark.parametrize("most_blocks", [1, 1 << 20])
def test_verdicts_equal_plain_python(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(url_filters, "MOST_BLOCKS", most_blocks)
    many = LISTED + [f"http://listed.example.org/{i}" for i in range(500)]  # one block then lets nearly all pass
    pages = spark.createDataFrame(list(enumerate(URLS)) + [(0, URLS[0])], "page_id long, url string")
    listed = spark.createDataFrame([(u,) for u in many], "url string")
    expected = Counter()
    for number, url in [*enumerate(URLS), (0, URLS[0])]:
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        rule = plain_rule(host, path)
        on_list = number in (0, 1, 2, 3, 4, 23)
        verdict = rule.verdict if rule else "block" if on_list else "allow"
        expected[number, host, path, rule and rule.name, verdict] += 1
    assert Counter(tuple(r) for r in judge_urls(pages, listed).collect()) == expected


def test_empty_pages_and_empty_list(spark):
    pages = spark.createDataFrame([(1, URLS[0], "x")], "page_id long, url string, host string")
    none = spark.createDataFrame([], "url string")
    assert [r.verdict for r in judge_urls(pages, none).collect()] == ["allow"]
    assert judge_urls(pages.limit(0), pages).collect() == []


def test_canonical_form(spark):
    rows = spark.createDataFrame([(u,) for u in URLS[:5]], "url string").select(canonical_url("url")).collect()
    assert [r[0] for r in rows] == ["a.example.org/x"] * 3 + ["a.example.org/x?a=1&b=2"] * 2
