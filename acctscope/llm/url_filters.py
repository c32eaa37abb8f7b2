"""Allow or block page URLs by site rules and by a list of single URLs.

A rule names a host, a start of the path and a verdict. It holds for the host
and all its subdomains; of several fitting rules the longest wins. URLs that
no rule fits are blocked if the list holds them, and allowed otherwise.

The list may hold any number of URLs. It is first reduced to a Bloom filter
made of 64-bit blocks, where each URL sets a few bits of one block. The filter
has at most ``MOST_BLOCKS`` blocks (8 MB), so it is sent to every task, and
only pages that hit it are compared with the list itself, in a hash join that
removes the false hits. A longer list makes more false hits, never a wrong
verdict.

URLs are compared in a canonical form: without scheme, ``www.``, default port,
fragment, tracking parameters and closing slash, and with a lower-case host.
A URL that is null or has no ``://`` has no host and no path, so no rule fits
it and no list holds it: it is allowed. Repeated pages are judged one by one,
and repeated or null list entries don't matter.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctscope.llm.tables import stored

URLS_PER_BLOCK = 5
MOST_BLOCKS = 1 << 20
BITS_PER_URL = 4


class SiteRule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)


def url_host(url: str) -> Column:
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: str) -> Column:
    """The form in which URLs are compared; null for a URL without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    parameters = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_sort(F.filter(parameters, lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)")))
    return F.when(host != "", F.concat(host, path, F.when(F.size(kept) > 0, "?").otherwise(""), F.array_join(kept, "&")))


def longest_rule(rules: tuple[SiteRule, ...], value: str) -> Column:
    """``value`` (name or verdict) of the longest rule that fits the columns host and path, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        at_host = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        found = F.when(at_host & F.startswith("path", F.lit(rule.path)), getattr(rule, value)).otherwise(found)
    return found


def with_filter_place(urls: DataFrame, blocks: int) -> DataFrame:
    """Add the number of the filter block of each ``canonical`` URL, and the bits that it sets there."""
    bits = " | ".join(f"1L << int(hashed >>> {6 * i} & 63)" for i in range(BITS_PER_URL))
    hashed = urls.withColumn("hashed", F.xxhash64("canonical", F.lit("bits")))
    return hashed.withColumns({
        "block": F.pmod(F.xxhash64("canonical"), F.lit(blocks)), "bits": F.expr(bits)
    }).drop("hashed")


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``listed`` has the column ``url``. ``rule`` is the name of the rule that
    decided, or null.
    """
    blocked = listed.select(canonical_url("url").alias("canonical")).where("canonical IS NOT NULL").distinct()
    blocked = stored(blocked, "listed-urls")
    blocks = min(MOST_BLOCKS, blocked.count() // URLS_PER_BLOCK + 1)
    bloom = with_filter_place(blocked, blocks).groupBy("block").agg(F.bit_or("bits").alias("filled"))

    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), canonical_url("url").alias("canonical"))
    ruled = parts.withColumns({"rule": longest_rule(rules, "name"), "verdict": longest_rule(rules, "verdict")})
    checked = with_filter_place(ruled, blocks).join(F.broadcast(bloom), "block", "left")  # up to MOST_BLOCKS rows
    hit = F.col("verdict").isNull() & (F.col("bits").bitwiseAND(F.col("filled")) == F.col("bits"))
    judged = stored(
        checked.withColumn("hit", F.coalesce(hit, F.lit(False))).drop("block", "bits", "filled"), "filtered-urls"
    )
    found = (
        judged.where("hit")
        .join(blocked.withColumn("found", F.lit(True)).hint("shuffle_hash"), "canonical", "left")
        .withColumn("verdict", F.when(F.col("found"), "block"))
    )
    columns = ["page_id", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")]
    return judged.where("NOT hit").select(columns).unionByName(found.select(columns))
