"""Text blocks of web pages, with the signs that tell an article from its surroundings."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|svg|math|iframe|object|canvas|textarea|select|button|title"
TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({SILENT})\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^>"'])*+>|[^>]*+>?)
    |<[!?/][^>]*>?""",
    re.S | re.I | re.X,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
    "pre section table ul".split()
)
# Elements and words in class, id and role that name what surrounds an article.
AROUND_TAGS = frozenset("nav footer aside form dialog menu".split())
NEVER_WRAP = AROUND_TAGS - {"form"}  # also if a page has little more text than theirs
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright dialog disqus footer form gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promotion related recommended reply replies respond "
    "search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split()
)
STATES = frozenset("has hide is no show with without".split())  # "has-sidebar" says what stands elsewhere
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article body content entry main post story".split())


class Place(NamedTuple):
    """An element: its tag, a number of its own, its parent's number, and what it is."""

    tag: str
    number: int
    parent: int
    around: bool  # named as surroundings itself
    article: bool  # an article, or inside one
    begins: bool  # an article itself


class Block(NamedTuple):
    text: str
    linked: float  # share of the characters that are link text
    container: int  # number of the element that holds the block's element
    around: bool
    article: bool


def opened(tag: str, attributes: str, outer: Place, number: int) -> Place:
    words = set()
    if "=" in attributes:
        for value in NAMES.findall(attributes):
            for name in value.split():
                parts = [w.lower() for w in NAME_WORD.findall(name)]
                if parts and parts[0] not in STATES:
                    words.update(parts)
    begins = tag in ARTICLE_TAGS or bool(words & ARTICLE_WORDS) and tag != "body"
    article = outer.article or begins
    head = (tag == "header" or "header" in words) and not article
    around = tag in AROUND_TAGS or head or bool(words & AROUND_WORDS) and tag not in ("body", "html")
    return Place(tag, number, outer.number, around, article, begins)


def surroundings(places: list[Place], sizes: list[float]) -> list[bool]:
    """Whether each element is, or stands in, surroundings; ``sizes`` has the unlinked text right in each.

    An element that wraps the page's main article isn't surroundings, whatever
    its name. Nor is one with most of the text, if names leave hardly any text.
    """
    total = list(sizes)
    for place in reversed(places[1:]):
        total[place.parent] += total[place.number]
    marked = [p.around for p in places]

    def inherited() -> list[bool]:
        result = marked[:1]
        for place in places[1:]:
            result.append(marked[place.number] or result[place.parent])
        return result

    if not any(marked):
        return marked
    articles = [p.number for p in places if p.begins and not p.around]
    if articles:
        main = max(articles, key=total.__getitem__)
        within = {main}
        for place in places[main + 1:]:  # the innermost one with most of its text
            if place.parent in within:
                within.add(place.number)
                if place.begins and not place.around and 2 * total[place.number] > total[main]:
                    main, within = place.number, {place.number}
        while main:
            marked[main] = False
            main = places[main].parent
    result = inherited()
    if 10 * sum(s for s, around in zip(sizes, result) if not around) < total[0]:
        marked = [m and (p.tag in NEVER_WRAP or 2 * t <= total[0]) for m, t, p in zip(marked, total, places)]
        result = inherited()
    return result


def page_blocks(page: str) -> list[Block]:
    """Blocks of text in page order; white space in a block is one space."""
    blocks: list[Block] = []
    stack = [Place("", 0, 0, False, False, False)]
    places, holders = stack[:], []
    is_open: Counter[str] = Counter()  # so that end tags without a start tag cost no search
    parts: list[str] = []
    linked = links = number = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            place = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
            blocks.append(Block(
                text, min(1.0, linked / len(text)), stack[max(0, place - 1)].number,
                False, stack[-1].article,
            ))
            holders.append(stack[-1].number)
        parts.clear()
        linked = 0

    def close_from(i: int) -> None:
        is_open.subtract(place.tag for place in stack[i:])
        del stack[i:]

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            linked += bool(links) * (token.start() - at)
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if token[2]:
            for i in range(len(stack) - 1, 0, -1) if is_open[tag] else ():
                if stack[i].tag == tag:
                    close_from(i)
                    break
                if tag in INLINE and stack[i].tag not in INLINE:
                    break
        elif tag not in VOID:
            if tag in ENDS_PARAGRAPH:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == "p":
                        close_from(i)
                    elif stack[i].tag in INLINE:
                        continue
                    break
            number += 1
            stack.append(opened(tag, token[4], stack[-1], number))
            places.append(stack[-1])
            is_open[tag] += 1
        if tag == "a":
            links = not token[2]
    parts.append(page[at:])
    close_block()
    sizes = [0.0] * len(places)
    for block, holder in zip(blocks, holders):
        sizes[holder] += len(block.text) * (1 - block.linked)
    around = surroundings(places, sizes)
    return [b._replace(around=around[holder]) for b, holder in zip(blocks, holders)]
