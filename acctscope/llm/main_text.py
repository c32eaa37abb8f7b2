"""Main text of web pages, by a minimum cut between article and surroundings.

A page is a graph of its text blocks. What speaks for or against a block being
part of the article (the elements around it, their names, its length and its
links) becomes the capacity from the source or to the sink. Neighbours in page
order and neighbours inside one element are tied by edges that cost something
to cut. The minimum cut is the labelling with the least total cost, so a short
paragraph between long ones stays, and a long advert between links goes.

Null and empty pages, and pages without an article, give an empty text.
Unclosed elements, comments and scripts end with the page. Repeated rows are
handled one by one; empty tables give empty results.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from acctscope.llm.page_blocks import Block, page_blocks
from acctscope.llm.tables import read_text_table

NEXT_TO = 0.5  # cost of parting neighbours in page order
LONG_PARAGRAPH = 1000  # characters that outweigh any name of the elements around them
SAME_ELEMENT = 0.5  # more, if the same element holds both


def evidence(block: Block) -> float:
    """Cost of leaving the block out (positive) or of keeping it (negative)."""
    length = min(2.0, len(block.text) / 80)
    if block.around:  # says less of a long paragraph without links
        named = -8 * max(0.0, 1 - len(block.text) * (1 - block.linked) / LONG_PARAGRAPH)
    else:
        named = 3 * block.article
    return 2 * length - 0.5 + named - 4 * block.linked


def cut_edges(blocks: list[Block]) -> dict[tuple[int, int], float]:
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEXT_TO
        if (j := last.get(block.container)) is not None:
            edges[j, i] = edges.get((j, i), 0) + SAME_ELEMENT
        last[block.container] = i
    return edges


def least_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node whose own cost outweighs all its edges has the same label in every
    minimum cut. Such nodes are settled first, and their edges become costs of
    their neighbours. Maximum flow decides the rest.
    """
    costs, near = list(costs), [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = weight
    label: list[bool | None] = [None] * len(costs)
    queue = deque(range(len(costs)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(costs[i]) > sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                costs[j] += weight if label[i] else -weight
                del near[j][i]
                queue.append(j)
            near[i] = {}
    if None in label:
        kept = source_side(costs, near, [i for i, x in enumerate(label) if x is None])
        label = [i in kept if x is None else x for i, x in enumerate(label)]
    return label


def source_side(costs: list[float], near: list[dict[int, float]], nodes: list[int]) -> set[int]:
    """Nodes that the source still reaches after maximum flow along shortest paths."""
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in nodes} | {source: {}, sink: {}}
    for i in nodes:
        a, b = (source, i) if costs[i] > 0 else (i, sink)
        room[a][b], room[b][a] = abs(costs[i]), 0.0
    while True:
        before = {source: source}
        queue = deque([source])
        while queue and sink not in before:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in before:
                    before[b] = a
                    queue.append(b)
        if sink not in before:
            return set(before) - {source}
        path, b = [], sink
        while b != source:
            path.append((before[b], b))
            b = before[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    blocks = page_blocks(page or "")
    kept = least_cut([evidence(b) for b in blocks], cut_edges(blocks))
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the columns text and n_chars (code points) instead of html."""

    def step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page) for page in batch.pop("html")]
            yield batch.assign(text=texts, n_chars=[len(t) for t in texts])

    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name not in ("html", "text", "n_chars")]
    columns = [f.name for f in pages.schema if f.name not in ("text", "n_chars")]
    return pages.select(*columns).mapInPandas(step, ", ".join([*rest, "text string", "n_chars long"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return with_main_text(read_text_table(spark, root, "pages").select("page_id", "url", "html"))
