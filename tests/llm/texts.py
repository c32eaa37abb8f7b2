"""Small invented documents with odd rows: nulls, empty and long texts, copies, ties."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, bucket string, key int"


def invented_texts(number: int = 120) -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(300)]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    shared = sentence(60)
    rows: list[tuple[int | None, str | None]] = []
    for i in range(number):
        text = "\n".join(sentence(rng.randint(8, 20)) for _ in range(rng.randint(4, 9)))
        if i % 9 == 0:
            text = f"{text}\n{shared}"
        rows.append((i, text))
    copy = rows[5][1]
    rows += [(number + i, copy) for i in range(6)]
    rows += [(number + 10 + i, copy.replace(" ", " x ", 1 + i % 2)) for i in range(6)]
    rows += [(900, None), (901, ""), (902, "one"), (903, " \n\t "), (904, "ab " * 4000), (905, "é😀 ,.. ▁ x")]
    return rows + [(5, copy), (5, copy), (None, "no id here"), (None, None), (7, "another text of a known id")]


def documents(spark: SparkSession, rows: list | None = None) -> DataFrame:
    """With two more columns whose names the operators use for themselves."""
    rows = invented_texts() if rows is None else rows
    return spark.createDataFrame(
        [(i, t, "en" if i and i % 3 else None, "web", len(t or ""), "b", 1) for i, t in rows], SCHEMA
    )
