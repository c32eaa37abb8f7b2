"""Each stage of the corpus pipeline takes effect and leaves the other documents as they are."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import documents


def test_stages_one_after_another(spark, tmp_path):
    rng = random.Random(8)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]
    lines = lambda n: "\n".join(" ".join(words(12)) for _ in range(n))
    clean = [(i, lines(10)) for i in range(150)]
    item, footer, original = " ".join(words(30)), lines(3), " ".join(words(150))
    rows = clean + [
        (200, None), (201, ""), (202, "too short"),
        (210, f"{lines(10)}\n{footer}"), (211, f"{lines(10)}\n{footer}"),
        (220, original), (221, original.replace(" ", " x ", 1)),
        (230, f"{lines(5)} {item} {lines(5)}"),
    ]
    root = str(tmp_path)
    docs = documents(spark, rows).drop("bucket", "key")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")

    kept, texts = [], dict(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        found = {r.doc_id: r.text for r in docs.collect()}
        kept.append(set(found))
        assert all(found[i] == text for i, text in clean), name
    everything = set(texts)
    assert everything - kept[0] == {200, 201, 202}
    assert kept[1] == kept[0] and found[210] == texts[210] and footer not in found[211]
    assert len(kept[1] - kept[2]) == 1 and kept[1] - kept[2] < {220, 221}
    assert kept[2] - kept[3] == {230}
    encoded = {r.doc_id: r.text for r in corpus_pipeline.run(spark, root).collect()}
    assert encoded == found


def test_empty_documents(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
