"""Token files, pieces and language-model scores against libraries and plain sums."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from acctscope.llm.byte_pieces import PartEncoder
from acctscope.llm.lm_score import one_in_seven, score_documents
from acctscope.llm.piece_codes import Vocabulary, decode_documents, encode_documents, encode_words
from acctscope.llm.tables import read_text_table
from acctscope.llm.token_files import read_token_files, write_token_files
from acctscope.sources.scratch import new_folder
from tests.llm.texts import documents, invented_texts


def model(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_give_back_all_ids(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(model("byte_bpe_50k.json"))
    path = new_folder(spark, "token-test")
    write_token_files(documents(spark), path, model("byte_bpe_50k.json"))
    found = read_token_files(spark, path).orderBy("start").collect()
    expected = Counter((i, (*tokenizer.encode(t or "", add_special_tokens=False).ids, 0)) for i, t in invented_texts())
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == expected
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)
    assert [tuple(r.ids) for r in read_token_files(spark, path, 902).collect()] == [(*tokenizer.encode("one").ids, 0)]


def test_added_tokens_in_texts_are_encoded_as_by_the_library():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(model("byte_bpe_50k.json"))
    # Invented texts with an end mark in them.
    texts = ["before it", "one <|endoftext|> two, three", "", "<|endoftext|>", "a<|endoftext|><|endoftext|>b c", "<|endof", "text|> d"]
    (ids, sizes), = PartEncoder(model("byte_bpe_50k.json")).encode(pa.array(texts))
    found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert 50256 in found[1]


def test_pieces_equal_the_vocabulary_library(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    vocabulary = Vocabulary.load(model("piece_bpe_32k.model"), by_merges=True)
    found = decode_documents(encode_documents(documents(spark), vocabulary), vocabulary).collect()
    expected = Counter((i, tuple(library.encode(t or "")), (t or "").replace("▁", " ")) for i, t in invented_texts())
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in found) == expected
    in_one_step = encode_documents(documents(spark), vocabulary, decode=True).collect()
    assert Counter((r.doc_id, tuple(r.ids), r.text) for r in in_one_step) == expected


def test_pieces_of_a_very_long_word(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    vocabulary = Vocabulary.load(model("piece_bpe_32k.model"), by_merges=True)
    word = "".join(random.Random(3).choices("abcdefghij", k=5000))  # longer than any real word
    found = encode_documents(documents(spark, [(1, word)]), vocabulary).collect()
    assert [r.ids for r in found] == [library.encode(word)]


def test_stored_texts_are_not_shuffled_to_their_ids(spark):
    vocabulary = Vocabulary.load(model("piece_bpe_32k.model"), by_merges=True)
    plan = encode_documents(documents(spark), vocabulary)._jdf.queryExecution().executedPlan().toString()
    # Only the words' ids move to the blocks of texts.
    assert plan.count("Exchange hashpartitioning(block#") == 1


def test_merge_whose_turn_comes_late(spark):
    # An invented vocabulary whose best piece needs a worse one first.
    pieces = ["a", "b", "c", "abc", "ab", *(f"<0x{b:02X}>" for b in range(256))]
    scores = [-9.0, -9.0, -9.0, -1.0, -2.0, *([0.0] * 256)]
    vocabulary = Vocabulary(pieces, scores, {b: 5 + b for b in range(256)}, by_merges=True)
    words = spark.createDataFrame([("abc", 1), ("cab", 2), ("abz", 3), ("abc" * 30, 4)], "word string, number int")
    found = {r.number: r.ids for r in encode_words(words, vocabulary).collect()}
    assert found == {1: [3], 2: [2, 4], 3: [4, 5 + ord("z")], 4: [3] * 30}


def test_best_path_of_a_unigram_vocabulary(spark):
    # An invented vocabulary in which the longest piece isn't on the best path.
    pieces = ["a", "b", "ab", "abc", "c", "bc", *(f"<0x{b:02X}>" for b in range(256))]
    scores = [-2.0, -3.0, -2.5, -9.0, -3.0, -3.5, *([-20.0] * 256)]
    vocabulary = Vocabulary(pieces, scores, {b: 6 + b for b in range(256)}, by_merges=False)
    words = spark.createDataFrame([("abc",), ("ab",), ("bcz",)], "word string")
    found = {r.word: r.ids for r in encode_words(words, vocabulary).collect()}
    assert found == {"abc": [0, 5], "ab": [2], "bcz": [5, 6 + ord("z")]} or found["abc"] == [2, 4]


def test_baseline_scores(spark):
    rows = invented_texts()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    words = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None]
    counts = Counter(w for i, t in rows if not held(i) for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    found = score_documents(documents(spark), one_in_seven(), model("piece_bpe_32k.model")).collect()
    expected = Counter(
        (i, held(i), len(words(t)), sum(w in counts for w in words(t)), total,
         round(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words(t)), 4))
        for i, t in rows
    )
    assert Counter((*r[:5], round(r.base_score, 4)) for r in found) == expected
    assert all(r.score < 0 for r in found)


def test_held_out_texts_are_likelier_than_reversed_ones(spark, data_dir):
    docs = read_text_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "text")
    turned = docs.where(one_in_seven()).select((F.col("doc_id") + 1_000_000).alias("doc_id"), F.reverse("text").alias("text"))
    held_out = one_in_seven() | (F.col("doc_id") >= 1_000_000)
    scores = score_documents(docs.unionByName(turned), held_out, model("piece_bpe_32k.model")).where("held_out")
    is_turned = (F.col("doc_id") >= 1_000_000).alias("turned")
    sums = {r.turned: r.score for r in scores.groupBy(is_turned).agg(F.sum("score").alias("score")).collect()}
    assert sums[False] > sums[True]


def test_empty_tables(spark):
    empty = documents(spark, [])
    vocabulary = Vocabulary.load(model("piece_bpe_32k.model"), by_merges=True)
    assert encode_documents(empty, vocabulary).count() == 0
    assert score_documents(empty, F.lit(False), model("piece_bpe_32k.model")).count() == 0
    path = new_folder(spark, "token-test")
    write_token_files(empty, path, model("byte_bpe_50k.json"))
    assert read_token_files(spark, path).count() == 0
