"""Encode texts as SentencePiece ids, and decode them.

Texts are cut into words where no piece of the vocabulary reaches across, and
each distinct word of the corpus is encoded once. Its lattice is relational:
all substrings up to the longest piece are joined with the piece table, and the
edges found are grouped by word and folded with higher-order functions:

* for a unigram vocabulary by the best path (Viterbi) over piece scores;
* for a pair-merge vocabulary, whose scores are merge ranks, by merging the
  neighbours with the best score until none is left. The best path over ranks
  isn't the encoding that such a vocabulary defines.

Characters without a piece become byte pieces. As in the vocabulary's own
library, a text starts with one more space and ``▁`` is a space.

Null and empty texts have no ids, and decode to the empty text. Repeated rows
are encoded one by one. Empty tables give empty results.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.tables import read_text_table, stored
from acctscope.llm.word_blocks import block_words, pack_places, unpack, unpack_places, word_blocks

SPACE_MARK = "▁"
NO_ID = -(1 << 63)
SAME = np.arange(256, dtype=np.uint8)
WIDE = 1 << 32  # more than the characters of any word
NO_MERGE = -1e300
BITS = 62  # characters of a word whose cuts fit into a long
DECODED_IDS = 1 << 18  # ids decoded at a time
WORDS_PER_TASK = 80_000  # words of blocks; a word of many blocks is encoded once
COMMON_BLOCKS, COMMON_WORDS = 8, 40_000  # words encoded ahead: so many of so many blocks at most
BLOCK_BYTES = 8 << 20  # text encoded at a time


class Vocabulary:
    """Pieces with scores; spaces stand as themselves. ``by_merges``: scores are merge ranks."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: dict[int, int], by_merges: bool):
        self.rows = [
            (piece.replace(SPACE_MARK, " "), i, float(score))
            for i, (piece, score) in enumerate(zip(pieces, scores)) if piece and i not in byte_ids.values()
        ]
        self.by_merges = by_merges
        self.byte_ids = [byte_ids[b] for b in range(256)]
        self.longest = max(len(piece) for piece, _, _ in self.rows)
        self.bytes: list[bytes] = [b""] * len(pieces)
        self.joined = np.zeros((256, 256), bool)
        for piece, i, _ in self.rows:
            self.bytes[i] = piece.encode()
            for a, b in zip(self.bytes[i], self.bytes[i][1:]):
                self.joined[a, b] = True
        for value, i in byte_ids.items():
            self.bytes[i] = bytes([value])

    @classmethod
    def load(cls, model_file: str, by_merges: bool) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = ["" if model.is_control(i) or model.is_unknown(i) else model.id_to_piece(i) for i in ids]
        byte_ids = {int(pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}
        return cls(pieces, [model.get_score(i) for i in ids], byte_ids, by_merges)

    def word_spans(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words: the stretches between neighbours that no piece joins."""
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80) if len(data) else False
        cut[offsets] = True
        starts = np.flatnonzero(cut[:-1])
        return starts, np.append(starts[1:], len(data))[:len(starts)]


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is then found once and not wherever it stands in a lambda."""
    return F.transform(F.array(value), use)[0]


def bits_from(place: Column) -> Column:
    """All bits of a long but the lowest ``place``."""
    return F.call_function("shiftleft", F.lit(-1).cast("long"), place)


def merged_in_order(edges: Column, length: Column) -> Column:
    """Cuts of a word after all merges, made in one pass over ``edges``, which stand best first.

    The cuts are the bits of a long; longer words give null. An edge is merged if
    one cut is left inside it. If an end of it is gone, it can never be merged. If
    both ends are left with more cuts inside, its turn might come later, which one
    pass doesn't see: the result is then null, too.
    """

    def step(cuts: Column, edge: Column) -> Column:
        return (
            F.when(cuts.bitwiseAND(edge["ends"]) != edge["ends"], cuts)
            .when(F.bit_count(cuts.bitwiseAND(edge["inner"])) < 2, cuts.bitwiseAND(F.bitwise_not(edge["inner"])))
        )

    all_cuts = F.bitwise_not(bits_from(length + 1))
    return F.when(length < BITS, with_value(F.aggregate(edges, all_cuts, step), lambda cuts: F.when(
        cuts.isNotNull(),
        F.filter(F.sequence(F.lit(0), length), lambda at: F.call_function("getbit", cuts, at) == 1),
    )))


def merged(edges: Column, length: Column) -> Column:
    """Cuts of a word after all merges; ``edges`` maps start * WIDE + end to the piece.

    The state holds the cuts, with one more before and after the word, and for
    each three neighbouring cuts the score of dropping the middle one. A merge
    changes two scores only.
    """

    def score(start: Column, end: Column) -> Column:
        return F.coalesce(F.try_element_at(edges, start * WIDE + end)["score"], F.lit(NO_MERGE))

    def merge(state: Column, at: Column) -> Column:
        cuts, scores = state["cuts"], state["scores"]
        rest = F.size(cuts)
        return F.struct(
            F.concat(F.slice(cuts, 1, at), F.slice(cuts, at + 2, rest)).alias("cuts"),
            F.concat(
                F.slice(scores, 1, at - 2),
                F.array(score(cuts[at - 2], cuts[at + 1]), score(cuts[at - 1], cuts[at + 2])),
                F.slice(scores, at + 2, rest),
            ).alias("scores"),
        )

    def step(state: Column, _: Column) -> Column:
        return with_value(F.array_max(state["scores"]), lambda best: F.when(best == NO_MERGE, state).otherwise(
            with_value(F.array_position(state["scores"], best).cast("int"), lambda at: merge(state, at))
        ))

    start = F.struct(
        F.sequence(F.lit(-1), length + 1).alias("cuts"),
        F.transform(F.sequence(F.lit(-1), length - 1), lambda i: score(i, i + 2)).alias("scores"),
    )
    inner = lambda state: F.slice(state["cuts"], 2, F.size(state["cuts"]) - 2)
    return F.aggregate(F.sequence(F.lit(1), length), start, step, inner)


def best_path(edges: Column, length: Column, longest: int) -> Column:
    """Cuts of the path with the greatest sum of scores; a character without piece costs 100."""

    def step(state: Column, end: Column) -> Column:
        ways = F.transform(F.sequence(F.greatest(end - longest, F.lit(0)), end - 1), lambda start: F.struct(
            (state[start]["score"] + F.coalesce(
                F.try_element_at(edges, start * WIDE + end)["score"], F.when(start == end - 1, -100.0)
            )).alias("score"),
            F.concat(state[start]["cuts"], F.array(end)).alias("cuts"),
        ))
        return F.concat(state, F.array(F.array_max(F.filter(ways, lambda w: w["score"].isNotNull()))))

    origin = F.array(F.struct(F.lit(0.0).alias("score"), F.array(F.lit(0)).alias("cuts")))
    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), origin, step), -1)["cuts"]


def encode_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``words`` plus the ids of each ``word``; no word stands in two rows."""
    spark = words.sparkSession
    others = [c for c in words.columns if c != "word"]
    # The empty piece keeps words in the join that have no other piece; its row carries the other columns.
    rows = [("", -1, 0.0), *vocabulary.rows]
    pieces = F.broadcast(spark.createDataFrame(rows, "piece string, id int, score double"))  # one vocabulary
    length = F.char_length("word")
    end = F.least(F.col("start") + vocabulary.longest, length)
    span = lambda start, end: start.cast("long") * WIDE + end
    bit = lambda place: F.call_function("shiftleft", F.lit(1).cast("long"), place)
    edges = (
        words.select("*", F.explode(F.sequence(F.lit(-1), length - 1)).alias("start"))
        .select("*", F.explode(F.when(F.col("start") < 0, F.array(F.lit(-1))).otherwise(
            F.sequence(F.col("start") + 1, end)
        )).alias("end"))
        .select(
            "word", "start", "end", *(F.when(F.col("start") < 0, F.col(c)).alias(c) for c in others),
            F.when(F.col("start") < 0, "").otherwise(
                F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))
            ).alias("piece"),
        )
        .join(pieces, "piece")
        .groupBy("word")
        .agg(
            F.sort_array(F.collect_list(F.struct(
                (-F.col("score")).alias("cost"), span(F.col("start"), F.col("end")).alias("span"),
                bit(F.col("start")).bitwiseOR(bit(F.col("end"))).alias("ends"),
                bits_from(F.col("start") + 1).bitwiseAND(F.bitwise_not(bits_from(F.col("end")))).alias("inner"), "id",
            ))).alias("edges"),
            *(F.first(c, ignorenulls=True).alias(c) for c in others),
        )
    )
    by_span = F.map_from_entries(F.transform("edges", lambda e: F.struct(
        e["span"], F.struct(e["id"].alias("id"), (-e["cost"]).alias("score"))
    )))
    if vocabulary.by_merges:
        cuts = F.coalesce(merged_in_order(F.col("edges"), length), with_value(by_span, lambda e: merged(e, length)))
    else:
        cuts = with_value(by_span, lambda e: best_path(e, length, vocabulary.longest))
    byte_ids = F.array(*(F.lit(i) for i in vocabulary.byte_ids))

    def piece_ids(start: Column, end: Column) -> Column:
        known = F.get(F.col("edges")["id"], F.array_position(F.col("edges")["span"], span(start, end)).cast("int") - 1)
        code = F.hex(F.encode(F.substring("word", start + 1, end - start), "UTF-8"))
        values = F.transform(
            F.sequence(F.lit(0), (F.length(code) / 2).cast("int") - 1),
            lambda i: byte_ids[F.conv(F.substring(code, (2 * i + 1).cast("int"), F.lit(2)), 16, 10).cast("int")],
        )
        return with_value(known, lambda one: F.when(one.isNotNull(), F.array(one)).otherwise(values))

    ids = with_value(cuts, lambda cut: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(cut) - 1), lambda i: piece_ids(cut[i - 1], cut[i])
    )))
    return edges.select("word", *others, ids.alias("ids"))


def ids_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, number, codes) from (at, ids): the ids of ``number`` words of a block, packed.

    ``codes`` holds the words' places, the number of ids of each, and all ids.
    """
    for batch in batches:
        at = batch["at"].flatten()
        word = np.repeat(np.arange(len(batch)), np.asarray(batch["at"].value_lengths()))
        blocks, places = np.asarray(at.field("block")), np.asarray(at.field("place"))
        order = np.argsort(blocks, kind="stable")
        blocks, places, found = blocks[order], places[order], batch["ids"].take(pa.array(word[order]))
        sizes, ids = np.asarray(found.value_lengths()), np.asarray(found.flatten())
        upto = np.concatenate([[0], np.cumsum(sizes)])
        starts = np.flatnonzero(np.diff(blocks, prepend=-1))  # block numbers are not negative
        ends = np.append(starts[1:], len(blocks))
        codes = [pack_places(np.concatenate([places[a:b], sizes[a:b], ids[upto[a]:upto[b]]])) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(blocks[starts], pa.int64()), "number": pa.array(ends - starts, pa.int32()),
            "codes": pa.array(codes, pa.binary()),
        })


def block_codes(words: pa.Array, common: pa.Table, answers: pa.Table) -> pa.Array:
    """The ids of each of a block's ``words``, from those of common words and the ``answers`` for all others."""
    which = pc.index_in(words, value_set=common["word"])
    numbers = answers["number"].to_pylist()
    parts = [np.split(unpack_places(c.as_py()), [n, 2 * n]) for n, c in zip(numbers, answers["codes"])]
    places, sizes, ids = (np.concatenate([np.zeros(0, np.uint32), *part]) for part in (zip(*parts) if parts else [()] * 3))
    upto = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    found = pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids.astype(np.int32)))
    known = common["ids"].combine_chunks().cast(found.type).take(which.drop_null())
    places = np.concatenate([np.flatnonzero(np.asarray(which.is_valid())), places])
    return pa.concat_arrays([known, found]).take(pa.array(np.argsort(places)))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, decode: bool = False) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text).

    ``decode`` adds the text decoded from the ids, in the same Python step, so
    that a task needs one Python process and not two.

    Disk is what large corpora run out of first. So each word of a block is
    shuffled once to its lattice, with the places where it is needed, its ids
    go back packed, and the blocks themselves stay where they are stored. A
    bounded number of words that are frequent in some blocks is encoded before,
    and every task gets their ids, as nearly every block would ask for them.
    """
    text = F.when(F.col("text") != "", F.concat(F.lit(" "), F.translate("text", SPACE_MARK, " ")))
    rows = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("row"), text.alias("text"), F.lit(True).alias("counted")
    )
    blocks = word_blocks(rows, vocabulary.word_spans, SAME, "piece-blocks", BLOCK_BYTES, ranked=True)
    # A word's lattice takes some kilobytes, so tasks are cut by the number of words and not by their bytes.
    tasks = (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // WORDS_PER_TASK + 1
    frequent = blocks.limit(COMMON_BLOCKS).select(F.explode(F.slice("words", 1, COMMON_WORDS)).alias("word"))
    common = encode_words(frequent.repartition(COMMON_BLOCKS, "word").distinct(), vocabulary).toArrow()
    others = block_words(blocks).join(
        F.broadcast(docs.sparkSession.createDataFrame(common.select(["word"]))), "word", "left_anti"
    )
    words = (
        others.select("word", "block", "place").repartition(tasks, "word")
        .groupBy("word").agg(F.collect_list(F.struct("block", "place")).alias("at"))
    )
    answers = encode_words(words, vocabulary).select("at", "ids").mapInArrow(ids_by_block, "block long, number int, codes binary")
    pieces = pa.array(vocabulary.bytes, pa.binary())

    def joined(block: pa.Table, answers: pa.Table) -> Iterator[pa.RecordBatch]:
        doc_ids = unpack(block["rows"][0].as_py(), np.int64)
        sizes = unpack(block["sizes"][0].as_py(), np.uint32).astype(np.int64)
        places = unpack_places(block["places"][0].as_py())
        codes = block_codes(block["words"][0].values, common, answers)
        ends = np.cumsum(sizes)
        for some in np.array_split(np.arange(len(sizes)), len(places) // 100_000 + 1):
            if len(some):
                a, b = ends[some[0]] - sizes[some[0]], ends[some[-1]]
                found = codes.take(pa.array(places[a:b]))
                upto = np.concatenate([[0], np.cumsum(np.asarray(found.value_lengths()))])
                bounds = np.concatenate([[0], np.cumsum(sizes[some])])
                ids = pa.ListArray.from_arrays(pa.array(upto[bounds], pa.int32()), found.flatten())
                yield pa.RecordBatch.from_pydict({"row": doc_ids[some], "ids": ids})

    def encoded(block: pa.Table, answers: pa.Table) -> pa.Table:
        batches = joined(block, answers)
        return pa.Table.from_batches(with_texts(batches, pieces) if decode else batches)

    found = blocks.drop("counts").groupBy("block").cogroup(answers.groupBy("block"))
    rows = found.applyInArrow(encoded, "row long, ids array<int>" + ", text string" * decode)
    return rows.select(F.when(F.col("row") != NO_ID, F.col("row")).alias("doc_id"), *rows.columns[1:])


def with_texts(batches: Iterator[pa.RecordBatch], pieces: pa.Array) -> Iterator[pa.RecordBatch]:
    """``batches`` plus the text that their ``ids`` stand for."""
    for whole in batches:
        step = max(1, len(whole) * DECODED_IDS // max(1, len(whole["ids"].flatten())))
        for at in range(0, len(whole), step):
            batch = whole.slice(at, step)
            ids = batch["ids"]
            parts = pieces.take(ids.flatten())
            upto = np.concatenate([[0], np.cumsum(np.asarray(pc.binary_length(parts)))])
            bounds = upto[np.concatenate([[0], np.cumsum(np.asarray(ids.value_lengths()))])]
            data = memoryview(parts.buffers()[2] or b"")  # all parts end to end
            texts = [str(data[a:b], "utf-8", "replace").removeprefix(" ") for a, b in zip(bounds, bounds[1:])]
            yield batch.append_column("text", pa.array(texts, pa.string()))


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` plus the text that its ``ids`` stand for."""
    pieces = pa.array(vocabulary.bytes, pa.binary())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(lambda batches: with_texts(batches, pieces), f"{schema}, text string")


def document_pieces(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Ids of every document, and the text decoded from them."""
    return piece_codes(read_text_table(spark, root, "documents"), model_file)


def piece_codes(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids, text) for every row of ``docs``; ``text`` is decoded from the ids."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = Vocabulary.load(model_file, by_merges=True)
    encoded = encode_documents(docs, vocabulary, decode=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")
