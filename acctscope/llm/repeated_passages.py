"""Remove passages that stand elsewhere in the corpus, byte by byte.

Every byte is removed that is covered by a ``LENGTH``-byte string that also
starts at another place, in the same document or in any other. Strings are
judged on the input, so all copies of a passage go.

Sorting all suffixes would take many times the corpus. As with a difference
cover, only sampled places are sorted, chosen so that equal strings always have
a sampled place at the same offset. Here the text itself chooses them: each
string is sampled at its ``KEY``-byte part with the smallest hash, which leaves
about one place in eighty. Neighbouring strings with the same sampled place
form a run, whose bytes get a name (a hash):

* runs with the same name are copies of each other and fully repeated;
* a run whose key stands nowhere else has no repeated string;
* only where different runs share a key, one run of each name is cut out of its
  text, and the strings in it are compared bucket by bucket of keys. A passage
  in many texts gives one key a different run for each text around it; strings
  of keys with more than ``KEY_BYTES`` of runs are counted one by one instead,
  so no key has to fit into one task.

Texts are compared as UTF-8 bytes by 64-bit hashes. Null text counts as empty.
Texts shorter than ``LENGTH`` bytes stay whole. Repeated rows are copies of each
other. Empty tables give empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.llm.tables import read_text_table, row_key, stored
from acctscope.llm.word_hashes import SpanHasher, text_of, text_slices
from acctscope.sources.scratch import ScratchTable

LENGTH = 200
KEY = 40
PLACE_BITS = np.uint64((1 << 26) - 1)
STRING_BYTES = 1 << 17  # of cut-out runs whose strings are listed at once
BUCKET_BYTES = 16 << 20  # of cut-out runs that are compared at once
KEY_BYTES = 4 << 20  # of cut-out runs of one key that go into a bucket

RESULT = "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def sampled_runs(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of strings of each text that share a sampled place."""
    if len(data) < LENGTH:
        data = np.append(data, np.zeros(LENGTH, np.uint8))
    hasher = SpanHasher(data)
    keys = hasher.windows(KEY)
    places = np.arange(len(keys), dtype=np.uint64) & PLACE_BITS
    least = window_minima(keys & ~PLACE_BITS | places, LENGTH - KEY + 1)
    starts = np.arange(len(least))
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(least)]
    starts, least = starts[:len(ends)], least[:len(ends)]
    whole = starts + LENGTH <= ends
    starts, least = starts[whole], least[whole]
    first = np.ones(len(starts), bool)
    first[1:] = (least[1:] != least[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(first)
    number = np.diff(np.append(first, len(starts)))
    begin, least = starts[first], least[first]
    key_at = begin + ((least & PLACE_BITS).astype(np.int64) - begin & int(PLACE_BITS))
    text = text_of(begin, offsets)
    return {
        "text": text, "start": begin - offsets[text], "number": number, "key": keys[key_at].view(np.int64),
        "name": hasher.spans(begin, begin + number + LENGTH - 1).view(np.int64),
    }


def runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch["text"]):
            runs = sampled_runs(data, offsets)
            yield pa.RecordBatch.from_pydict(
                {"row_key": batch["row_key"].take(pa.array(runs.pop("text") + row))} | runs
            )


def cut_out_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, row_key, start, copies, bytes) for the runs that need a closer look."""
    for batch in batches:
        for row in range(len(batch)):
            runs, text = batch["runs"][row].values, batch["text"][row].as_buffer().to_pybytes()
            runs = runs.filter(runs.field("compare"))
            start, number = runs.field("start").to_numpy(), runs.field("number").to_numpy()
            yield pa.RecordBatch.from_pydict({
                "key": runs.field("key"),
                "row_key": pa.array([batch["row_key"][row].as_py()] * len(runs), pa.binary()),
                "start": start, "copies": runs.field("copies"),
                "bytes": pa.array([text[a:a + n + LENGTH - 1] for a, n in zip(start, number)], pa.binary()),
            })


def compare_runs(runs: pa.Table) -> pa.Table:
    """Stretches of equal strings in a bucket: (row_key, start, number)."""
    runs = runs.combine_chunks()
    data, sizes = [], []
    for _, part, offsets in text_slices(runs["bytes"].combine_chunks()):
        hashes = SpanHasher(part).windows(LENGTH)
        inside = np.arange(len(hashes)) + LENGTH <= np.repeat(offsets[1:], np.diff(offsets))[:len(hashes)]
        data.append(hashes[inside])
        sizes.append(np.diff(offsets) - LENGTH + 1)
    data, sizes = np.concatenate(data), np.concatenate(sizes)
    run = np.repeat(np.arange(len(sizes)), sizes)
    copies = runs["copies"].to_numpy()
    order = np.argsort(data)
    ordered = data[order]
    same = ordered[1:] == ordered[:-1]
    repeated = np.zeros(len(data), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated & (copies[run] == 1))  # copied runs are known to be repeated
    if not len(at):
        return pa.table({"row_key": pa.array([], pa.binary()), "start": pa.array([], pa.int64()),
                         "number": pa.array([], pa.int64())})
    first = np.ones(len(at), bool)
    first[1:] = (at[1:] != at[:-1] + 1) | (run[at[1:]] != run[at[:-1]])
    first = np.flatnonzero(first)
    begin = at[first]
    start = runs["start"].to_numpy()[run[begin]] + begin - (np.cumsum(sizes) - sizes)[run[begin]]
    return pa.table({
        "row_key": runs["row_key"].take(pa.array(run[begin])), "start": start,
        "number": np.diff(np.append(first, len(at))),
    })


def strings_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(string, row_key, start, copies) for every string in cut-out runs."""
    for batch in batches:
        for row, data, offsets in text_slices(batch["bytes"], STRING_BYTES):
            number = np.diff(offsets) - LENGTH + 1
            run = np.repeat(np.arange(len(number)), number)
            inside = np.arange(len(run)) - (np.cumsum(number) - number)[run]
            take = pa.array(run + row)
            yield pa.RecordBatch.from_pydict({
                "string": SpanHasher(data).windows(LENGTH)[offsets[run] + inside].view(np.int64),
                "row_key": batch["row_key"].take(take),
                "start": batch["start"].to_numpy()[run + row] + inside,
                "copies": batch["copies"].take(take),
            })


def repeated_strings(cut: DataFrame) -> DataFrame:
    """(row_key, start, number) for stretches of strings in ``cut`` that stand there more than once."""
    bytes_of = F.sum(F.octet_length("bytes"))
    size = cut.agg(bytes_of).first()[0] or 0
    bucket = F.pmod(F.xxhash64("key"), F.lit(size // BUCKET_BYTES + 1)).alias("bucket")
    # At most one row for each KEY_BYTES of runs.
    large = F.broadcast(stored(
        cut.groupBy("key").agg(bytes_of.alias("size")).where(F.col("size") > KEY_BYTES).select("key"), "passage-large-keys"
    ))
    small = cut.join(large, "key", "left_anti").groupBy(bucket).applyInArrow(
        compare_runs, "row_key binary, start long, number long"
    )
    strings = cut.join(large, "key", "left_semi").select("row_key", "start", "copies", "bytes").mapInArrow(
        strings_of_runs, "string long, row_key binary, start long, copies long"
    )
    repeated = stored(
        strings.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("string"),
        "passage-strings",
    )
    # Copied runs are known to be repeated.
    single = strings.where("copies = 1").join(repeated, "string").select("row_key", "start", F.lit(1).cast("long").alias("number"))
    return small.unionByName(single)


def remove_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the bytes that repeated strings cover."""
    for batch in batches:
        rest = [c for c in batch.schema.names if c not in ("text", "repeated")]
        rows = []
        for text, repeated in zip(batch["text"], batch["repeated"]):
            text, found = text.as_buffer().to_pybytes(), repeated.values
            edge = np.zeros(len(text) + 1, int)
            np.add.at(edge, found.field("start").to_numpy(), 1)
            np.add.at(edge, found.field("start").to_numpy() + found.field("number").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edge[:-1]) > 0
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            rows.append((len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        types = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)]
        yield pa.RecordBatch.from_arrays(
            [batch[c] for c in rest] + columns, rest + ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id and ``RESULT`` for every row of ``docs`` (doc_id, text); ``kept`` holds the remaining bytes.

    ``kept`` is null where no run of the text is shared, so nothing changes.
    """
    docs = docs.select("doc_id", row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    runs = ScratchTable(
        docs.select("row_key", "text").mapInArrow(
            runs_of_texts, "row_key binary, start long, number long, key long, name long"
        ),
        "passage-runs",
    )
    # Counts are stored before they are joined: Spark doesn't split a frequent key in the stage that groups by it.
    keys = stored(
        runs.rows.groupBy("key").agg(
            F.count(F.lit(1)).alias("all"), F.min("name").alias("least"), F.max("name").alias("most")
        ).where(F.col("all") > 1).select("key", "all", (F.col("least") != F.col("most")).alias("mixed")),
        "passage-keys",
    )
    shared = stored(runs.rows.join(keys, "key"), "passage-shared")
    runs.delete()
    place = F.xxhash64("row_key", "start")
    names = stored(
        shared.where("mixed").groupBy("key", "name").agg(
            F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")
        ),
        "passage-names",
    )
    marked = (
        shared.join(names, ["key", "name"], "left")
        .withColumn("copies", F.coalesce("copies", "all"))
        .withColumn("compare", F.col("mixed") & (place == F.col("first")))
        .where("copies > 1 OR compare")
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("start", "number", "key", "copies", "compare")).alias("runs"))
    )
    # Texts without such runs are done; the others are kept for the next steps.
    texts = stored(
        docs.join(marked, "row_key", "left").select(
            "doc_id", "row_key", "runs",
            F.when(F.col("runs").isNotNull(), F.col("text").cast("binary")).alias("text"),
            F.when(F.col("runs").isNull(), F.struct(
                F.octet_length("text").cast("long").alias("n_bytes"),
                F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
            )).alias("done"),
        ),
        "passage-texts",
    )
    cut = stored(
        texts.where(F.exists("runs", lambda r: r["compare"])).dropDuplicates(["row_key"])
        .select("row_key", "runs", "text")
        .mapInArrow(cut_out_runs, "key long, row_key binary, start long, copies long, bytes binary"),
        "passage-cuts",
    )
    stretches = repeated_strings(cut).groupBy("row_key").agg(F.collect_list(F.struct("start", "number")).alias("parts"))
    copied = F.transform(
        F.filter("runs", lambda r: r["copies"] > 1), lambda r: F.struct(r["start"].alias("start"), r["number"].alias("number"))
    )
    open_texts = texts.where("runs IS NOT NULL").join(stretches, "row_key", "left").select(
        "doc_id", "text", F.concat(copied, F.coalesce("parts", F.array().cast("array<struct<start:long,number:long>>")))
        .alias("repeated"),
    )
    doc_id = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    whole = texts.where("runs IS NULL").select(
        "doc_id", "done.n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        "done.kept_sha256", F.lit(None).cast("binary").alias("kept"),
    )
    return whole.unionByName(open_texts.mapInArrow(remove_stretches, f"{doc_id}, {RESULT}"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, by size and checksum."""
    return remove_repeated_passages(read_text_table(spark, root, "documents")).drop("kept")
