"""Token ids of documents in compressed files that give single documents fast.

A token file set is a Parquet dataset. Each row is a block of documents in
ascending id order: the compressed ids of every document end to end, and an
index with the documents' ids, token counts and frame ends. Each document is a
zstandard frame of its own, made with one shared dictionary that is trained on
serialized id arrays of a bounded sample (about
``SAMPLE_DOCS`` texts, of which at most ``SAMPLE_CHARS`` characters each). Short documents so compress as well as
long ones, and one document is read by taking the block whose id range holds
it (Parquet statistics leave out the others) and unpacking one frame. Every
block names the hash of its dictionary, which is stored beside the blocks.

A document is its token ids and one end id. Null text counts as empty. Rows
with a null id come first; rows with equal ids stay next to each other. Empty
tables give file sets without blocks.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acctscope.llm.byte_pieces import PartEncoder
from acctscope.llm.tables import read_text_table, stored
from acctscope.sources.scratch import new_folder

END_ID = 0
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 2 << 20

BLOCKS = (
    "part int, block int, first_id long, last_id long, doc_ids array<long>, n_tokens array<long>, "
    "frame_ends array<long>, frames binary, dictionary string"
)
_encoders: dict[str, PartEncoder] = {}


def encoder(tokenizer_file: str) -> PartEncoder:
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = PartEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def train_dictionary(docs: DataFrame, tokenizer_file: str) -> bytes:
    """A zstandard dictionary for id arrays; empty if there are too few texts to train one."""
    one_in = max(1, docs.count() // SAMPLE_DOCS)
    sample = (
        docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(one_in)) == 0)
        .select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).where("text <> ''")
        .limit(2 * SAMPLE_DOCS).toPandas()  # bounded by both limits
    )
    arrays = []
    for ids, sizes in encoder(tokenizer_file).encode(pa.array(sample["text"], pa.string())):
        arrays += [a.tobytes() for a in np.split(ids, np.cumsum(sizes)[:-1])]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write the ids of all rows of ``docs`` (doc_id, text) as a file set at ``path``."""
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_file)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "hash string, bytes binary").write.parquet(f"{path}/dictionary")

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            row = 0
            for ids, sizes in encoder(tokenizer_file).encode(batch["text"]):
                frames = [
                    packer.compress(np.append(a, END_ID).astype("<u4").tobytes())
                    for a in np.split(ids, np.cumsum(sizes)[:-1])
                ]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(row, len(sizes)),
                    "n_tokens": sizes + 1,
                    "frame": pa.array(frames, pa.binary()),
                })
                row += len(sizes)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "n_tokens", "frame"))):
                held.append(row)
                size += len(row[2])
                if size >= BLOCK_BYTES:
                    yield block_row(part, block, held)
                    block, held, size = block + 1, [], 0
        if held:
            yield block_row(part, block, held)

    def block_row(part: int, block: int, held: list) -> pa.RecordBatch:
        ids, counts, frames = zip(*held)
        known = [i for i in ids if i is not None] or [None]
        row = {
            "part": part, "block": block, "first_id": known[0], "last_id": known[-1], "doc_ids": ids,
            "n_tokens": counts, "frame_ends": np.cumsum([len(f) for f in frames]).tolist(),
            "frames": b"".join(frames), "dictionary": name,
        }
        return pa.RecordBatch.from_pylist([row], pa.schema([
            ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()),
            ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int64())),
            ("frame_ends", pa.list_(pa.int64())), ("frames", pa.binary()), ("dictionary", pa.string()),
        ]))

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    frames = stored(rows.mapInArrow(compressed, "doc_id long, n_tokens long, frame binary"), "token-frames")
    ordered = frames.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame")
    ordered.mapInArrow(packed, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None, checksums: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of all documents, or of one; start counts the ids before it.

    With ``checksums``, ``ids`` is replaced by ``ids_crc32``: the checksum of the
    ids as little-endian 32-bit integers, taken where they are unpacked.
    """
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    dictionary = spark.read.parquet(f"{path}/dictionary").first()["bytes"]
    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = blocks.select("part", "block", total.alias("total"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("total").alias("total")).select(  # one row per written partition
        "part", F.coalesce(F.sum("total").over(before.orderBy("part")), F.lit(0)).alias("part_start")
    )
    starts = sizes.join(F.broadcast(parts), "part").select(
        "part", "block",
        (F.col("part_start") + F.coalesce(F.sum("total").over(before.partitionBy("part").orderBy("block")), F.lit(0)))
        .alias("block_start"),
    )
    if doc_id is not None:
        blocks = blocks.where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))

    last = "ids_crc32" if checksums else "ids"

    def result(texts: Iterator[bytes]) -> pa.Array:
        if checksums:  # the files hold the ids as little-endian 32-bit integers
            return pa.array([zlib.crc32(text) for text in texts], pa.int64())
        return pa.array([np.frombuffer(t, "<u4") for t in texts], pa.list_(pa.uint32())).cast(pa.list_(pa.int64()))

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for row in range(len(batch)):
                ids, counts, ends = (batch[c][row].values for c in ("doc_ids", "n_tokens", "frame_ends"))
                counts, ends = counts.to_numpy(), ends.to_numpy()
                starts = batch["block_start"][row].as_py() + np.cumsum(counts) - counts
                frames = batch["frames"][row].as_buffer()
                wanted = range(len(ids)) if doc_id is None else np.flatnonzero(ids.to_numpy(zero_copy_only=False) == doc_id)
                for some in np.array_split(np.asarray(wanted, int), len(wanted) // 1000 + 1):
                    texts = (opener.decompress(frames[ends[i - 1] if i else 0:ends[i]]) for i in some)
                    places = {"doc_id": ids.take(pa.array(some)), "start": starts[some], "n_tokens": counts[some]}
                    yield pa.RecordBatch.from_pydict(places | {last: result(texts)})

    return blocks.join(starts, ["part", "block"]).select(
        "block_start", "doc_ids", "n_tokens", "frame_ends", "frames"
    ).mapInArrow(unpacked, f"doc_id long, start long, n_tokens long, {last} {'long' if checksums else 'array<long>'}")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents, read them back, and give place, size and checksum of each."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = new_folder(spark, "token-files")
    write_token_files(read_text_table(spark, root, "documents"), path, tokenizer_file)
    return read_token_files(spark, path, checksums=True)
