"""Reader for raw CSV files as the services deliver them.

All files of a table are read in one scan, whatever their headers: each task
takes the first record of a file as its header and puts the following values
under the table's columns by name. A column that a file lacks is NULL, a column
that the table doesn't have is left out, and the order of columns may differ.

Every value is read as text and kept as it is: commas, quotes (doubled, as
usual in CSV), line breaks and spaces at both ends. An empty field is NULL and
a quoted empty one is ''. Because quoted values may hold line breaks, a file is
read by one task; a large delivery is therefore best made as a folder
``<name>.csv`` of several files, each with the header, which counts as one file.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acctscope.sources.tables import ROW_ORDER

FILE, MISSING = "_file", "_missing_columns"
# The record as written; Spark fills it for records longer or shorter than expected.
RECORD = "_record"
NO_VALUE = "\x01"  # stands for NULL while parsing, so that a quoted '' stays ''
CSV_OPTIONS = {
    "multiLine": True, "escape": '"', "nullValue": NO_VALUE, "emptyValue": "", "columnNameOfCorruptRecord": RECORD,
}


def _split_record(record: str) -> list[str | None]:
    return next(csv.reader(io.StringIO(record, newline=""), quoting=csv.QUOTE_NOTNULL), [])


def _file_name(path: str, folder: str) -> str:
    """Name of the delivered file: that of its folder if it came in parts."""
    whole = re.sub(r"(\.csv)/[^/]*$", r"\1", unquote(path), flags=re.IGNORECASE)
    return folder + whole.rsplit("/", 1)[-1]


class _ByName:
    """Puts the values of consecutive records under ``columns``, file by file."""

    def __init__(self, columns: list[str], folder: str):
        self.columns, self.folder = columns, folder

    def batches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, header, row = None, [], 0
        for batch in batches:
            paths = batch["path"]
            changes = pc.indices_nonzero(pc.not_equal(paths[1:], paths[:-1])).to_pylist()
            bounds = [0, *(i + 1 for i in changes), len(batch)]
            for start, end in zip(bounds, bounds[1:]):
                part = batch.slice(start, end - start)
                if part["path"][0].as_py() != path:
                    path, row = part["path"][0].as_py(), 0
                    header = self.header(part)
                yield self.named(part, header, path, row)
                row += len(part)

    def values(self, part: pa.RecordBatch) -> list[pa.Array]:
        return [part[f"c{i}"] for i in range(len(self.columns))]

    def header(self, part: pa.RecordBatch) -> list[str | None]:
        record = part[RECORD][0].as_py()
        names = [v[0].as_py() for v in self.values(part)] if record is None else _split_record(record)
        return [name and name.removeprefix("﻿") for name in names]

    def named(self, part: pa.RecordBatch, header: list[str | None], path: str, row: int) -> pa.RecordBatch:
        values = self.values(part)
        if len(header) > len(values):  # the file has more columns than the table
            records = [
                [v[i].as_py() for v in values] if record is None else _split_record(record)
                for i, record in enumerate(part[RECORD].to_pylist())
            ]
            values = [pa.array([r[i] if i < len(r) else None for r in records], pa.string()) for i in range(len(header))]
        missing = [c for c in self.columns if c not in header]
        columns = {
            c: pa.nulls(len(part), pa.string()) if c in missing else values[header.index(c)] for c in self.columns
        }
        return pa.RecordBatch.from_pydict(columns | {
            FILE: pa.repeat(_file_name(path, self.folder), len(part)),
            MISSING: pa.repeat(",".join(missing), len(part)),
            "path": part["path"],
            "row": pa.array(range(row, row + len(part)), pa.int64()),
        })


def read_delivered(spark: SparkSession, paths: str | list[str], columns: list[str], folder: str = "") -> DataFrame:
    """All records of CSV files, headers included, with ``columns`` matched by name.

    ``paths`` are files, folders or patterns. Further columns are the file's name
    (after ``folder``), the columns that it lacks, and the order key; its ``row`` is
    0 for a file's header.
    """
    read = [f"c{i}" for i in range(len(columns))]
    schema = ", ".join(f"`{c}` string" for c in [*read, RECORD])
    records = spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)
    named = records.select(*read, RECORD, F.col("_metadata.file_path").alias("path")).mapInArrow(
        _ByName(columns, folder).batches,
        ", ".join(f"`{c}` string" for c in [*columns, FILE, MISSING, "path"]) + ", row long",
    )
    order = F.struct(F.col(FILE).alias("file"), F.col("path").alias("part"), "row")
    return named.withColumn(ROW_ORDER, order).drop("path", "row")


def without_headers(records: DataFrame, source_column: str | None = None) -> DataFrame:
    """The rows of delivered files with their order key and, if asked for, their file's name."""
    rows = records.where(F.col(f"{ROW_ORDER}.row") > 0)
    return (rows.withColumn(source_column, F.col(FILE)) if source_column else rows).drop(FILE, MISSING)


def read_extract(
    spark: SparkSession, paths: str | list[str], columns: list[str], source_column: str | None = None, folder: str = ""
) -> DataFrame:
    """Rows of one CSV file, or of many stacked by column name and tagged with their file's name."""
    return without_headers(read_delivered(spark, paths, columns, folder), source_column)
