"""Stream readers over stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctscope.session import shared_dir
from acctscope.sources.tables import table_schema, table_version, with_row_order


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    pattern: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Stream table ``name`` of ``folder``, stored as one file or as a folder of part files.

    With ``pattern``, the files in ``folder`` that match it are read instead; with
    ``files_per_batch`` each micro-batch takes at most that many new files,
    oldest first.
    """
    reader = spark.readStream.schema(table_schema(name))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern, since Spark takes a plain path for a folder, even if it is a single file.
    df = reader.parquet(folder if pattern else f"{folder.rstrip('/')}/{name}.parque[t]")
    return with_row_order(df) if ordered else df


def stream_folder(spark: SparkSession, label: str, root: str, name: str) -> str:
    """Folder for the sink and checkpoint of a stream over a stored table.

    It is named by the table's files, their sizes and times: a stopped run
    is resumed, and a replaced table starts a new stream.
    """
    return f"{shared_dir(spark)}/streams/{label}-{table_version(spark, root, name)}"
