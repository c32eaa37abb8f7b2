"""Intermediate tables in the shared folder, which outlive lost executors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from acctscope.session import shared_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """Path of a folder that no other run uses, below the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


class ScratchTable:
    """A table written once, read through ``rows`` and deleted when it is no longer needed."""

    def __init__(self, df: DataFrame, label: str, *folders: str):
        """``folders`` are columns whose values get a folder each, so that one value is read alone."""
        self.spark, self.path = df.sparkSession, new_folder(df.sparkSession, label)
        df.write.partitionBy(*folders).parquet(self.path)
        self.rows = self.spark.read.schema(df.schema).parquet(self.path)

    def delete(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps don't repeat its work."""
    return ScratchTable(df, label).rows


def bucketed(df: DataFrame, label: str, key: str) -> DataFrame:
    """``df`` written to the shared folder in buckets by ``key``, so that joins and groups by it don't shuffle it."""
    spark = df.sparkSession
    path = new_folder(spark, label)
    name = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).option("compression", "zstd").saveAsTable(name)
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files of a table with a path stay
    return rows
