"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumicat.session import new_run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later steps neither repeat nor lose its work."""
    spark = df.sparkSession
    folder = new_run_dir(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with columns named by their number, so that none clashes with added ones, and the new name of ``text``."""
    names = [f"column{k}" for k in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("text")]


def shared_filesystem(folder: str):
    """The pyarrow file system of a shared folder's URI, and the folder's path there."""
    from pyarrow import fs

    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder[len("file:") :].lstrip("/")
    if "://" not in folder:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
