"""Named Parquet tables in a folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).product_images``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def _paths(spark: SparkSession, table: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(table.rstrip("/"))
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether a finished write has left a Parquet folder at ``table``."""
    path, files = _paths(spark, table)
    return files.exists(path.suffix("/_SUCCESS"))


def restore_table(spark: SparkSession, table: str) -> None:
    """Put the newest earlier version back if a stop during :func:`replace_table` left no table."""
    path, files = _paths(spark, table)
    if not files.exists(path):
        earlier = files.globStatus(path.suffix(".before-*")) or []
        if earlier:
            files.rename(max(earlier, key=lambda f: f.getModificationTime()).getPath(), path)


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Put ``df`` in place of the Parquet folder ``table``, which ``df`` may read; returns the new table.

    The rows are first written completely to a folder beside the table. Then the two
    change names, so readers never see a partial table and a failed write leaves
    the old one as it was. The earlier version stays as ``<table>.before-<id>``.
    """
    spark = df.sparkSession
    path, files = _paths(spark, table)
    name = uuid.uuid4().hex[:12]
    fresh, earlier = path.suffix(f".new-{name}"), path.suffix(f".before-{name}")
    df.write.parquet(fresh.toString())
    if files.exists(path) and not files.rename(path, earlier):
        raise OSError(f"cannot rename {table}")
    if not files.rename(fresh, path):
        files.rename(earlier, path)
        raise OSError(f"cannot rename the new version of {table}")
    return spark.read.parquet(table)
