"""Catalog database source and sink.

The catalog is loaded by running the SQL text of a query file as a subquery,
either against a JDBC database (``connection`` given; ``jdbc:`` is added when
missing, and a numeric column with bounds splits the read into parallel
ranges) or against the Spark session's own catalog of tables and views
(``connection=None``). Enriched tables are written and read back the same
way; without a connection a table is a Parquet folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_DRIVER = "org.postgresql.Driver"
SAVE_MODES = ("append", "overwrite", "ignore", "error", "errorifexists")


def jdbc_url(connection: str) -> str:
    return connection if connection.startswith("jdbc:") else "jdbc:" + connection


def read_query_text(spark: SparkSession, query_path: str) -> str:
    """The query file's text with trailing white space removed (any Hadoop file system)."""
    rows = spark.read.text(query_path, wholetext=True).take(2)
    if not rows:
        raise FileNotFoundError(query_path)
    if len(rows) > 1:
        raise ValueError(f"{query_path} holds more than one query file")
    return rows[0].value.rstrip()


def read_query(
    spark: SparkSession,
    query_path: str,
    connection: str | None = None,
    driver: str = DEFAULT_DRIVER,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows and columns the query returns, values unchanged, repeated rows kept."""
    sql = read_query_text(spark, query_path)
    bounded = partition_column is not None and None not in (lower_bound, upper_bound, num_partitions)
    if connection is None:
        df = spark.sql(sql)
        return df.repartitionByRange(int(num_partitions), partition_column) if bounded else df
    reader = (
        spark.read.format("jdbc")
        .option("url", jdbc_url(connection))
        .option("dbtable", f"({sql}) as catalog_query")
        .option("driver", driver)
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if bounded:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def read_table(
    spark: SparkSession, table: str, connection: str | None = None, driver: str = DEFAULT_DRIVER, properties: dict | None = None
) -> DataFrame:
    """A stored table as it is: JSON columns stay text, nothing is parsed or deduplicated."""
    if connection is None:
        return spark.read.parquet(table)
    reader = spark.read.format("jdbc").option("url", jdbc_url(connection)).option("dbtable", table).option("driver", driver)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "append",
    connection: str | None = None,
    driver: str = DEFAULT_DRIVER,
    properties: dict | None = None,
) -> None:
    """Write all columns under a save mode: append, overwrite, ignore or error."""
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {SAVE_MODES}")
    if connection is None:
        df.write.mode(mode).parquet(table)
        return
    props = {"driver": driver, **(properties or {})}
    df.write.jdbc(jdbc_url(connection), table, mode=mode, properties=props)


def write_and_read(df: DataFrame, table: str, mode: str = "append", connection: str | None = None, **kw) -> DataFrame:
    """Write, then return the target table's contents afterwards."""
    write_table(df, table, mode, connection, **kw)
    return read_table(df.sparkSession, table, connection, **{k: v for k, v in kw.items() if k in ("driver", "properties")})
