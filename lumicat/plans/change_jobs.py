"""Jobs over the catalog change feed: current state and late arrivals.

A change feed row is ``(change_id, op, id, <catalog columns>, changed_at,
ingested_at)`` with ``op`` in ``I``, ``U``, ``D``. Resent rows are identical
copies of one ``change_id``. The latest change of an id is the one with the
greatest ``changed_at``, ties to the greater ``change_id``; arrival order does
not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.plans.inputs import CatalogInputs

CHANGE_COLUMNS = ["image_url", "product_id", "product_name", "product_url", "category_name"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per id: its latest change, deletes included (``op = 'D'``)."""
    order = F.struct("changed_at", "change_id")
    row = F.struct("op", "change_id", "changed_at", *CHANGE_COLUMNS)
    return changes.groupBy("id").agg(F.max_by(row, order).alias("c")).select("id", "c.*")


def current_state(changes: DataFrame) -> DataFrame:
    """Per id whose latest change is an insert or update: that change's values."""
    return latest_changes(changes).filter(F.col("op") != "D").select(
        "id", "change_id", "changed_at", *CHANGE_COLUMNS
    )


def change_feed_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return current_state(CatalogInputs(spark, root).tables.image_changes)


def late_changes(changes: DataFrame, allowed_delay_seconds: int = 86_400) -> DataFrame:
    micros = F.unix_micros("ingested_at") - F.unix_micros("changed_at")
    return (
        changes.dropDuplicates(["change_id"])
        .filter(micros > allowed_delay_seconds * 1_000_000)
        .select("change_id", "id", "changed_at", "ingested_at", F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))
    )


def late_change_report(spark: SparkSession, root: str) -> DataFrame:
    return late_changes(CatalogInputs(spark, root).tables.image_changes)
