"""Jobs over the catalog alone: work units, routing, validation, trust, rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.functions.locations import file_uri, has_dotdot_segment, is_blank, is_remote, location_problem, url_host
from lumicat.plans.inputs import CatalogInputs
from lumicat.session import new_run_dir

TRUSTED_HOSTS = (
    "img.shopcdn.example",
    "img1.shopcdn.example",
    "img2.shopcdn.example",
    "img3.shopcdn.example",
    "img4.shopcdn.example",
    "img5.shopcdn.example",
)
TRUSTED_ROOT = "file:/mnt/catalog/images/"


def work_units(catalog: DataFrame) -> DataFrame:
    """Distinct locations with how many rows and products share each."""
    return (
        catalog.filter(F.col("image_url").isNotNull())
        .groupBy("image_url")
        .agg(F.count("*").alias("catalog_rows"), F.countDistinct("product_id").alias("products"))
        .select("image_url", is_remote("image_url").alias("is_remote"), "catalog_rows", "products")
    )


def distinct_image_work_units(spark: SparkSession, root: str) -> DataFrame:
    return work_units(CatalogInputs(spark, root).catalog())


def route(catalog: DataFrame) -> DataFrame:
    """``(image_url, is_remote)`` per distinct non-NULL location."""
    return (
        catalog.select("image_url")
        .filter(F.col("image_url").isNotNull())
        .distinct()
        .select("image_url", is_remote("image_url").alias("is_remote"))
    )


def image_source_route(spark: SparkSession, root: str) -> DataFrame:
    return route(CatalogInputs(spark, root).catalog())


def validate_rows(catalog: DataFrame) -> DataFrame:
    """Every row with ``valid`` and ``reason`` (first problem of its location)."""
    reason = location_problem("image_url")
    return catalog.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def split_valid_rows(catalog: DataFrame, clean_path: str, quarantine_path: str, mode: str = "append") -> DataFrame:
    """Write valid rows (all columns) to ``clean_path`` and the others with reason to ``quarantine_path``."""
    checked = validate_rows(catalog)
    checked.filter("valid").drop("valid", "reason").write.mode(mode).parquet(clean_path)
    checked.filter(~F.col("valid")).drop("valid").write.mode(mode).parquet(quarantine_path)
    return checked


def validate_catalog_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Check every row; the tables ``clean`` and ``quarantine`` in the folder ``target`` take the rows."""
    target = target or new_run_dir(spark, "validated-catalog")
    checked = split_valid_rows(CatalogInputs(spark, root).catalog(), f"{target}/clean", f"{target}/quarantine")
    return checked.select("id", "image_url", "valid", "reason")


def is_allowed(hosts=TRUSTED_HOSTS, root_folder: str = TRUSTED_ROOT) -> Column:
    """Whether ``image_url`` lies on a trusted host or under the trusted folder."""
    remote = F.coalesce(is_remote("image_url"), F.lit(False))
    path = file_uri("image_url")
    local_ok = ~remote & path.startswith(root_folder) & ~has_dotdot_segment(path)
    return F.coalesce((remote & url_host("image_url").isin(list(hosts))) | local_ok, F.lit(False))


def allow_list(catalog: DataFrame, hosts=TRUSTED_HOSTS, root_folder: str = TRUSTED_ROOT) -> DataFrame:
    """Per distinct id: ``allowed`` when its location may be fetched or read."""
    return catalog.dropDuplicates(["id"]).select("id", "image_url", is_allowed(hosts, root_folder).alias("allowed"))


def location_allow_list(spark: SparkSession, root: str) -> DataFrame:
    return allow_list(CatalogInputs(spark, root).catalog())


def product_rollup(catalog: DataFrame) -> DataFrame:
    blank = is_blank("image_url")
    return catalog.groupBy("product_id").agg(
        F.countDistinct("id").alias("ids"),
        F.countDistinct(F.when(~blank, F.col("image_url"))).alias("locations"),
        F.countDistinct(F.when(blank, F.col("id"))).alias("missing_location_ids"),
        F.countDistinct("category_name").alias("categories"),
    )


def product_image_rollup(spark: SparkSession, root: str) -> DataFrame:
    return product_rollup(CatalogInputs(spark, root).catalog())


def catalog_sink(spark: SparkSession, root: str, target: str | None = None, mode: str = "append") -> DataFrame:
    """Write the whole catalog to ``target`` under ``mode``; returns the target's rows afterwards."""
    from lumicat.sources.catalog_db import write_and_read

    return write_and_read(CatalogInputs(spark, root).catalog(), target or new_run_dir(spark, "catalog-table"), mode)
