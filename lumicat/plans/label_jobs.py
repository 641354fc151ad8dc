"""Jobs over the label files: parsing, conflicts, dictionary, integrity, lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.operators import labels
from lumicat.plans.inputs import DEFAULT_CLASS_MAP, CatalogInputs
from lumicat.sources import label_files


def class_map_scan(spark: SparkSession, root: str, file_name: str = DEFAULT_CLASS_MAP) -> DataFrame:
    return CatalogInputs(spark, root).class_map(file_name)


def label_text_scan(spark: SparkSession, root: str) -> DataFrame:
    return CatalogInputs(spark, root).label_text()


def class_map_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return label_files.class_map_conflicts(CatalogInputs(spark, root).tables.class_map_lines)


def label_text_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return label_files.label_text_conflicts(CatalogInputs(spark, root).tables.label_text_lines)


def label_dictionary(spark: SparkSession, root: str, file_name: str = DEFAULT_CLASS_MAP) -> DataFrame:
    return CatalogInputs(spark, root).dictionary(file_name)


def label_integrity_check(spark: SparkSession, root: str, file_name: str = "classes_v2.pbtxt") -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return labels.missing_labels(inputs.class_map(file_name), inputs.label_text())


def write_dictionary(class_map: DataFrame, label_text: DataFrame, target: str) -> DataFrame:
    """Check, then write ``(node_id, uid, tag)`` to ``target``; on missing labels nothing is written."""
    built = labels.dictionary_with_uids(class_map, label_text, check=True)
    built.write.mode("overwrite").parquet(target)
    return built.sparkSession.read.parquet(target)


def build_label_dictionary_table(spark: SparkSession, root: str, file_name: str = DEFAULT_CLASS_MAP, target: str | None = None) -> DataFrame:
    from lumicat.session import new_run_dir

    inputs = CatalogInputs(spark, root)
    return write_dictionary(inputs.class_map(file_name), inputs.label_text(), target or new_run_dir(spark, "label-dictionary"))


def lookup_nodes(node_ids: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """``(node_id, tag)`` for a column of node ids; ``''`` for unknown nodes, NULL for NULL."""
    return labels.lookup(node_ids.select(F.col("node_id").cast("int")), dictionary_df).select("node_id", "tag")
