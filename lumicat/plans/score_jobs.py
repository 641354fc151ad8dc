"""Jobs over stored model outputs (``image_scores``): ranking, labels, checks, profiles.

Scores are ranked and checked inside each row, before any shuffle, so whole
score vectors never leave the scan; tags come from a broadcast join with the
label dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.functions.ranking import best_class, top_classes
from lumicat.functions.storage_json import label_json as label_json_expr
from lumicat.operators import labels
from lumicat.plans.inputs import CatalogInputs, rows_per_location
from lumicat.session import new_run_dir

KEY = ["image_url", "model_version", "scored_at"]
N_CLASSES = 256
EMBEDDING_WIDTH = 64


def best_classes(scores: DataFrame) -> DataFrame:
    """``KEY`` and ``best`` of each stored row with scores; copies count once."""
    return scores.filter(F.size("scores") > 0).select(*KEY, best_class("scores").alias("best")).dropDuplicates(KEY)


def top1_labels(scores: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    return labels.with_best(best_classes(scores), dictionary_df).select(*KEY, "node_id", "score", "tag")


def top1_label(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return top1_labels(inputs.scores(), inputs.dictionary())


def topk_labels(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    ranked = inputs.scores().filter(F.col("scores").isNotNull()).select(*KEY, top_classes("scores", k).alias("top"))
    return labels.with_ranked(ranked.dropDuplicates(KEY), inputs.dictionary()).select(*KEY, "rank", "node_id", "score", "tag")


def topk_labels_for_catalog(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    ranked = labels.with_ranked(inputs.latest_scores("v1", top=top_classes("scores", k)), inputs.dictionary())
    ids = inputs.catalog().dropDuplicates(["id"]).select("id", "image_url")
    return ids.join(ranked, "image_url", "inner").select("id", "rank", "node_id", "score", "tag")


def label_json(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    best = top1_labels(inputs.scores(), inputs.dictionary())
    return best.select(*KEY, label_json_expr(F.struct("score", "tag")).alias("image_labels"))


def latest_v1_tags(inputs: CatalogInputs) -> DataFrame:
    latest = inputs.latest_scores("v1", least=1, best=best_class("scores"))
    return labels.with_best(latest, inputs.dictionary()).select("image_url", "tag")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    per_url = rows_per_location(inputs.catalog())
    tagged = per_url.join(latest_v1_tags(inputs), "image_url", "inner")
    return tagged.groupBy("tag").agg(
        F.sum("catalog_rows").alias("catalog_rows"), F.countDistinct("image_url").alias("images")
    )


def top1_label_by_category(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    ids = inputs.catalog().dropDuplicates(["id"]).select("id", "image_url", "category_name")
    per_url = ids.groupBy("category_name", "image_url").agg(F.count("*").alias("n"))
    tagged = per_url.join(latest_v1_tags(inputs).filter(F.col("tag") != ""), "image_url", "inner")
    counts = tagged.groupBy("category_name", "tag").agg(F.sum("n").alias("ids"))
    best = counts.groupBy("category_name").agg(F.min(F.struct((-F.col("ids")).alias("neg"), "tag")).alias("b"))
    return best.select("category_name", F.col("b.tag").alias("tag"), (-F.col("b.neg")).alias("ids"))


def unmapped_top_nodes_report(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    best = best_classes(inputs.scores()).select("image_url", "model_version", F.col("best.node_id").alias("node_id"))
    unmapped = best.join(labels.small_side(inputs.dictionary().select("node_id")), "node_id", "left_anti")
    return unmapped.groupBy("model_version", "node_id").agg(F.countDistinct("image_url").alias("images"))


def model_version_compare(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    s = inputs.scores().filter((F.size("scores") == N_CLASSES) & F.col("model_version").isin("v1", "v2"))
    latest = s.groupBy("image_url", "model_version").agg(F.max_by(best_class("scores"), "scored_at").alias("b"))
    pair = latest.groupBy("image_url").agg(
        F.max(F.when(F.col("model_version") == "v1", F.col("b"))).alias("v1"),
        F.max(F.when(F.col("model_version") == "v2", F.col("b"))).alias("v2"),
    ).filter(F.col("v1").isNotNull() & F.col("v2").isNotNull())
    return pair.select(
        "image_url",
        F.col("v1.node_id").alias("v1_node"),
        F.col("v1.score").alias("v1_score"),
        F.col("v2.node_id").alias("v2_node"),
        F.col("v2.score").alias("v2_score"),
        (F.col("v1.node_id") == F.col("v2.node_id")).alias("agree"),
    )


def score_problems(scores: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """``KEY``, ``n_scores`` and the first ``problem`` of each stored score vector; copies count once."""
    s = F.col("scores")
    total = F.aggregate(s, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double"))
    problem = (
        F.when(s.isNull(), F.lit("null_scores"))
        .when(F.size(s) != n_classes, F.lit("wrong_length"))
        .when(F.exists(s, lambda v: F.isnan(v)), F.lit("nan_score"))
        .when(F.exists(s, lambda v: v < 0), F.lit("negative_score"))
        .when(F.abs(total - 1.0) > 0.001, F.lit("bad_sum"))
    )
    checked = scores.select(*KEY, F.when(s.isNotNull(), F.size(s)).cast("int").alias("n_scores"), problem.alias("problem"))
    return checked.dropDuplicates(KEY)


def quarantine_scores(scores: DataFrame, quarantine_path: str, mode: str = "append") -> DataFrame:
    """Write rows with a score problem to ``quarantine_path``; return all checked rows."""
    checked = score_problems(scores)
    checked.filter(F.col("problem").isNotNull()).write.mode(mode).parquet(quarantine_path)
    return checked


def score_vector_validation(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Check every score vector; those with a problem also go to the quarantine table."""
    return quarantine_scores(CatalogInputs(spark, root).scores(), quarantine_path or new_run_dir(spark, "score-quarantine"))


def embedding_problems(scores: DataFrame, width: int = EMBEDDING_WIDTH) -> DataFrame:
    f = F.col("features")
    problem = (
        F.when(f.isNull(), F.lit("null_features"))
        .when(F.size(f) != width, F.lit("wrong_length"))
        .when(F.exists(f, lambda v: F.isnan(v) | (F.abs(v) == float("inf"))), F.lit("non_finite"))
    )
    norm = F.sqrt(F.aggregate(f, F.lit(0.0).cast("double"), lambda acc, v: acc + v.cast("double") * v.cast("double")))
    return scores.select(*KEY, F.when(problem.isNull(), norm).alias("norm"), problem.alias("problem")).dropDuplicates(KEY)


def embedding_validation(spark: SparkSession, root: str) -> DataFrame:
    return embedding_problems(CatalogInputs(spark, root).scores())


def label_confidence_profile(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    best = best_classes(inputs.scores()).select("model_version", F.col("best.score").alias("best"))
    bucket = F.when(~F.isnan("best"), F.least(F.greatest(F.floor(F.col("best").cast("double") * 10), F.lit(0)), F.lit(9))).cast("int")
    return best.select("model_version", bucket.alias("bucket")).groupBy("model_version", "bucket").agg(
        F.count("*").alias("rows")
    )
