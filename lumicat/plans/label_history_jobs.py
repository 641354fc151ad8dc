"""Jobs over stored model outputs and their times: labels known at a change, votes of model versions, weekly drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.functions.ranking import best_class
from lumicat.operators import labels
from lumicat.operators.as_of import as_of_join
from lumicat.operators.broadcast import small_side
from lumicat.operators.near_words import meant_words, words_of
from lumicat.operators.votes import consensus
from lumicat.plans.inputs import CatalogInputs
from lumicat.plans.score_jobs import N_CLASSES, best_classes, latest_v1_tags
from lumicat.session import new_run_dir
from lumicat.sources.tables import table_exists

#: Size of a weekly sketch: its quantiles are off by about 0.3% of the ranks, 0.5% at most.
SKETCH_SIZE = 1000


def label_at_change_time(spark: SparkSession, root: str) -> DataFrame:
    """For every inserted or updated catalog row, the image label that was known when it changed."""
    inputs = CatalogInputs(spark, root)
    changes = inputs.tables.image_changes.filter(F.col("op").isin("I", "U")).dropDuplicates(["change_id"])
    known = best_classes(inputs.scores()).groupBy("image_url", "scored_at").agg(
        F.max("model_version").alias("model_version"), F.max_by("best", "model_version").alias("best")
    )
    found = as_of_join(changes.select("change_id", "id", "image_url", "changed_at"), known, "image_url", "changed_at", "scored_at")
    return labels.with_best(found, inputs.dictionary()).select(
        "change_id", "id", "image_url", "changed_at", "model_version", "scored_at", "node_id", "score", "tag"
    )


def product_consensus_label(spark: SparkSession, root: str) -> DataFrame:
    """One label for each product from the best classes of all its images by all model versions."""
    inputs = CatalogInputs(spark, root)
    scores = inputs.scores().filter(F.size("scores") == N_CLASSES)
    latest = scores.groupBy("image_url", "model_version").agg(F.max_by(best_class("scores"), "scored_at").alias("best"))
    images = inputs.catalog().select("product_id", "image_url").distinct()
    votes = images.join(latest, "image_url").select(F.col("product_id").alias("item"), F.col("model_version").alias("voter"), F.col("best.node_id").alias("choice"))
    found = consensus(votes, N_CLASSES).select(F.col("item").alias("product_id"), F.col("choice").alias("node_id"), "probability", "votes")
    return labels.lookup(found, inputs.dictionary()).select("product_id", "node_id", "tag", "probability", "votes")


def add_weekly_summaries(scores: DataFrame, target: str) -> DataFrame:
    """Sketch the best scores of each model version and week that the table ``target`` lacks, and append them.

    Stored weeks are not read again: add a week once it is over. Returns the table: ``model_version``,
    ``week_start``, ``n_scores``, ``sketch``.
    """
    spark = scores.sparkSession
    monday = lambda time: F.date_trunc("week", F.col(time)).cast("date")
    if table_exists(spark, target):
        last = spark.read.parquet(target).agg(F.max("week_start")).first()[0]
        if last is not None:
            scores = scores.filter(F.col("scored_at") >= F.date_add(F.lit(last), 7).cast("timestamp"))
    best = best_classes(scores).select("model_version", monday("scored_at").alias("week_start"), F.col("best.score").cast("double").alias("score"))
    weekly = best.filter(~F.isnan("score")).groupBy("model_version", "week_start").agg(
        F.count("score").alias("n_scores"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch")
    )
    weekly.filter("n_scores > 0").write.mode("append").parquet(target)
    return spark.read.parquet(target)


def score_drift(summaries: DataFrame) -> DataFrame:
    """Quantiles of each version's best scores by week, and how far the median has moved since its last week."""
    from pyspark.sql import Window

    quantile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p))
    rows = summaries.select("model_version", "week_start", "n_scores", *[quantile(p / 100).alias(f"p{p}") for p in (10, 50, 90)])
    before = F.lag("p50").over(Window.partitionBy("model_version").orderBy("week_start"))
    return rows.withColumn("median_shift", F.col("p50") - before)


def score_drift_by_week(spark: SparkSession, root: str) -> DataFrame:
    return score_drift(add_weekly_summaries(CatalogInputs(spark, root).scores(), new_run_dir(spark, "weekly-scores")))


def name_label_contradictions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog ids whose product name, even if misspelled, names what other images show but not their own."""
    inputs = CatalogInputs(spark, root)
    known = inputs.dictionary().select(F.explode(words_of("tag")).alias("word"))
    tagged = latest_v1_tags(inputs).filter(F.col("tag") != "")
    rows = inputs.catalog().dropDuplicates(["id"]).select("id", "image_url", "product_name").join(tagged, "image_url")
    words = rows.select("id", F.explode(words_of("product_name")).alias("word"))
    meant = meant_words(words, known)
    named = words.join(small_side(meant), "word").groupBy("id").agg(F.array_sort(F.collect_set("meant")).alias("named_words"))
    return rows.join(named, "id").filter(~F.arrays_overlap("named_words", words_of("tag"))).select("id", "product_name", "tag", "named_words")
