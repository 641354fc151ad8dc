"""Jobs over catalog images: fetch, read, decode, palettes, model outputs, staging.

Each job builds one :class:`ImageRun` over the catalog's distinct locations,
so every image is obtained, decoded and scored at most once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.functions.locations import file_uri, is_remote, url_host
from lumicat.functions.storage_json import features_json, palette_json, parse_palette
from lumicat.operators import labels
from lumicat.operators.fetch import distinct_locations, fetch, read_files
from lumicat.operators.inference import ModelSource, QuadrantModel, from_file, ship_bytes
from lumicat.operators.pacing import paced
from lumicat.operators.similarity import embedding_vectors, exact_top_k
from lumicat.plans.enrich import empty_palette
from lumicat.plans.inputs import CatalogInputs, rows_per_location
from lumicat.session import new_run_dir


def image_fetch_http(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    got = fetch(distinct_locations(inputs.catalog()), inputs.transport())
    return got.select("image_url", "status", "content", "error")


def redirect_resolution(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    remote = distinct_locations(inputs.catalog()).filter("is_remote").select("image_url")
    return inputs.transport().resolve(remote).select("image_url", "final_url", "hops", "final_status")


def image_read_files(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return read_files(distinct_locations(inputs.catalog()), inputs.file_store())


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    got = fetch(distinct_locations(inputs.catalog()), inputs.transport()).select(
        "image_url",
        url_host("image_url").alias("host"),
        F.coalesce(F.col("error"), F.lit("ok")).alias("outcome"),
    )
    counted = got.join(rows_per_location(inputs.catalog()), "image_url", "left")
    return counted.groupBy("host", "outcome").agg(
        F.countDistinct("image_url").alias("locations"), F.sum("catalog_rows").cast("bigint").alias("catalog_rows")
    )


def decode_report(run) -> DataFrame:
    """Per obtained location: ``decodable`` with size, channels and channel sums."""
    images = run.reduced(sums=True).select(
        "content_sha256", "width", "height", "channels", *[F.col("sums")[i].alias(f"sum_{c}") for i, c in enumerate("rgb")]
    )
    located = run.location_outcomes(images).filter(F.col("error").isNull())
    cols = ["width", "height", "channels", "sum_r", "sum_g", "sum_b"]
    return located.select("image_url", "decodable", *[F.when(F.col("decodable"), F.col(c)).alias(c) for c in cols])


def image_decode(spark: SparkSession, root: str) -> DataFrame:
    run = CatalogInputs(spark, root).image_run()
    return decode_report(run)


def image_dimensions_profile(spark: SparkSession, root: str) -> DataFrame:
    run = CatalogInputs(spark, root).image_run()
    ok = run.location_outcomes(run.reduced()).filter("decodable")
    return ok.groupBy("width", "height", "channels").agg(F.count("*").alias("images"))


def undecodable_images_report(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    bad = inputs.image_run().location_outcomes().filter(F.col("image_error") == "undecodable")
    return bad.join(rows_per_location(inputs.catalog()), "image_url", "left").select(
        "image_url", "size_bytes", "head_hex", F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows")
    )


def catalog_image_coverage(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    run = inputs.image_run()
    per = rows_per_location(inputs.catalog(), "category_name")
    flags = run.location_outcomes().select(
        "image_url", F.col("error").isNull().alias("obtained"), F.col("decodable")
    )
    joined = per.join(flags, "image_url", "left")
    n = F.col("catalog_rows")
    no_loc = F.col("image_url").isNull() | F.col("image_url").rlike(r"^\s*$")
    remote = F.coalesce(is_remote("image_url"), F.lit(False))

    def count_if(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    return joined.groupBy("category_name").agg(
        F.sum(n).cast("bigint").alias("catalog_rows"),
        count_if(no_loc).alias("no_location"),
        count_if(remote).alias("remote_rows"),
        count_if(~no_loc & ~remote).alias("local_rows"),
        count_if(F.coalesce("obtained", F.lit(False))).alias("obtained"),
        count_if(F.coalesce("decodable", F.lit(False))).alias("decodable"),
    )


def image_content_dedup(spark: SparkSession, root: str) -> DataFrame:
    obtained = CatalogInputs(spark, root).image_run().obtained().filter(F.col("error").isNull())
    return (
        obtained.select("image_url", F.sha2("content", 256).alias("content_sha256"))
        .groupBy("content_sha256")
        .agg(F.count("*").alias("n_locations"), F.sort_array(F.collect_list("image_url")).alias("image_urls"))
        .filter(F.col("n_locations") >= 2)
    )


def failed_images(run, catalog: DataFrame) -> DataFrame:
    """Locations that yield no model output, with stage, error and catalog rows."""
    out = run.location_outcomes().filter(F.col("image_error").isNotNull())
    stage = F.when(F.col("image_error") == "undecodable", F.lit("decode")).when(F.col("is_remote"), F.lit("fetch")).otherwise(F.lit("read"))
    return out.join(rows_per_location(catalog), "image_url", "left").select(
        "image_url", stage.alias("stage"), F.col("image_error").alias("error"), F.coalesce("catalog_rows", F.lit(0)).cast("bigint").alias("catalog_rows")
    )


def quarantine_failed_images(run, catalog: DataFrame, quarantine_path: str, policy: str = "record") -> DataFrame:
    """Write failing locations to ``quarantine_path``; with policy ``fail`` raise at the first one."""
    from lumicat.plans.enrich import ImageFailure

    failed = failed_images(run, catalog)
    if policy == "fail":
        first = failed.limit(1).collect()
        if first:
            raise ImageFailure(f"{first[0].image_url}: {first[0].stage} {first[0].error}")
    failed.write.mode("append").parquet(quarantine_path)
    return catalog.sparkSession.read.parquet(quarantine_path)


def inference_error_quarantine(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return quarantine_failed_images(inputs.image_run(), inputs.catalog(), new_run_dir(spark, "image-quarantine"))


def color_palette(spark: SparkSession, root: str) -> DataFrame:
    run = CatalogInputs(spark, root).image_run()
    got = run.location_outcomes(run.palettes()).filter(F.col("error").isNull())
    return got.select(
        "image_url", F.when(F.col("decodable"), F.col("palette")).otherwise(empty_palette()).alias("palette")
    )


def catalog_palettes(catalog: DataFrame, run, hot_threshold: int | None = None) -> DataFrame:
    """Palette per catalog row: ``[]`` for unreadable files and undecodable bytes, NULL for failed fetches."""
    per_loc = run.location_outcomes(run.palettes()).select(
        "image_url",
        F.when(F.col("decodable"), F.col("palette"))
        .when(F.col("error").isNull() | ~F.col("is_remote"), empty_palette())
        .alias("palette"),
    )
    from lumicat.plans.enrich import HOT_LOCATION_ROWS, join_per_location

    return join_per_location(catalog, per_loc, HOT_LOCATION_ROWS if hot_threshold is None else hot_threshold)


def palette_for_catalog(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return catalog_palettes(inputs.catalog(), inputs.image_run()).select("id", "image_url", "palette")


def _decodable_outputs(inputs: CatalogInputs, run=None, model=None) -> DataFrame:
    run = run or inputs.image_run()
    outputs = run.model_outputs(model or inputs.model())
    return run.location_outcomes(outputs).filter("decodable").select("content_sha256", "image_url", "features", "scores")


def feature_vector(spark: SparkSession, root: str) -> DataFrame:
    return _decodable_outputs(CatalogInputs(spark, root)).select("image_url", "features")


def class_scores(spark: SparkSession, root: str) -> DataFrame:
    return _decodable_outputs(CatalogInputs(spark, root)).select("image_url", "scores")


def features_and_labels(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    dictionary_df = inputs.dictionary()
    out = _decodable_outputs(inputs)
    return labels.with_top1(out, dictionary_df).select("image_url", "features", "node_id", "score", "tag")


def model_broadcast_inference(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Scores with the weights broadcast from the driver, or read from ``model_file`` on the workers."""
    inputs = CatalogInputs(spark, root)
    blob = QuadrantModel.default_weights().to_bytes()
    source = from_file(model_file) if model_file else ship_bytes(spark, blob)
    return _decodable_outputs(inputs, model=source).select("image_url", "features", "scores")


def array_columns_json(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    run = inputs.image_run()
    run.reduced(palettes=True, model=inputs.model())
    out = _decodable_outputs(inputs, run).join(run.palettes(), "content_sha256", "left")
    return out.select(
        "image_url",
        palette_json(F.coalesce("palette", empty_palette())).alias("palette_json"),
        features_json("features").alias("features_json"),
    )


def changed_files(catalog: DataFrame, file_store: DataFrame, since) -> DataFrame:
    """Distinct ids whose local file was modified strictly after ``since``."""
    ids = catalog.dropDuplicates(["id"]).filter(~F.coalesce(is_remote("image_url"), F.lit(False)))
    ids = ids.select("id", "image_url", file_uri("image_url").alias("path")).filter(F.col("path").isNotNull())
    files = file_store.select("path", "modified_at").filter(F.col("modified_at") > since)
    return ids.join(files, "path", "inner").select("id", "image_url", "path", "modified_at")


def reenrich_changed_files(spark: SparkSession, root: str, last_run: str = "2026-04-01T00:00:00+00:00") -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return changed_files(inputs.catalog(), inputs.file_store(), F.lit(last_run).cast("timestamp"))


def catalog_best_labels(spark: SparkSession, root: str) -> DataFrame:
    """The best label of every catalog row's image: ``id, product_name, category_name, node_id, tag, score``.

    Rows whose image cannot be scored keep NULL label columns.
    """
    inputs = CatalogInputs(spark, root)
    dictionary_df = inputs.dictionary()
    per_loc = labels.with_top1(_decodable_outputs(inputs), dictionary_df).select("image_url", "node_id", "tag", "score")
    from lumicat.plans.enrich import join_per_location

    return join_per_location(inputs.catalog(), per_loc).select("id", "product_name", "category_name", "node_id", "tag", "score")


def network_outputs(inputs: CatalogInputs, network: ModelSource) -> DataFrame:
    """Embedding and scores of every distinct decodable catalog image, by the caller's own network."""
    return _decodable_outputs(inputs, model=network).select("image_url", "features", "scores")


def search_catalog_by_picture(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` catalog images most similar to each stored picture that no catalog row names.

    Cosines are rounded to nine decimals before ranking, ties to the smaller location.
    """
    inputs = CatalogInputs(spark, root)
    known = distinct_locations(inputs.catalog())
    outside = inputs.file_store().select("path").join(known.select(file_uri("image_url").alias("path")), "path", "left_anti")
    run = inputs.image_run(known.select("image_url").unionByName(outside.select(F.col("path").alias("image_url"))))
    vectors = embedding_vectors(_decodable_outputs(inputs, run))
    pictures = outside.select(F.col("path").alias("image_url"))
    found = exact_top_k(vectors.join(pictures, "image_url", "left_anti"), k, queries=vectors.join(pictures, "image_url", "left_semi"), decimals=9)
    return found.select(F.col("image_url").alias("query_path"), "rank", F.col("neighbour_url").alias("image_url"), "cosine")


def palette_drift(inputs: CatalogInputs, stored: DataFrame) -> DataFrame:
    """Ids with a stored palette that differs from the one of their current image; only ids in both tables are computed."""
    kept = stored.select("id", "palette").distinct().select("id", parse_palette("palette").alias("stored_palette"))
    both = inputs.catalog().select("id", "image_url").dropDuplicates(["id"]).join(kept.select("id"), "id", "left_semi")
    fresh = catalog_palettes(both, inputs.image_run(both)).filter(F.col("palette").isNotNull())
    fresh = fresh.select("id", "image_url", F.col("palette").alias("fresh_palette"))
    differs = ~F.col("fresh_palette").eqNullSafe(F.col("stored_palette"))
    return fresh.join(kept.withColumnRenamed("id", "stored_id"), (F.col("id") == F.col("stored_id")) & differs, "left_semi")


def palette_drift_report(spark: SparkSession, root: str) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return palette_drift(inputs, inputs.tables.enriched_images)


def download_with_host_limit(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The plan of all requests for remote catalog images, at most ``limit`` a second for each host; bytes and errors are stored."""
    inputs = CatalogInputs(spark, root)
    remote = distinct_locations(inputs.catalog()).filter("is_remote")
    plan = paced(inputs.transport().requests(remote), limit)
    fetch(remote, inputs.transport()).write.parquet(new_run_dir(spark, "downloads"))
    return plan


def repair_catalog_images(spark: SparkSession, root: str) -> DataFrame:
    """The catalog with the largest working image of the same product in place of each missing or broken one."""
    from lumicat.plans.enrich import join_per_location

    inputs = CatalogInputs(spark, root)
    catalog, run = inputs.catalog(), inputs.image_run()
    usable = run.location_outcomes(run.reduced().select("content_sha256", "width", "height")).filter("decodable")
    usable = usable.select("image_url", (F.col("width").cast("long") * F.col("height")).alias("pixels"))
    images = catalog.select("product_id", "image_url").distinct().join(usable, "image_url")
    best = images.groupBy("product_id").agg(F.min(F.struct((-F.col("pixels")).alias("less"), "image_url")).alias("best"))
    rows = join_per_location(catalog, usable).join(best, "product_id", "left").withColumn("original_url", F.col("image_url"))
    image = F.when(F.col("pixels").isNotNull(), F.col("image_url")).otherwise(F.col("best.image_url"))
    return rows.withColumn("image_url", image).select(*catalog.columns, "original_url")
