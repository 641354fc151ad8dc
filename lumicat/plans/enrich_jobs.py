"""Enrichment jobs: typed enrichment, save as JSON text, per-column jobs, image folders,
resuming a stopped run, and bringing the stored table in line with changes or the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.functions.ranking import top_classes
from lumicat.functions.storage_json import palette_json
from lumicat.operators import labels
from lumicat.operators.fetch import scan_file_store
from lumicat.operators.inference import ModelSource, QuadrantModel, ship_bytes
from lumicat.plans import change_jobs
from lumicat.plans.enrich import ALL_COLUMNS, append_rows, empty_palette, enrich, join_per_location, location_results, to_storage
from lumicat.plans.enriched_jobs import CATALOG_COLUMNS, STORED_COLUMNS, from_storage
from lumicat.plans.image_jobs import catalog_palettes
from lumicat.plans.images import FolderRun
from lumicat.plans.inputs import CatalogInputs
from lumicat.session import new_run_dir
from lumicat.sources import catalog_db, label_files
from lumicat.sources.tables import replace_table, restore_table


def enriched_rows(inputs: CatalogInputs, catalog: DataFrame, columns=ALL_COLUMNS, on_error: str = "null", file_palettes: bool = False) -> DataFrame:
    """Typed enrichment of ``catalog``; the label dictionary is checked before any scoring.

    With ``file_palettes``, local files that are missing or empty have an empty palette, not NULL.
    """
    columns = tuple(columns)
    dictionary_df = inputs.dictionary() if "image_labels" in columns else None
    needs_model = "features" in columns or "image_labels" in columns
    run = inputs.image_run(catalog)
    return enrich(catalog, run, inputs.model() if needs_model else None, dictionary_df, columns, on_error, file_palettes=file_palettes)


def enrich_catalog(spark: SparkSession, root: str, columns=ALL_COLUMNS) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return enriched_rows(inputs, inputs.catalog(), columns, file_palettes=True)


def save_enriched(inputs: CatalogInputs, catalog: DataFrame, target: str, columns=ALL_COLUMNS) -> DataFrame:
    """Enrich, encode as JSON text and append to ``target``; returns the target table."""
    return append_rows(to_storage(enriched_rows(inputs, catalog, columns)), target)


def enrich_and_save_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return save_enriched(inputs, inputs.catalog(), target or new_run_dir(spark, "enriched"))


def enrich_catalog_features_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    out = to_storage(enriched_rows(inputs, inputs.catalog(), ("features",))).drop("image_error")
    return append_rows(out, target or new_run_dir(spark, "enriched-features"))


def enrich_catalog_labels_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    out = to_storage(enriched_rows(inputs, inputs.catalog(), ("image_labels",))).drop("image_error")
    return append_rows(out, target or new_run_dir(spark, "enriched-labels"))


def enrich_catalog_palette_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Palette only: unreadable local files and undecodable bytes give ``[]``, failed fetches NULL."""
    inputs = CatalogInputs(spark, root)
    catalog = inputs.catalog()
    out = catalog_palettes(catalog, inputs.image_run(catalog)).withColumn("palette", palette_json("palette"))
    return append_rows(out.select(*catalog.columns, "palette"), target or new_run_dir(spark, "enriched-palette"))


def enrich_query_to_table(
    inputs: CatalogInputs, query_path: str, target: str, mode: str = "append", connection: str | None = None, **database
) -> DataFrame:
    """Load the catalog by the query in a file, enrich it, save it to the table ``target`` and read that back, typed.

    With ``connection`` the query and the table are those of a JDBC database
    (``database``: ``driver``, ``properties``), else of the session and a Parquet folder.
    """
    catalog = catalog_db.read_query(inputs.spark, query_path, connection, **database)
    rows = to_storage(enriched_rows(inputs, catalog, file_palettes=True)).drop("image_error")
    return from_storage(catalog_db.write_and_read(rows, target, mode, connection, **database))


def catalog_top_labels(inputs: CatalogInputs, catalog: DataFrame, k: int = 1) -> DataFrame:
    """Every catalog row with ``image_labels``, the ``k`` best ``{score, tag}`` of its image, best first."""
    dictionary_df = inputs.dictionary()
    top = top_classes("scores", k)
    run = inputs.image_run(catalog)
    scored = run.model_outputs(inputs.model()).select("content_sha256", top.alias("top"))
    ranked = labels.with_ranked(scored, dictionary_df).groupBy("content_sha256").agg(
        F.array_sort(F.collect_list(F.struct("rank", "score", "tag"))).alias("ranked")
    )
    in_order = F.transform("ranked", lambda c: F.struct(c["score"].alias("score"), c["tag"].alias("tag")))
    lists = ranked.select("content_sha256", in_order.alias("image_labels"))
    located = run.location_outcomes(lists).filter("decodable").select("image_url", "image_labels")
    base = catalog.drop("image_labels")
    return join_per_location(base, located).select(*base.columns, "image_labels")


def enrich_catalog_topk_labels(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    inputs = CatalogInputs(spark, root)
    return catalog_top_labels(inputs, inputs.catalog(), k)


def enrich_folder(spark: SparkSession, folder: str, class_map_file: str, label_text_file: str, model: ModelSource | None = None) -> DataFrame:
    """Palette, embedding, best label and error of every image file in a folder tree, labelled from files on disk."""
    class_map = label_files.class_map(label_files.read_lines(spark, class_map_file))
    dictionary_df = labels.dictionary(class_map, label_files.label_text(label_files.read_lines(spark, label_text_file)))
    run = FolderRun(spark, scan_file_store(spark, folder))
    model = model or ship_bytes(spark, QuadrantModel.default_weights().to_bytes())
    return location_results(run, model, dictionary_df).select(
        F.col("image_url").alias("path"),
        F.coalesce("palette", empty_palette()).alias("palette"),
        "features",
        "image_labels",
        F.col("image_error").alias("error"),
    )


def resume_enrichment(inputs: CatalogInputs, catalog: DataFrame, target: str, rows_per_append: int = 10_000_000) -> DataFrame:
    """Enrich and append only ids the target does not hold yet; returns the appended rows.

    Rows are appended in parts of about ``rows_per_append``, each image's rows in
    one part. A run that stops keeps its finished parts: the next one goes on
    with the ids that are still missing, and a finished rerun appends nothing.
    """
    spark = inputs.spark
    columns = [*catalog.columns, *ALL_COLUMNS, "image_error"]
    stored_ids = spark.read.parquet(target).select("id").distinct()
    todo_path = new_run_dir(spark, "resume-todo")
    catalog.dropDuplicates(["id"]).join(stored_ids, "id", "left_anti").select(*catalog.columns).write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    parts = -(-todo.count() // rows_per_append)
    if not parts:
        return todo.select("*", *[F.lit(None).cast("string").alias(c) for c in columns[len(catalog.columns) :]])
    for part in range(parts):
        save_enriched(inputs, todo.filter(F.pmod(F.xxhash64("image_url"), F.lit(parts)) == part), target)
    table = spark.read.option("mergeSchema", "true").parquet(target)
    return table.join(todo.select("id"), "id", "left_semi").select(*columns)


def upsert_changes(inputs: CatalogInputs, changes: DataFrame, target: str) -> DataFrame:
    """Merge a change feed into the stored table at ``target`` by id; returns the merged table.

    Ids whose latest change is a delete lose all rows; inserted or updated ids
    get exactly one freshly enriched row; other ids keep their rows as stored.
    Only changed ids are enriched.
    """
    spark = inputs.spark
    restore_table(spark, target)
    latest = change_jobs.latest_changes(changes)
    stored = spark.read.option("mergeSchema", "true").parquet(target).select(*STORED_COLUMNS)
    kept = stored.join(latest.select("id"), "id", "left_anti")
    fresh_src = latest.filter(F.col("op") != "D").select(*CATALOG_COLUMNS)
    fresh = to_storage(enriched_rows(inputs, fresh_src)).select(*STORED_COLUMNS)
    return replace_table(kept.unionByName(fresh), target)


def sync_with_catalog(inputs: CatalogInputs, catalog: DataFrame, target: str) -> DataFrame:
    """Bring the stored table at ``target`` in line with the catalog; returns the new table.

    Ids with a stored row for their current location keep those rows' results
    and take the catalog's other columns; all other catalog ids are enriched,
    and ids that the catalog lacks go. A second run changes nothing.
    """
    spark = inputs.spark
    restore_table(spark, target)
    today = catalog.dropDuplicates(["id"]).select(*CATALOG_COLUMNS)
    stored = spark.read.option("mergeSchema", "true").parquet(target).select(
        F.col("id").alias("stored_id"), F.col("image_url").alias("stored_url"), *ALL_COLUMNS
    )
    same = (F.col("id") == F.col("stored_id")) & F.col("image_url").eqNullSafe(F.col("stored_url"))
    kept = today.join(stored, same).select(*STORED_COLUMNS).distinct()
    todo = today.join(stored, same, "left_anti")
    fresh = to_storage(enriched_rows(inputs, todo, file_palettes=True)).select(*STORED_COLUMNS)
    return replace_table(kept.unionByName(fresh), target)
