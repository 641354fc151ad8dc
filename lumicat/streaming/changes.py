"""Keep enriched data current from the catalog change feed, read as a stream.

``stream_enrich`` keeps, in Spark's state store, the latest change of every
id (greatest ``changed_at``, ties to the greater ``change_id``), so resent
rows count once and late rows are never dropped: a late, older change simply
loses to the stored one. Each micro-batch delivers the ids whose state was
touched; inserted and updated ids are enriched, deleted ids become
tombstones, and the batch is written to a log as its own folder
(``batch=<id>``), replaced whole if the batch is replayed after a failure.
The micro-batch itself is first written under ``_incoming`` and read back,
so enrichment works on durable rows and never re-runs the stateful step.
:func:`publish` merges the log into the table for readers, with one row per live id,
as often as they need it, so no small batch rewrites a large table.

``stream_stage`` stages the remote images of inserted and updated rows as
they arrive, fetching only locations that are not staged yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.functions.locations import is_remote
from lumicat.plans.change_jobs import CHANGE_COLUMNS
from lumicat.plans.enrich import to_storage
from lumicat.plans.enrich_jobs import enriched_rows
from lumicat.plans.inputs import CatalogInputs
from lumicat.plans.staging_jobs import read_manifest, stage_remote, staged_view
from lumicat.sources.tables import replace_table, restore_table

OUTPUT_COLUMNS = ["id", *CHANGE_COLUMNS, "changed_at", "palette", "features", "image_labels", "image_error"]


def read_change_stream(
    spark: SparkSession, path: str, schema, files_per_trigger: int | None = None
) -> DataFrame:
    """The change feed as a stream of the Parquet files at ``path``: a folder in which they arrive, or one file."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # Streams take a single file only by a pattern; this one fits the path itself and nothing else.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def latest_per_id(changes: DataFrame) -> DataFrame:
    """Streaming aggregation: the latest change of each id (state kept per id)."""
    row = F.struct("op", "change_id", "changed_at", *CHANGE_COLUMNS)
    return changes.groupBy("id").agg(F.max_by(row, F.struct("changed_at", "change_id")).alias("c")).select("id", "c.*")


def stream_enrich(inputs: CatalogInputs, changes: DataFrame, log: str, checkpoint: str, available_now: bool = True):
    """Start the enrichment stream into the folder ``log``; returns the running ``StreamingQuery``."""
    spark = inputs.spark

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = f"{log.rstrip('/')}/_incoming/batch={batch_id}"
        batch.select("id", "op", "change_id", "changed_at", *CHANGE_COLUMNS).write.mode("overwrite").parquet(incoming)
        batch = spark.read.parquet(incoming)
        live = batch.filter(F.col("op") != "D")
        enriched = to_storage(enriched_rows(inputs, live.select("id", *CHANGE_COLUMNS)))
        enriched = enriched.select("id", "palette", "features", "image_labels", "image_error")
        rows = batch.join(enriched, "id", "left")
        rows.write.mode("overwrite").parquet(f"{log.rstrip('/')}/batch={batch_id}")

    writer = latest_per_id(changes).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_table(spark: SparkSession, log: str) -> DataFrame:
    """One row per id whose latest change is not a delete, from all written batches."""
    batches = spark.read.parquet(log)
    order = F.struct("changed_at", "change_id")
    cols = ["op", *CHANGE_COLUMNS, "changed_at", "palette", "features", "image_labels", "image_error"]
    latest = batches.groupBy("id").agg(F.max_by(F.struct(*cols), order).alias("r")).select("id", "r.*")
    return latest.filter(F.col("op") != "D").select(*OUTPUT_COLUMNS)


def publish(spark: SparkSession, log: str, table: str) -> DataFrame:
    """Bring ``table`` up to date with the log: changed ids replaced, deleted ids gone."""
    restore_table(spark, table)
    return replace_table(current_table(spark, log), table)


def stream_stage(inputs: CatalogInputs, changes: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Start staging remote images of inserted and updated rows; returns the ``StreamingQuery``."""
    spark = inputs.spark
    wanted = changes.filter(F.col("op").isin("I", "U") & F.col("image_url").isNotNull() & is_remote("image_url"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stage_remote(spark, batch.select("image_url"), inputs.transport(), folder)

    writer = wanted.select("image_url").writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staged_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged location: ``image_url, url_sha256, size_bytes, content, error``."""
    wanted = read_manifest(spark, folder).select("image_url").distinct().withColumn(
        "url_sha256", F.sha2(F.col("image_url"), 256)
    )
    return staged_view(spark, wanted, folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_enrich_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    from lumicat.session import new_run_dir

    inputs = CatalogInputs(spark, root)
    changes = read_change_stream(spark, f"{root}/image_changes.parquet", inputs.tables.image_changes.schema)
    base = new_run_dir(spark, "stream-enrich")
    _run(stream_enrich(inputs, changes, f"{base}/log", f"{base}/checkpoint"))
    return publish(spark, f"{base}/log", f"{base}/table")


def stream_stage_changed_images(spark: SparkSession, root: str) -> DataFrame:
    from lumicat.session import new_run_dir

    inputs = CatalogInputs(spark, root)
    changes = read_change_stream(spark, f"{root}/image_changes.parquet", inputs.tables.image_changes.schema)
    base = new_run_dir(spark, "stream-stage")
    _run(stream_stage(inputs, changes, f"{base}/stage", f"{base}/checkpoint"))
    return staged_table(spark, f"{base}/stage")
