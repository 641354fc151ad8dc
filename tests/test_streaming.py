"""The change-feed stream gives the batch result, whatever the batches and restarts."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from lumicat.plans.change_jobs import current_state
from lumicat.plans.inputs import CatalogInputs
from lumicat.session import new_run_dir
from lumicat.streaming import changes as sc

KEY = ["id", "image_url", "product_id", "product_name", "product_url", "category_name", "changed_at"]


def arrivals(feed, parts):
    return feed.withColumn("part", F.ntile(parts).over(Window.orderBy("ingested_at", "change_id")))


def test_stream_with_restart_equals_batch_state(spark, small):
    inputs = CatalogInputs(spark, small)
    feed = spark.read.parquet(f"{small}/image_changes.parquet")
    ordered = arrivals(feed, 4)
    folder = new_run_dir(spark, "test-feed")
    base = new_run_dir(spark, "test-stream")
    log, table, ckpt = f"{base}/log", f"{base}/table", f"{base}/ckpt"
    for parts in ((1, 2), (3, 4)):
        for p in parts:
            ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(folder)
        stream = sc.read_change_stream(spark, folder, feed.schema, files_per_trigger=1)
        sc._run(sc.stream_enrich(inputs, stream, log, ckpt))
        sc.publish(spark, log, table)
    got = spark.read.parquet(table)
    expected = current_state(feed)
    assert sorted(map(tuple, got.select(KEY).collect()), key=repr) == sorted(map(tuple, expected.select(KEY).collect()), key=repr)
    assert got.count() == got.select("id").distinct().count()


def test_stage_stream_fetches_each_location_once(spark, small):
    inputs = CatalogInputs(spark, small)
    feed = spark.read.parquet(f"{small}/image_changes.parquet")
    folder = new_run_dir(spark, "test-feed-stage")
    base = new_run_dir(spark, "test-stage-stream")
    ordered = arrivals(feed, 3)
    for p in (1, 2, 3):
        ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(folder)
        stream = sc.read_change_stream(spark, folder, feed.schema, files_per_trigger=1)
        sc._run(sc.stream_stage(inputs, stream, f"{base}/stage", f"{base}/ckpt"))
    got = sc.staged_table(spark, f"{base}/stage")
    manifest = spark.read.parquet(f"{base}/stage/_manifest")
    assert manifest.count() == manifest.select("image_url").distinct().count() == got.count()
    wanted = feed.filter(F.col("op").isin("I", "U") & F.col("image_url").rlike("^https?://")).select("image_url").distinct()
    assert got.count() == wanted.count()
