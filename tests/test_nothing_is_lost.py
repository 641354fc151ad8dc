"""Rows and bytes that an interrupted, oversized or oddly named input must not lose. All inputs are made up for the tests."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from lumicat.operators.fetch import HttpTransport, fetch, scan_file_store
from lumicat.plans.enrich import join_per_location
from lumicat.plans.staging_jobs import stage_remote
from lumicat.session import new_run_dir
from lumicat.sources.catalog_db import read_query_text
from lumicat.streaming.changes import read_change_stream


def answering():
    """An opener, shipped to tasks by value, whose every body has 300,000 bytes."""
    return lambda url, headers, timeout, max_bytes: (200, None, b"x" * min(300_000, max_bytes + 1))


@pytest.mark.parametrize("parts", [1, 4])
def test_a_feed_streams_from_a_file_and_from_a_folder(spark, tmp_path, parts):
    spark.range(100).repartition(parts).write.parquet(f"{tmp_path}/feed.parquet")
    path = f"{tmp_path}/feed.parquet"
    if parts == 1:
        path = next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet"))
    query = read_change_stream(spark, path, spark.range(1).schema).writeStream.format("memory").queryName(f"feed{parts}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"feed{parts}").count() == 100


def test_an_oversized_download_is_an_error_and_no_cut_body_passes(spark):
    rows = spark.createDataFrame([("http://a.example/1",)], "image_url string")
    transport = HttpTransport(opener=answering())
    assert fetch(rows, transport, 200_000).first().error == "too_large"
    assert len(fetch(rows, transport, 1_000_000).first().content) == 300_000


def test_a_body_written_before_a_stop_is_recorded_by_the_next_run(spark):
    folder = new_run_dir(spark, "test-stopped")
    urls = ["http://a.example/1", "http://a.example/2"]
    key = hashlib.sha256(urls[0].encode()).hexdigest()
    local = folder.removeprefix("file:")
    os.makedirs(f"{local}/{key[:2]}")
    with open(f"{local}/{key[:2]}/{key}", "wb") as out:
        out.write(b"written")
    stage_remote(spark, spark.createDataFrame([(u,) for u in urls], "image_url string"), HttpTransport(opener=answering()), folder, 1_000_000)
    manifest = {r.image_url: r.size_bytes for r in spark.read.parquet(f"{folder}/_manifest").collect()}
    assert manifest == {urls[0]: 7, urls[1]: 300_000}


def test_files_with_leading_underscore_or_dot_are_read(spark, tmp_path):
    (tmp_path / "_sub").mkdir()
    names = ["_a.png", ".b.png", "c d.png", "_sub/_e.png"]
    for name in names:
        (tmp_path / name).write_bytes(name.encode())
    found = {r.path: (bytes(r.content), r.size_bytes) for r in scan_file_store(spark, str(tmp_path)).collect()}
    assert found == {f"file:{tmp_path}/{n}": (n.encode(), len(n)) for n in names}


def test_rows_without_location_skip_the_shuffle_and_stay(spark):
    rows = spark.range(100).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("u"), F.col("id") % 5)).alias("image_url"))
    results = spark.createDataFrame([("u1", 1), ("u2", 2)], "image_url string, value int")
    want = {(k, {1: 1, 2: 2}.get(k % 5) if k % 3 else None) for k in range(100)}
    for threshold in (1, 1_000):
        assert {(r.id, r.value) for r in join_per_location(rows, results, threshold).collect()} == want


def test_a_folder_of_query_files_is_refused(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.sql").write_text("select 1")
    with pytest.raises(ValueError, match="more than one"):
        read_query_text(spark, str(tmp_path))
