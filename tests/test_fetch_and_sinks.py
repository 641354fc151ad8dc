"""Transports, routing, staging and save modes."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lumicat.functions.locations import is_remote
from lumicat.operators.fetch import HttpTransport, TableTransport, fetch
from lumicat.plans.staging_jobs import stage_remote
from lumicat.session import new_run_dir
from lumicat.sources import catalog_db

RESPONSES = "url string, status int, content_type string, location string, body binary, served_at timestamp"


def test_routing_is_case_sensitive(spark):
    df = spark.createDataFrame([(u,) for u in ["http://a", "https://a", "HTTP://a", "ftp://a", "/a", " https://a", ""]], "u string")
    got = {r.u: r.r for r in df.select("u", is_remote("u").alias("r")).collect()}
    assert [u for u, r in got.items() if r] == ["http://a", "https://a"]


def responses(spark):
    rows = [
        ("http://h/ok", 200, None, None, b"\x89PNGdata"),
        ("http://h/r1", 301, None, "http://h/r2", b"<html>"),
        ("http://h/r2", 302, None, "http://h/ok", None),
        ("http://h/404", 404, None, None, b"<html>missing</html>"),
        ("http://h/empty", 200, None, None, b""),
        ("http://h/big", 200, None, None, b"x" * 200),
        ("http://h/lost", 301, None, "http://h/nowhere", None),
    ]
    rows += [(f"http://h/loop{i}", 301, None, f"http://h/loop{i + 1}", None) for i in range(8)]
    return spark.createDataFrame([(*r, None) for r in rows], RESPONSES)


def test_table_transport_errors_and_redirects(spark):
    urls = ["http://h/ok", "http://h/r1", "http://h/404", "http://h/empty", "http://h/big", "http://h/lost", "http://h/loop0", "http://h/none", "http://h/ok"]
    locs = spark.createDataFrame([(u,) for u in urls], "image_url string")
    got = {r.image_url: r for r in fetch(locs, TableTransport(responses(spark)), max_bytes=100).collect()}
    assert len(got) == 8
    assert got["http://h/ok"].error is None and got["http://h/ok"].content == b"\x89PNGdata"
    assert (got["http://h/r1"].error, got["http://h/r1"].hops, got["http://h/r1"].final_url) == (None, 2, "http://h/ok")
    assert got["http://h/404"].error == "http_404" and got["http://h/404"].content is None
    assert got["http://h/empty"].error == "empty_body"
    assert got["http://h/big"].error == "too_large"
    assert got["http://h/lost"].error == "no_response" and got["http://h/lost"].status is None
    loop = got["http://h/loop0"]
    assert (loop.error, loop.hops, loop.final_url, loop.status) == ("too_many_redirects", 5, "http://h/loop5", 301)
    assert got["http://h/none"].error == "no_response"


def test_http_transport_with_injected_opener(spark):
    calls = []

    def opener(url, headers, timeout, max_bytes):
        calls.append((url, headers["User-Agent"]))
        if url.endswith("/slow"):
            raise TimeoutError("made-up timeout for the test")
        if url.endswith("/moved"):
            return 302, "/ok", b""
        if url.endswith("/ok"):
            return 200, None, b"body"[: max_bytes + 1]
        return 404, None, b"nope"

    transport = HttpTransport(user_agent="test-agent/1", retries=1, backoff=0.0, opener=opener, partitions=2)
    for url, expected in [("http://x/moved", ("http://x/ok", 1, 200, b"body")), ("http://x/slow", ("http://x/slow", 0, None, None))]:
        assert transport._fetch_one(url)[:3] == expected[:3]
    assert all(agent == "test-agent/1" for _, agent in calls)
    assert sum(1 for u, _ in calls if u.endswith("/slow")) == 2
    locs = spark.createDataFrame([("http://x/moved",), ("http://x/gone",)], "image_url string")
    got = {r.image_url: r.error for r in fetch(locs, transport).collect()}
    assert got == {"http://x/moved": None, "http://x/gone": "http_404"}


def test_stage_remote_skips_staged_locations_on_rerun(spark):
    folder = new_run_dir(spark, "test-stage")
    transport = TableTransport(responses(spark))
    first = spark.createDataFrame([("http://h/ok",), ("http://h/404",)], "image_url string")
    a = {r.image_url: r for r in stage_remote(spark, first, transport, folder).collect()}
    assert a["http://h/ok"].url_sha256 == hashlib.sha256(b"http://h/ok").hexdigest()
    assert a["http://h/ok"].content == b"\x89PNGdata" and a["http://h/404"].error == "http_404"
    both = spark.createDataFrame([("http://h/ok",), ("http://h/404",), ("http://h/r1",)], "image_url string")
    b = {r.image_url: r for r in stage_remote(spark, both, transport, folder).collect()}
    assert set(b) == {"http://h/ok", "http://h/404", "http://h/r1"}
    manifest = spark.read.parquet(folder + "/_manifest")
    assert manifest.count() == 3
    assert b["http://h/r1"].size_bytes == len(b"\x89PNGdata")


def test_save_modes(spark, small):
    rows = spark.read.parquet(f"{small}/product_images.parquet").limit(3)
    target = new_run_dir(spark, "test-sink")
    counts = []
    for mode in ["append", "append", "ignore", "overwrite"]:
        counts.append(catalog_db.write_and_read(rows, target, mode).count())
    assert counts == [3, 6, 6, 3]
    with pytest.raises(Exception):
        catalog_db.write_table(rows, target, "error")
    back = catalog_db.read_table(spark, target)
    assert dict(back.dtypes)["price"] == "decimal(12,2)" and dict(back.dtypes)["updated_at"] == "timestamp"
    assert catalog_db.jdbc_url("postgresql://db/x") == "jdbc:postgresql://db/x"
    assert catalog_db.jdbc_url("jdbc:postgresql://db/x") == "jdbc:postgresql://db/x"


def test_query_file_is_trimmed_and_run(spark, small):
    spark.read.parquet(f"{small}/product_images.parquet").createOrReplaceTempView("catalog_src")
    folder = new_run_dir(spark, "test-query")
    spark.createDataFrame([("SELECT id, image_url FROM catalog_src WHERE id < 0\n  \t",)], "value string").coalesce(1).write.text(folder)
    out = catalog_db.read_query(spark, folder, partition_column="id", lower_bound=0, upper_bound=10, num_partitions=2)
    assert out.count() == 0 and out.columns == ["id", "image_url"]


def test_clean_and_quarantine_tables(spark, small):
    from lumicat.plans.catalog_jobs import split_valid_rows
    from lumicat.plans.score_jobs import quarantine_scores

    catalog = spark.read.parquet(f"{small}/product_images.parquet")
    clean, bad = new_run_dir(spark, "test-clean"), new_run_dir(spark, "test-quarantine")
    checked = split_valid_rows(catalog, clean, bad)
    assert spark.read.parquet(clean).count() + spark.read.parquet(bad).count() == catalog.count()
    assert spark.read.parquet(clean).columns == catalog.columns
    assert spark.read.parquet(bad).filter(F.col("reason").isNull()).count() == 0
    scores = spark.read.parquet(f"{small}/image_scores.parquet").distinct()
    q = new_run_dir(spark, "test-score-quarantine")
    rows = quarantine_scores(scores, q)
    assert spark.read.parquet(q).count() == rows.filter(F.col("problem").isNotNull()).count()


def test_tasks_list_and_read_staged_files(spark, tmp_path):
    from lumicat.operators.staging import staged_files, with_staged_content

    assert staged_files(spark, str(tmp_path / "none")).count() == 0
    for name in ("00aa", "ffbb", "ff.cc"):
        (tmp_path / name[:2]).mkdir(exist_ok=True)
        (tmp_path / name[:2] / name).write_bytes(name.encode())
    (tmp_path / "ff" / ".ffdd.tmp").write_bytes(b"cut short")
    found = staged_files(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {("00aa", 4), ("ffbb", 4), ("ff.cc", 5)} and not found.inputFiles()
    rows = spark.createDataFrame([("00aa",), ("ffbb",), ("0000",)], "key string")
    assert {(r.key, r.content and bytes(r.content)) for r in with_staged_content(rows, str(tmp_path), "key").collect()} == {("00aa", b"00aa"), ("ffbb", b"ffbb"), ("0000", None)}
