"""Model shipping, once-per-worker loading, enrichment laws and storage round trips."""

import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumicat.functions.storage_json import parse_features, parse_label, parse_palette
from lumicat.operators.inference import QuadrantModel, from_file, infer, ship_bytes
from lumicat.plans import enrich_jobs
from lumicat.plans.inputs import CatalogInputs
from lumicat.session import new_run_dir


def test_file_and_broadcast_models_agree_and_differ_from_other_model(spark, small, tmp_path):
    run = CatalogInputs(spark, small).image_run()
    blob = QuadrantModel.default_weights().to_bytes()
    path = tmp_path / "model.npz"
    path.write_bytes(blob)
    a = {r.content_sha256: (list(r.features), list(r.scores)) for r in infer(run.decoded(), ship_bytes(spark, blob)).collect()}
    b = {r.content_sha256: (list(r.features), list(r.scores)) for r in infer(run.decoded(), from_file(str(path))).collect()}
    assert a == b and len(a) > 20
    fresh = QuadrantModel(QuadrantModel.default_weights().coefficients, modulus=89).to_bytes()
    counter = spark.sparkContext.accumulator(0)
    images = run.decoded().repartition(4)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    try:
        n = len(infer(images, ship_bytes(spark, fresh), counter).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert n > 16 and 1 <= counter.value <= 4
    other = QuadrantModel(QuadrantModel.default_weights().coefficients, modulus=97).to_bytes()
    c = {r.content_sha256: list(r.scores) for r in infer(run.decoded(), ship_bytes(spark, other)).collect()}
    assert any(c[k] != a[k][1] for k in a)


def test_enrichment_keeps_rows_and_columns(spark, small):
    inputs = CatalogInputs(spark, small)
    catalog = inputs.catalog()
    out = enrich_jobs.enriched_rows(inputs, catalog)
    assert out.count() == catalog.count()
    assert out.columns[:8] == catalog.columns
    rows = out.collect()
    nulls = [r for r in rows if r.image_url is None]
    assert nulls and all(r.palette is None and r.image_error is None for r in nulls)
    bad = [r for r in rows if r.image_error == "undecodable"]
    assert all(r.palette == [] and r.features is None and r.image_labels is None for r in bad)
    ok = [r for r in rows if r.image_url is not None and r.image_error is None]
    assert ok and all(len(r.features) == 12 and r.image_labels is not None for r in ok)


def test_saving_twice_appends_twice_and_reads_back(spark, small):
    inputs = CatalogInputs(spark, small)
    target = new_run_dir(spark, "test-save")
    catalog = inputs.catalog().limit(40)
    first = enrich_jobs.save_enriched(inputs, catalog, target).count()
    second = enrich_jobs.save_enriched(inputs, catalog, target).count()
    assert second == 2 * first
    stored = spark.read.parquet(target)
    back = stored.select(parse_palette("palette").alias("p"), parse_features("features").alias("f"), parse_label("image_labels").alias("l"), "palette", "features", "image_labels")
    for r in back.collect():
        if r.palette is not None:
            assert r.p == json.loads(r.palette)
        if r.features is not None:
            assert [np.float32(x) for x in json.loads(r.features)] == [np.float32(x) for x in r.f]
        if r.image_labels is not None:
            obj = json.loads(r.image_labels)
            assert np.float32(float(obj["score"])) == np.float32(r.l.score) and obj["tag"] == r.l.tag


def test_resume_appends_only_missing_ids(spark, small):
    inputs = CatalogInputs(spark, small)
    target = new_run_dir(spark, "test-resume")
    catalog = inputs.catalog()
    enrich_jobs.save_enriched(inputs, catalog.filter("id % 2 = 0"), target)
    added = enrich_jobs.resume_enrichment(inputs, catalog, target)
    stored = spark.read.option("mergeSchema", "true").parquet(target)
    assert stored.select("id").distinct().count() == catalog.select("id").distinct().count()
    assert added.select("id").distinct().count() == added.count()
    again = enrich_jobs.resume_enrichment(inputs, catalog, target)
    assert again.count() == 0


def test_readback_of_malformed_text(spark):
    rows = [
        ("[[1, 2, 3], [4, 5, 6]]", "[0.25, NaN, 1.5]", '{"tag": "mug", "score": "nan"}'),
        ("[[1, 2]]", "[0.25, 1.", '{"score": "0.5"'),
        ("[]", "[]", '{"score": "0.125", "tag": ""}'),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "p string, f string, l string")
    got = df.select(parse_palette("p").alias("p"), parse_features("f").alias("f"), parse_label("l").alias("l")).collect()
    assert got[0].p == [[1, 2, 3], [4, 5, 6]] and np.isnan(got[0].f[1]) and np.isnan(got[0].l.score) and got[0].l.tag == "mug"
    assert got[1].p is None and got[1].f is None and got[1].l is None
    assert got[2].p == [] and got[2].f == [] and (got[2].l.score, got[2].l.tag) == (0.125, "")
    assert got[3].p is None and got[3].f is None and got[3].l is None


@pytest.fixture(scope="module")
def odd_files(spark, small, tmp_path_factory):
    """The small tables with a catalog of three local files: one missing, one empty, one good."""
    root = tmp_path_factory.mktemp("odd-files")
    for table in os.listdir(small):
        if table not in ("product_images.parquet", "image_files.parquet"):
            (root / table).symlink_to(os.path.join(small, table))
    files = spark.read.parquet(f"{small}/image_files.parquet")
    good = files.filter("size_bytes > 60").orderBy("path").limit(5).union(files.orderBy("path").limit(1).withColumn("path", F.lit("file:/made-up/empty.png")).withColumn("content", F.lit(b"")))
    good.write.parquet(f"{root}/image_files.parquet")
    path = good.orderBy(F.desc("size_bytes"), "path").first().path.removeprefix("file:")
    rows = [(1, "/made-up/missing.png"), (2, "/made-up/empty.png"), (3, path)]
    catalog = spark.read.parquet(f"{small}/product_images.parquet").limit(1).drop("id", "image_url")
    spark.createDataFrame(rows, "id long, image_url string").crossJoin(catalog).write.parquet(f"{root}/product_images.parquet")
    return str(root)


def test_palettes_of_local_files_without_bytes(spark, odd_files, tmp_path):
    """Empty where enrichment is typed, goes to a database or follows the catalog; NULL in appended rows."""
    typed = {r.id: r for r in enrich_jobs.enrich_catalog(spark, odd_files).collect()}
    assert [typed[i].image_error for i in (1, 2)] == ["missing_file", "empty_file"]
    assert typed[1].palette == typed[2].palette == [] and typed[1].features is None and typed[2].image_labels is None
    appended = {r.id: r.palette for r in enrich_jobs.enrich_and_save_catalog(spark, odd_files).collect()}
    assert appended[1] is None and appended[2] is None

    inputs = CatalogInputs(spark, odd_files)
    columns = ["id", "image_url", "product_id", "product_name", "product_url", "category_name"]
    inputs.catalog().createOrReplaceTempView("catalog_with_odd_files")
    query = tmp_path / "catalog.sql"
    query.write_text(f"SELECT {', '.join(columns)} FROM catalog_with_odd_files")
    saved = {r.id: r.palette for r in enrich_jobs.enrich_query_to_table(inputs, str(query), str(tmp_path / "saved")).collect()}
    target = str(tmp_path / "synced")
    none = inputs.catalog().select(*columns, *[F.lit(None).cast("string").alias(c) for c in enrich_jobs.ALL_COLUMNS]).limit(0)
    none.write.parquet(target)
    synced = {r.id: r.palette for r in enrich_jobs.sync_with_catalog(inputs, inputs.catalog(), target).collect()}
    assert saved[1] == saved[2] == [] and synced[1] == synced[2] == "[]"
    assert saved[3] == typed[3].palette
