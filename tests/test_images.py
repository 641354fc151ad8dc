"""Decoding, palettes and the stand-in model on images built by the tests and on the tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from images import png, solid
from lumicat.operators.fetch import TableTransport
from lumicat.plans import image_jobs
from lumicat.plans.images import ImageRun
from lumicat.session import small_batches
from png_reference import quadrant_model, read_png, rgb_of

RESPONSES = "url string, status int, content_type string, location string, body binary, served_at timestamp"


def stripes():
    px = np.zeros((8, 8), dtype=np.uint8)
    for x in range(8):
        px[:, x] = 32 * x
    return px


def quarter_split():
    px = solid(4, 4, (255, 0, 0))
    px[3, :] = (0, 0, 255)
    return px


def halves():
    px = solid(2, 2, (200, 100, 50))
    px[1, :] = (203, 103, 53)
    return px


def transparent():
    px = np.zeros((4, 4, 4), dtype=np.uint8)
    px[:, :, 0] = 200
    return px


CASES = {
    "solid": (png(solid(4, 4, (200, 100, 50))), [[200, 100, 50]]),
    "quarters": (png(quarter_split()), [[255, 0, 0], [0, 0, 255]]),
    "halves": (png(halves(), filter_type=1), [[201, 101, 51]]),
    "grey": (png(np.full((3, 5), 100, dtype=np.uint8)), [[100, 100, 100]]),
    "stripes": (png(stripes(), filter_type=2), [[80] * 3, [208] * 3, [0] * 3, [32] * 3, [128] * 3, [160] * 3]),
    "white": (png(solid(4, 4, (255, 255, 255))), []),
    "transparent": (png(transparent()), []),
    # Made-up broken bytes: a PNG cut short, and text that is not an image.
    "corrupt": (png(solid(4, 4, (10, 20, 30)))[:-20], []),
    "garbage": (b"<html>not an image</html>", []),
    "empty": (b"", []),
}


@pytest.fixture(scope="module")
def built(spark):
    rows = [(i, f"/imgs/{name}.png") for i, name in enumerate(CASES)]
    rows += [(100, "/imgs/missing.png"), (101, None), (102, "/imgs/solid.png")]
    catalog = spark.createDataFrame(rows, "id bigint, image_url string")
    store = spark.createDataFrame(
        [(f"file:/imgs/{name}.png", body) for name, (body, _) in CASES.items()], "path string, content binary"
    )
    transport = TableTransport(spark.createDataFrame([], RESPONSES))
    return catalog, ImageRun(spark, catalog, transport, store)


def test_hand_worked_palettes(built):
    catalog, run = built
    got = {r.image_url: r.palette for r in image_jobs.catalog_palettes(catalog, run).collect()}
    for name, (_, expected) in CASES.items():
        assert got[f"/imgs/{name}.png"] == expected, name
    assert got["/imgs/missing.png"] == []
    assert got[None] is None


def test_row_count_kept_and_errors(built):
    catalog, run = built
    out = image_jobs.catalog_palettes(catalog, run)
    assert out.count() == catalog.count()
    errors = {r.image_url: r.image_error for r in run.location_outcomes().collect()}
    assert errors["/imgs/missing.png"] == "missing_file"
    assert errors["/imgs/empty.png"] == "empty_file"
    assert errors["/imgs/corrupt.png"] == "undecodable"
    assert errors["/imgs/garbage.png"] == "undecodable"
    assert errors["/imgs/solid.png"] is None


def test_images_are_read_in_bounded_listings_and_stored_once(spark, small, tmp_path):
    from lumicat.plans.inputs import CatalogInputs

    inputs = CatalogInputs(spark, small)
    catalog, transport, files = inputs.catalog(), inputs.transport(), inputs.file_store()
    store = str(tmp_path / "store")
    first = ImageRun(spark, catalog, transport, files, store=store, files_per_listing=10, reader=None)
    whole = sorted(map(tuple, first.palettes().collect()))
    groups = first.listings()
    assert len(groups) > 2 and all(len(g) < len(sum(groups, [])) for g in groups)
    times = {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*") if p.is_file()}
    again = ImageRun(spark, catalog, transport, files, store=store, reader=None)
    assert sorted(map(tuple, again.palettes().collect())) == whole
    assert times == {p: p.stat().st_mtime_ns for p in (tmp_path / "store").rglob("*") if p.is_file()}


def test_decode_features_scores_match_plain_reader(spark, small):
    got = {r.image_url: r for r in image_jobs.image_fetch_http(spark, small).collect()}
    got.update({r.image_url: r for r in image_jobs.image_read_files(spark, small).collect()})
    decoded = {r.image_url: r for r in image_jobs.image_decode(spark, small).collect()}
    feats = {r.image_url: r.features for r in image_jobs.feature_vector(spark, small).collect()}
    scores = {r.image_url: r.scores for r in image_jobs.class_scores(spark, small).collect()}
    checked = 0
    for url, r in got.items():
        if r.error is not None:
            assert url not in decoded
            continue
        img = read_png(bytes(r.content))
        if img is None:
            assert decoded[url].decodable is False and url not in feats
            continue
        h, w, ch, px = img
        rgb, _ = rgb_of(h, w, ch, px)
        d = decoded[url]
        assert (d.decodable, d.width, d.height) == (True, w, h)
        assert (d.sum_r, d.sum_g, d.sum_b) == tuple(int(rgb[:, :, c].sum()) for c in range(3))
        f, s = quadrant_model(rgb)
        assert list(np.float32(feats[url])) == f
        assert list(np.float32(scores[url])) == s
        checked += 1
    assert checked > 20


def test_results_do_not_depend_on_partitioning(spark, small):
    from lumicat.plans.inputs import CatalogInputs

    inputs = CatalogInputs(spark, small)
    a = image_jobs.catalog_palettes(inputs.catalog(), inputs.image_run()).select("id", "image_url", "palette")
    shuffled = inputs.catalog().repartition(13, "id")
    b = image_jobs.catalog_palettes(shuffled, inputs.image_run(shuffled)).select("id", "image_url", "palette")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_python_gets_few_images_at_once(spark):
    """Also when the session's own batches are large, as they are by default."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = lambda frames: (frame[:1].assign(id=len(frame)) for frame in frames)
    try:
        spark.conf.set(name, "10000")
        with small_batches(spark):
            assert max(r.id for r in spark.range(3000, numPartitions=1).mapInPandas(sizes, "id long").collect()) <= 256
        assert spark.conf.get(name) == "10000"
    finally:
        spark.conf.set(name, before)
