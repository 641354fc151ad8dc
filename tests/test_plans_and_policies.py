"""Plan shape and error policies of the enrichment."""

import pytest
from pyspark.sql import functions as F

from images import png, solid
from lumicat.operators import labels
from lumicat.operators.fetch import HttpTransport, TableTransport, fetch
from lumicat.operators.inference import QuadrantModel, infer, ship_bytes
from lumicat.plans import enrich
from lumicat.plans.images import ImageRun

RESPONSES = "url string, status int, content_type string, location string, body binary, served_at timestamp"


def small_run(spark, with_broken=True):
    rows = [(1, "/i/a.png"), (2, "/i/a.png"), (3, "/i/b.png"), (4, None)]
    files = [("file:/i/a.png", png(solid(4, 4, (10, 200, 30)))), ("file:/i/b.png", b"made-up broken bytes" if with_broken else png(solid(2, 2, (1, 2, 3))))]
    catalog = spark.createDataFrame(rows, "id bigint, image_url string")
    store = spark.createDataFrame(files, "path string, content binary")
    return catalog, ImageRun(spark, catalog, TableTransport(spark.createDataFrame([], RESPONSES)), store)


def dictionary(spark):
    return spark.createDataFrame([(c, f"class {c}") for c in range(0, 256, 2)], "node_id int, tag string")


def test_each_distinct_location_is_requested_once(spark):
    def opener(url, headers, timeout, max_bytes):
        return 200, None, url.encode()

    transport = HttpTransport(opener=opener, partitions=3)
    urls = ["http://x/1", "http://x/2", "http://x/1", "http://x/1", "http://x/3"]
    requests = transport.resolve(spark.createDataFrame([(u,) for u in urls], "image_url string").distinct())
    assert sorted(r.image_url for r in requests.collect()) == ["http://x/1", "http://x/2", "http://x/3"]


def test_error_policy_fail_raises(spark):
    catalog, run = small_run(spark)
    model = ship_bytes(spark, QuadrantModel.default_weights().to_bytes())
    with pytest.raises(enrich.ImageFailure):
        enrich.enrich(catalog, run, model, dictionary(spark), on_error="fail")
    catalog, run = small_run(spark, with_broken=False)
    out = enrich.enrich(catalog, run, model, dictionary(spark), on_error="fail")
    assert out.count() == 4


def test_enriching_again_replaces_columns(spark):
    catalog, run = small_run(spark)
    model = ship_bytes(spark, QuadrantModel.default_weights().to_bytes())
    once = enrich.enrich(catalog, run, model, dictionary(spark), columns=("palette",))
    twice = enrich.enrich(once, run, model, dictionary(spark), columns=("palette",))
    assert twice.columns == once.columns and twice.count() == 4
    with pytest.raises(ValueError):
        enrich.enrich(catalog, run, model, dictionary(spark), columns=())


def test_one_inference_node_and_broadcast_dictionary(spark):
    catalog, run = small_run(spark)
    model = ship_bytes(spark, QuadrantModel.default_weights().to_bytes())
    scored = infer(run.decoded(), model)
    plan = scored.filter(F.size("scores") > 0).select("features", "scores")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    tagged = labels.with_top1(scored, dictionary(spark))
    assert "BroadcastHashJoin" in tagged._jdf.queryExecution().executedPlan().toString()


def test_hot_locations_give_the_same_rows(spark, small):
    from lumicat.plans.enrich import join_per_location
    from lumicat.plans.inputs import CatalogInputs

    inputs = CatalogInputs(spark, small)
    run = inputs.image_run()
    results = run.location_outcomes().select("image_url", "image_error")
    catalog = inputs.catalog().select("id", "image_url")
    plain = join_per_location(catalog, results, hot_threshold=10**9)
    split = join_per_location(catalog, results, hot_threshold=3)
    assert split.count() == catalog.count()
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)


def test_stored_bytes_never_move_and_are_shared(spark, small, tmp_path):
    """After the bytes are stored no exchange carries them, and a second run over the same images writes nothing."""
    from lumicat.plans.inputs import CatalogInputs

    store = tmp_path / "images"
    inputs = CatalogInputs(spark, small, image_store=str(store))
    run = inputs.image_run()
    run.located_contents()
    for part in [*run.decoded_parts(), run.metadata()]:
        plan = part._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange" in line]
        assert not [line for line in exchanges if "content#" in line] and ("content#" not in plan or not exchanges)
    written = sorted(store.rglob("*.parquet"))
    alone = {tuple(r) for r in CatalogInputs(spark, small).image_run().location_outcomes().collect()}
    again = inputs.image_run()
    assert {tuple(r) for r in again.location_outcomes().collect()} == alone
    assert sorted(store.rglob("*.parquet")) == written
    fewer = inputs.image_run(inputs.catalog().limit(20))
    assert fewer.location_outcomes().count() == fewer.locations.count()


def test_busy_locations_reach_executors_without_python(spark):
    from lumicat.plans.enrich import join_per_location

    rows = spark.range(6).withColumn("image_url", F.concat(F.lit("a\0"), (F.col("id") % 2).cast("string")))
    results = rows.select("image_url").distinct().withColumn("value", F.length("image_url"))
    joined = join_per_location(rows, results, hot_threshold=3)
    assert "ExistingRDD" not in joined._jdf.queryExecution().toString()
    assert [r.value for r in joined.collect()] == [3] * 6
