"""Stored tables stay whole when jobs stop; jobs on them return what their rows imply."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from images import png, solid
from lumicat.functions.storage_json import parse_palette
from lumicat.plans import enrich_jobs, image_jobs
from lumicat.plans.inputs import CatalogInputs
from lumicat.sources.tables import replace_table, restore_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_failed_rewrite_leaves_the_table_as_it_was(spark, tmp_path):
    table = str(tmp_path / "t")
    spark.range(5).write.parquet(table)
    with pytest.raises(Exception):
        replace_table(spark.read.parquet(table).select(F.raise_error(F.lit("stop")).alias("id")), table)
    assert rows(spark.read.parquet(table)) == [(i,) for i in range(5)]
    assert rows(replace_table(spark.read.parquet(table).filter("id > 2"), table)) == [(3,), (4,)]
    (tmp_path / "t").rename(tmp_path / "elsewhere")  # as a stop between the two renames leaves it
    restore_table(spark, table)
    assert rows(spark.read.parquet(table)) == [(i,) for i in range(5)]


def test_enrichment_goes_on_after_a_stop_between_parts(spark, small, tmp_path, monkeypatch):
    inputs = CatalogInputs(spark, small)
    catalog = inputs.catalog().filter("id % 4 = 0")
    ids = {r.id for r in catalog.select("id").collect()}
    target = str(tmp_path / "enriched")
    enrich_jobs.save_enriched(inputs, catalog.filter(F.col("id") == min(ids)), target)
    save, calls = enrich_jobs.save_enriched, []

    def stops_at_second(*args, **kw):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return save(*args, **kw)

    monkeypatch.setattr(enrich_jobs, "save_enriched", stops_at_second)
    with pytest.raises(RuntimeError):
        enrich_jobs.resume_enrichment(inputs, catalog, target, rows_per_append=len(ids) // 2)
    done = {r.id for r in spark.read.parquet(target).collect()}
    assert 1 < len(done) < len(ids)
    added = {r.id for r in enrich_jobs.resume_enrichment(inputs, catalog, target).collect()}
    assert added == ids - done
    assert sorted(r.id for r in spark.read.parquet(target).filter(F.col("id") != min(ids)).collect()) == sorted(ids - {min(ids)})


def test_several_labels_start_with_the_best_one(spark, small):
    inputs = CatalogInputs(spark, small)
    catalog = inputs.catalog().filter("id % 4 = 0")
    best = {r.id: r.image_labels for r in enrich_jobs.enriched_rows(inputs, catalog, ("image_labels",)).collect()}
    three = enrich_jobs.catalog_top_labels(inputs, catalog, 3).collect()
    assert len(three) == catalog.count()
    for r in three:
        assert (r.image_labels is None) == (best[r.id] is None)
        if r.image_labels:
            assert len(r.image_labels) == 3 and r.image_labels[0] == best[r.id]
            assert [c.score for c in r.image_labels] == sorted((c.score for c in r.image_labels), reverse=True)
    with pytest.raises(ValueError):
        enrich_jobs.catalog_top_labels(inputs, catalog, 0)


def test_picture_search_equals_brute_force(spark, small):
    inputs = CatalogInputs(spark, small)
    vectors = {r.image_url: np.array(r.features, float) for r in image_jobs.feature_vector(spark, small).collect()}
    found = {}
    for r in sorted(image_jobs.search_catalog_by_picture(spark, small).collect()):
        found.setdefault(r.query_path, []).append((r.image_url, r.cosine))
    paths = [r.path for r in inputs.file_store().select("path").collect()]
    asked = spark.createDataFrame([(p,) for p in found], "image_url string")
    run = inputs.image_run(asked)
    features = {r.image_url: np.array(r.features, float) for r in image_jobs._decodable_outputs(inputs, run).collect()}
    assert found and set(found) <= set(paths)
    for path, best in found.items():
        q = features[path]
        cosines = {u: round(float(q @ v / np.linalg.norm(q) / np.linalg.norm(v)), 9) for u, v in vectors.items() if v.any()}
        assert [c for _, c in best] == pytest.approx(sorted(cosines.values(), reverse=True)[:5], abs=2e-9)
        assert all(cosines[u] == pytest.approx(c, abs=2e-9) for u, c in best)


def test_drift_lists_ids_whose_stored_palette_differs(spark, small):
    inputs = CatalogInputs(spark, small)
    fresh = {r.id: r.palette for r in image_jobs.palette_for_catalog(spark, small).collect()}
    stored = inputs.tables.enriched_images.select("id", parse_palette("palette").alias("p")).collect()
    expected = {r.id for r in stored if fresh.get(r.id) is not None and fresh[r.id] != r.p}
    got = image_jobs.palette_drift_report(spark, small).collect()
    assert sorted(r.id for r in got) == sorted(expected) and all(r.fresh_palette == fresh[r.id] for r in got)


def test_folder_of_images_with_label_files(spark, tmp_path):
    blue = png(solid(4, 4, (10, 20, 200)))
    for name, body in {"a.png": blue, "_b.png": blue, "sub/.c.png": b"made-up broken bytes", "d.png": b""}.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(body)
    (tmp_path / "map").write_text("".join(f'target_class: {n}\ntarget_class_string: "n{n}"\n' for n in range(256)))
    (tmp_path / "text").write_text("".join(f"n{n}\tclass {n}\n" for n in range(256)))
    out = enrich_jobs.enrich_folder(spark, str(tmp_path / "in"), str(tmp_path / "map"), str(tmp_path / "text"))
    got = {r.path.rsplit("/", 1)[1]: r for r in out.collect()}
    assert {k: r.error for k, r in got.items()} == {"a.png": None, "_b.png": None, ".c.png": "undecodable", "d.png": "empty_file"}
    assert got["a.png"].palette == [[10, 20, 200]] and got["a.png"].image_labels.tag.startswith("class ")
    assert got["a.png"][1:] == got["_b.png"][1:] and got["d.png"][1:4] == ([], None, None)
