"""Stored scores are reduced before they are shuffled; checks write their tables."""

import re

import pytest

from lumicat.plans import catalog_jobs, score_jobs
from lumicat.plans.inputs import CatalogInputs


@pytest.mark.parametrize(
    "job",
    [
        score_jobs.top1_label,
        score_jobs.topk_labels,
        score_jobs.label_json,
        score_jobs.label_distribution,
        score_jobs.topk_labels_for_catalog,
        score_jobs.unmapped_top_nodes_report,
        score_jobs.label_confidence_profile,
        score_jobs.model_version_compare,
        score_jobs.score_vector_validation,
    ],
)
def test_score_vectors_are_never_shuffled(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
    assert inputs
    assert not [columns for columns in inputs if re.search(r"(^|, )scores#", columns)]


def test_checked_rows_are_written_to_their_tables(spark, small, tmp_path):
    checked = catalog_jobs.validate_catalog_rows(spark, small, str(tmp_path / "catalog")).collect()
    clean = spark.read.parquet(str(tmp_path / "catalog" / "clean"))
    bad = spark.read.parquet(str(tmp_path / "catalog" / "quarantine"))
    assert clean.columns == CatalogInputs(spark, small).catalog().columns
    assert clean.count() == sum(r.valid for r in checked)
    assert sorted(r.reason for r in bad.collect()) == sorted(r.reason for r in checked if not r.valid)
    vectors = [("a", [0.5, 0.5]), ("b", None), ("c", [1.0]), ("d", [float("nan"), 1.0]), ("e", [-0.5, 1.5]), ("f", [0.5, 0.6]), ("f", [0.5, 0.6])]
    scores = spark.createDataFrame(vectors, "image_url string, scores array<float>").selectExpr(
        "*", "'v1' AS model_version", "timestamp'2026-01-01' AS scored_at"
    )
    expected = {"b": "null_scores", "c": "wrong_length", "d": "nan_score", "e": "negative_score", "f": "bad_sum"}
    marks = {r.image_url: r.problem for r in score_jobs.score_problems(scores, 2).collect()}
    assert marks == {"a": None, **expected}
    score_jobs.quarantine_scores(scores.filter("image_url <> 'c'"), str(tmp_path / "scores"))
    written = spark.read.parquet(str(tmp_path / "scores")).select("image_url").collect()
    assert sorted(r.image_url for r in written) == ["a", "b", "d", "e", "f"]  # none has 256 values


def test_locations_off_the_allow_list_are_never_opened(spark, small):
    requested = spark.sparkContext.accumulator(0)

    class Watching:
        def __init__(self, inner):
            self.inner = inner

        def resolve(self, requests):
            requested.add(requests.filter(~catalog_jobs.is_allowed()).count())
            return self.inner.resolve(requests)

    inputs = CatalogInputs(spark, small, allowed=catalog_jobs.is_allowed())
    run = inputs.image_run()
    run.transport = Watching(run.transport)
    outcomes = run.location_outcomes().withColumn("ok", catalog_jobs.is_allowed()).collect()
    blocked = [r for r in outcomes if not r.ok]
    assert requested.value == 0 and blocked and all(r.image_error == "not_allowed" for r in blocked)
    assert {r.image_error for r in outcomes if r.ok} - {"not_allowed"} == {r.image_error for r in outcomes if r.ok}
