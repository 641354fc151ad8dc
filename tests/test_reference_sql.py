"""Every job that reference SQL can state returns exactly the SQL's rows."""

import importlib

import pytest

from compare import diff, duck
from lumicat.plans.oracles import REFERENCE_SQL

JOB_MODULES = [
    "lumicat.plans.catalog_jobs",
    "lumicat.plans.change_jobs",
    "lumicat.plans.enriched_jobs",
    "lumicat.plans.image_jobs",
    "lumicat.plans.label_jobs",
    "lumicat.plans.score_jobs",
    "lumicat.plans.similarity_jobs",
    "lumicat.streaming.alerts",
]


def job(name):
    for module in JOB_MODULES:
        fn = getattr(importlib.import_module(module), name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


@pytest.mark.parametrize("name", ["top1_label", "topk_labels_for_catalog", "image_fetch_http", "change_feed_latest_state"])
def test_job_matches_reference_sql_larger(spark, medium, name):
    assert diff(job(name)(spark, medium), duck(medium), REFERENCE_SQL[name]) is None
