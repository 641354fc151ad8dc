"""Label files, dictionary, lookup and ranking edge cases."""

import math

import pytest
from pyspark.sql import functions as F

from lumicat.functions.ranking import top_classes
from lumicat.operators import labels
from lumicat.sources import label_files as lf

LINES = "file_name string, line_no int, line string"


def lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], LINES)


def test_class_map_last_assignment_wins_and_layouts(spark):
    texts = [
        "# comment", "entry {", "  target_class: 1", '  target_class_string: "n001"', "}",
        "entry {\r", "    target_class: 2\r", '    target_class_string: "n002"\r', "}",
        "entry {", "target_class: 2", 'target_class_string: "n999"', "}",
    ]
    got = {r.node_id: r.uid for r in lf.class_map(lines(spark, "m", texts)).collect()}
    assert got == {1: "n001", 2: "n999"}
    conflicts = lf.class_map_conflicts(lines(spark, "m", texts)).collect()
    assert [(r.node_id, r.n_assignments, r.n_uids, r.kept_uid) for r in conflicts] == [(2, 2, 2, "n999")]


def test_empty_label_file_is_an_error(spark):
    with pytest.raises(lf.LabelFileError):
        lf.class_map(spark.createDataFrame([], LINES), "absent.pbtxt")
    with pytest.raises(lf.LabelFileError):
        lf.label_text(spark.createDataFrame([], LINES))


def test_label_text_rules(spark):
    texts = ["n001\tmug, cup", "", "   ", "n002", "n003\t\tsecond", "n004\tspace  \r", "n001\tbeer mug"]
    got = {r.uid: r.label for r in lf.label_text(lines(spark, "t", texts)).collect()}
    assert got == {"n001": "beer mug", "n002": "", "n003": "", "n004": "space  "}


def test_dictionary_integrity_and_lookup(spark):
    cm = spark.createDataFrame([(1, "a"), (2, "b"), (3, "zz")], "node_id int, uid string")
    lt = spark.createDataFrame([("a", "alpha"), ("b", ""), ("c", "unused")], "uid string, label string")
    assert [(r.node_id, r.uid) for r in labels.missing_labels(cm, lt).collect()] == [(3, "zz")]
    with pytest.raises(labels.MissingLabelsError):
        labels.dictionary(cm, lt)
    d = labels.dictionary(cm.filter("node_id < 3"), lt)
    ids = spark.createDataFrame([(0,), (1,), (2,), (None,), (1,)], "node_id int")
    got = sorted((r.node_id is None, r.node_id or 0, r.tag) for r in labels.lookup(ids, d).collect())
    assert got == [(False, 0, ""), (False, 1, "alpha"), (False, 1, "alpha"), (False, 2, ""), (True, 0, None)]


def test_top_k_nan_ties_and_prefix(spark):
    df = spark.createDataFrame([([0.1, 0.4, 0.4, float("nan")],)], "scores array<float>")
    top = df.select(top_classes("scores", 9).alias("t")).first().t
    assert [c.node_id for c in top] == [3, 2, 1, 0]
    assert math.isnan(top[0].score)
    for k in range(1, 4):
        a = [c.node_id for c in df.select(top_classes("scores", k).alias("t")).first().t]
        b = [c.node_id for c in df.select(top_classes("scores", k + 1).alias("t")).first().t]
        assert b[: len(a)] == a
    with pytest.raises(ValueError):
        top_classes("scores", 0)
