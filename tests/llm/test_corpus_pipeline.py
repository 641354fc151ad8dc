"""All stages from documents to packed sequences. All texts are made up."""

import random

import numpy as np

import corpus_pipeline
from lumicat.llm import language

WORDS = {"en": ["the", "house", "with", "green", "window", "and", "river", "under", "their", "bridge"], "de": ["das", "schöne", "haus", "über", "zwischen", "und", "nicht", "fluss", "brücke", "grün"]}


def sentence(draw, name, n):
    return " ".join(draw.choice(WORDS[name]) + str(draw.choice(["", "", "s", "en"])) for _ in range(n))


#: Names that the stages use themselves.
CLASHING = ["_score", "_items", "_lang", "_text", "_hits", "_n_words", "_n_hit", "row", "group", "column1"]


def folder(spark, path, labelled=True):
    draw = random.Random(3)
    texts = [(k, sentence(draw, "en" if k % 2 else "de", 120), "en" if k % 2 else "de") for k in range(60)]
    passage = sentence(draw, "en", 60)
    texts += [
        (100, texts[3][1].upper(), "en"),  # an exact copy after lower-casing
        (101, texts[5][1] + " window", "en"),  # a near copy
        (102, passage + " " + sentence(draw, "en", 40), "en"),  # a benchmark passage
        (103, "12345 67890 !!!", None),
        (104, None, None),
        (105, "", "en"),
    ]
    rows = [(i, t, name if labelled else None, *CLASHING) for i, t, name in texts]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_result_whatever_further_columns_are_called(spark, tmp_path):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder(spark, tmp_path)).select("doc_id").collect()}
    assert kept == {*range(60), 100, 101} - {3, 5}


def test_without_labels_no_document_is_rejected_for_its_language(spark, tmp_path):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder(spark, tmp_path, labelled=False)).select("doc_id").collect()}
    assert kept >= {*range(60), 100, 101, 103} - {3, 5} and 102 not in kept


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_transition_gradient_equals_a_numerical_one():
    random_ = np.random.default_rng(1)
    emission = random_.dirichlet(np.ones(3), size=(4, 6))
    truth = random_.integers(0, 3, (4, 6))
    moves = random_.normal(size=(3, 3))

    def likelihood(moves):
        """The log-likelihood of the labels, over all chains of labels."""
        transition = language._softmax(moves)
        total = 0.0
        for e, y in zip(emission, truth):
            chains = np.array(np.meshgrid(*[range(3)] * 6)).reshape(6, -1).T
            weight = lambda c: np.prod(e[np.arange(6), c]) * np.prod(transition[c[:-1], c[1:]])
            total += np.log(weight(y) / sum(map(weight, chains)))
        return total

    _, expected = language.pair_probabilities(emission, language._softmax(moves))
    seen = np.zeros((3, 3))
    np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
    numerical = np.array([[(likelihood(moves + d) - likelihood(moves - d)) / 2e-4 for d in (np.eye(3)[[i]].T * np.eye(3)[j] * 1e-4 for j in range(3))] for i in range(3)])
    assert np.allclose(language.transition_gradient(moves, seen, expected), numerical, atol=2e-3)
