"""Missing categories, broken images and contradicting names, against plain Python versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from lumicat.operators.near_words import meant_words, words_of
from lumicat.plans import image_jobs, label_history_jobs
from lumicat.plans.inputs import CatalogInputs


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[k:] == b[k + 1 :])


def plain_words(text):
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def test_meant_words(spark):
    draw = random.Random(1)
    known = {"".join(draw.choices("abcé", k=draw.randint(3, 7))) for _ in range(200)}
    words = known | {"".join(draw.choices("abcé", k=draw.randint(3, 8))) for _ in range(300)}
    table = lambda some: spark.createDataFrame([(w,) for w in some], "word string")
    found = [tuple(r) for r in meant_words(table(words), table(known)).collect()]
    want = {(w, w) for w in known} | {(w, k) for w in words - known for k in known if min(len(w), len(k)) >= 5 and one_edit(w, k)}
    assert len(found) == len(want) and set(found) == want
    row = spark.createDataFrame([("Öl-LAMPE_2x  lampé",)], "t string").select(words_of("t").alias("w")).first()
    assert row.w == ["öl", "lampe", "2x", "lampé"]


def test_name_label_contradictions(spark, medium):
    inputs = CatalogInputs(spark, medium)
    known = set().union(*(plain_words(r.tag) for r in inputs.dictionary().collect()))
    tags = {r.image_url: r.tag for r in label_history_jobs.latest_v1_tags(inputs).collect()}
    want = {}
    for r in inputs.catalog().collect():
        meant = set()
        for word in plain_words(r.product_name):
            meant |= {word} if word in known else {k for k in known if min(len(word), len(k)) >= 5 and one_edit(word, k)}
        if tags.get(r.image_url) and meant and not meant & plain_words(tags[r.image_url]):
            want[r.id] = (r.product_name, tags[r.image_url], sorted(meant))
    rows = label_history_jobs.name_label_contradictions(spark, medium).collect()
    assert len(rows) == len(want) > 0 and {r.id: tuple(r)[1:] for r in rows} == want


def test_repair_catalog_images(spark, small):
    inputs = CatalogInputs(spark, small)
    size = {r.image_url: r.width * r.height for r in image_jobs.image_decode(spark, small).filter("decodable").collect()}
    catalog = inputs.catalog().collect()
    images = defaultdict(set)
    for r in catalog:
        if r.image_url in size:
            images[r.product_id].add((-size[r.image_url], r.image_url))
    best = {p: min(found)[1] for p, found in images.items()}
    want = Counter((r.id, r.image_url if r.image_url in size else best.get(r.product_id), *tuple(r)[2:], r.image_url) for r in catalog)
    found = image_jobs.repair_catalog_images(spark, small)
    assert Counter(map(tuple, found.collect())) == want and found.filter(~F.col("image_url").eqNullSafe(F.col("original_url"))).count() > 0
