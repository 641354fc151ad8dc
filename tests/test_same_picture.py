"""The same picture at other sizes, the growing vector index, and paced downloads."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumicat.operators import vector_index
from lumicat.operators.fetch import TableTransport
from lumicat.operators.pacing import paced, place_requests
from lumicat.operators.same_picture import groups_within, near_rows, plan_groups, same_pictures, signature
from lumicat.plans import image_jobs


def test_signature_is_the_mean_of_each_cell():
    rng = np.random.default_rng(0)
    small = rng.integers(0, 256, (12, 20, 3), dtype=np.uint8)
    got = signature(small).reshape(8, 8, 3)
    assert np.abs(signature(small.repeat(3, axis=0).repeat(5, axis=1)).reshape(8, 8, 3) - got).max() <= 1e-9
    fine = small.repeat(8, axis=0).repeat(8, axis=1).astype(float)  # whole pixels in each cell
    assert np.allclose(got, fine.reshape(8, 12, 8, 20, 3).mean(axis=(1, 3)))


def test_every_similar_pair_is_found(spark):
    rng = np.random.default_rng(1)
    bases = rng.uniform(0, 255, (40, 192))
    vectors = np.concatenate([bases, *(bases + rng.uniform(-d, d, bases.shape) for d in (3, 8, 9))])
    names = [f"p{k:03}" for k in range(len(vectors))]
    found = same_pictures(spark.createDataFrame(list(zip(names, vectors.tolist())), "image_url string, vec array<double>"), block=50).collect()
    far = np.abs(vectors[:, None] - vectors[None]).max(axis=2)
    want = {(names[a], names[b]): pytest.approx(far[a, b], abs=1e-8) for a in range(len(names)) for b in range(a + 1, len(names)) if far[a, b] <= 8}
    assert len(found) == len(want) > 60 and {(r.url_a, r.url_b): r.difference for r in found} == want
    assert same_pictures(spark.createDataFrame([], "image_url string, vec array<double>")).count() == 0


def test_pictures_on_white_are_parted():
    """Small things anywhere on white: no value tells more than a few of the pictures apart."""
    rng = np.random.default_rng(9)
    pictures = rng.uniform(250, 255, (6000, 192))
    for row, place in zip(pictures, rng.integers(0, 64, (6000, 4))):
        row.reshape(64, 3)[place] = rng.uniform(0, 200, (4, 3))
    pictures[5000:] = pictures[:1000] + rng.uniform(-5, 5, (1000, 192))
    plan = plan_groups(pictures[::3], 8.0, 100)
    own, asked = groups_within(plan, pictures, 0.0), groups_within(plan, pictures, 8.0)
    assert {len(g) for g in own} == {1} and np.bincount(np.concatenate(own)).max() < 1500 and sum(map(len, asked)) < 6 * len(pictures)
    pairs = set(zip(*(side.tolist() for side in near_rows(pictures, pictures, 8.0))))
    assert {(k, 5000 + k) for k in range(1000)} <= pairs and all(own[b][0] in asked[a] for a, b in pairs)


def test_index_of_few_vectors(spark, tmp_path):
    rows = [(f"i{k}", [float(k == j) + 0.1 for j in range(6)]) for k in range(4)]
    new = vector_index.add_vectors(spark.createDataFrame(rows, "image_url string, vec array<double>"), str(tmp_path / "index"))
    found = vector_index.search(new, str(tmp_path / "index")).collect()
    assert sorted((r.image_url, r["rank"]) for r in found) == [(f"i{k}", n) for k in range(4) for n in (1, 2, 3)]


def check_plan(rows, limit):
    hosts, taken, second = {}, {}, {(r.image_url, r.hop): r.second for r in rows}
    for r in rows:
        hosts[r.host] = hosts.get(r.host, 0) + 1
        taken[r.host, r.second] = taken.get((r.host, r.second), 0) + 1
    assert max(taken.values()) <= limit
    for r in rows:
        ready = second[r.image_url, r.hop - 1] + 1 if r.hop else 0
        assert ready <= r.second <= ready + 5 + 2 * hosts[r.host] / limit


@pytest.mark.parametrize("lane", [100_000, 400])
def test_no_host_gets_too_many_requests(spark, lane):
    """Also when a busy host is split into lanes; redirects lead to other hosts and in circles."""
    draw = random.Random(6)
    urls = [f"http://{draw.choice(['busy', 'busy', 'Busy', 'calm', 'rare'])}.example/{k}" for k in range(3000)]
    answers = [(u, 301, draw.choice(urls)) if draw.random() < 0.4 else (u, 200, None) for u in urls[:2900]]
    transport = TableTransport(spark.createDataFrame(answers, "url string, status int, location string").withColumn("body", F.lit(b"x")))
    locations = spark.createDataFrame([(u,) for u in urls], "image_url string")
    rows = paced(transport.requests(locations), 10, lane).collect()
    check_plan(rows, 10)
    hops = {r.image_url: r.hops for r in transport.resolve(locations).collect()}
    assert {(r.image_url, r.hop) for r in rows} == {(u, h) for u, n in hops.items() for h in range(n + 1)} and len(rows) == sum(hops.values()) + len(hops)


def test_downloads_of_the_catalog(spark, small):
    rows = image_jobs.download_with_host_limit(spark, small).collect()
    check_plan(rows, 10)
    assert {r.image_url for r in rows} == {r.image_url for r in image_jobs.image_fetch_http(spark, small).select("image_url").collect()}


def test_places_fill_each_second_before_the_next():
    assert place_requests([0, 0, 0, 0, 5], {0: 1}, 2, 0, 1) == [0, 1, 1, 2, 5]
    assert place_requests([0, 0, 0, 4], {}, 1, 1, 3) == [1, 4, 7, 10]
