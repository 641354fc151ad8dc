"""Labels at change time, consensus of model versions, and weekly drift, against plain Python versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lumicat.operators.as_of import as_of_join
from lumicat.operators.votes import consensus
from lumicat.plans import label_history_jobs
from lumicat.plans.inputs import CatalogInputs

DAY = dt.datetime(2026, 1, 1)


def best(scores):
    """Score and node of the first-ranked class: NaN first, then the highest score, then the highest node."""
    return max((math.isnan(s), 0 if math.isnan(s) else s, k) for k, s in enumerate(scores))[1:]


def test_as_of_join(spark):
    draw = random.Random(4)
    states = {(draw.choice("abc"), DAY + dt.timedelta(hours=draw.randrange(3000))): k for k in range(60)}
    events = [(k, draw.choice(["a", "b", "c", "d", None]), DAY + dt.timedelta(hours=draw.randrange(-10, 3100))) for k in range(500)]
    events += [(1000 + k, key, since) for k, (key, since) in enumerate(states)]  # at the very same time
    found = as_of_join(
        spark.createDataFrame(events, "event long, key string, at timestamp"),
        spark.createDataFrame([(*k, v) for k, v in states.items()] + [(None, DAY, 7)], "key string, since timestamp, state long"),
        "key", "at", "since",
    )
    want = {}
    for event, key, at in events:
        known = [since for k, since in states if k == key and since <= at]
        want[event] = (max(known), states[key, max(known)]) if known else (None, None)
    rows = found.collect()
    assert len(rows) == len(events) and {r.event: (r.since, r.state) for r in rows} == want


def test_a_busy_key_is_spread_over_time(spark):
    """No group of events holds them all, though all have one key."""
    events = spark.range(20_000).select("id", F.lit("busy").alias("key"), F.timestamp_seconds(F.col("id") * 600).alias("at"))
    states = spark.range(50).select(F.lit("busy").alias("key"), F.timestamp_seconds(F.col("id") * 200_000).alias("since"), F.col("id").alias("state"))
    found = as_of_join(events, states, "key", "at", "since")
    assert found.filter("state <> least(int(id * 600 / 200000), 49)").count() == 0 and found.count() == 20_000
    assert found._jdf.queryExecution().optimizedPlan().toString().count("__span") > 3


def test_label_at_change_time(spark, medium):
    inputs = CatalogInputs(spark, medium)
    scores = defaultdict(list)
    for r in inputs.scores().filter(F.size("scores") > 0).collect():
        scores[r.image_url].append((r.scored_at, r.model_version, r.scores))
    tags = {r.node_id: r.tag for r in inputs.dictionary().collect()}
    want = {}
    for c in inputs.tables.image_changes.filter("op <> 'D'").collect():
        known = [s for s in scores[c.image_url] if s[0] <= c.changed_at]
        label = (None,) * 4
        if known:
            at, version, values = max(known, key=lambda s: s[:2])
            label = (version, at, best(values)[1], tags.get(best(values)[1], ""))
        want[c.change_id] = (c.id, c.image_url, c.changed_at, *label)
    rows = label_history_jobs.label_at_change_time(spark, medium).collect()
    assert len(rows) == len(want) and any(r.tag is not None for r in rows)
    assert {r.change_id: (r.id, r.image_url, r.changed_at, r.model_version, r.scored_at, r.node_id, r.tag) for r in rows} == want


def plain_consensus(votes, choices):
    items = defaultdict(list)
    for item, voter, choice in votes:
        items[item].append((voter, choice))
    right = {voter: 0.8 for _, voter, _ in votes}

    def probabilities(cast):
        chance = {c: math.prod(right[v] if x == c else (1 - right[v]) / (choices - 1) for v, x in cast) for _, c in cast}
        return {c: p / sum(chance.values()) for c, p in chance.items()}

    while True:
        hits, n = Counter(), Counter(v for _, v, _ in votes)
        for cast in items.values():
            p = probabilities(cast)
            for voter, choice in cast:
                hits[voter] += p[choice]
        new = {v: (1 + hits[v]) / (2 + n[v]) for v in right}
        done = max(abs(new[v] - right[v]) for v in right) <= 1e-9
        right = new
        if done:
            break
    out = {}
    for item, cast in items.items():
        p = probabilities(cast)
        choice = max(c for c in p if p[c] >= max(p.values()) - 1e-6)
        out[item] = (choice, pytest.approx(p[choice], abs=1e-6), len(cast))
    return out


def test_consensus_of_votes(spark):
    draw = random.Random(9)
    votes = []
    for item in range(300):
        truth = draw.randrange(256)
        for _ in range(draw.randint(1, 5)):
            for voter, skill in (("old", 0.5), ("new", 0.9)):
                if draw.random() < 0.7:
                    votes.append((item, voter, truth if draw.random() < skill else draw.choice([truth, 3, 250, draw.randrange(256)])))
    found = consensus(spark.createDataFrame(votes, "item long, voter string, choice int"), 256).collect()
    assert {r.item: (r.choice, r.probability, r.votes) for r in found} == plain_consensus(votes, 256)
    assert consensus(spark.createDataFrame([], "item long, voter string, choice int"), 256).count() == 0


def test_product_consensus_label(spark, medium):
    inputs = CatalogInputs(spark, medium)
    latest = {}
    for r in inputs.scores().filter(F.size("scores") == 256).collect():
        latest[r.image_url, r.model_version] = max(latest.get((r.image_url, r.model_version), (r.scored_at, None)), (r.scored_at, r.scores), key=lambda x: (x[0], x[1] is not None))
    images = inputs.catalog().select("product_id", "image_url").distinct().collect()
    votes = [(i.product_id, v, best(latest[i.image_url, v][1])[1]) for i in images for v in ("v1", "v2") if (i.image_url, v) in latest]
    found = label_history_jobs.product_consensus_label(spark, medium).collect()
    assert {r.product_id: (r.node_id, r.probability, r.votes) for r in found} == plain_consensus(votes, 256)


def in_bounds(ordered, p, value):
    n = len(ordered)
    place = lambda q: min(max(math.ceil(q * n - 1e-9), 1), n) - 1
    return ordered[place(p - 0.01)] <= value <= ordered[place(p + 0.01)]


def test_weekly_summaries_grow_and_keep_their_error(spark, tmp_path):
    draw = random.Random(8)
    start = dt.datetime(2026, 1, 5)
    rows = [(f"u{k}", draw.choice(["v1", "v2"]), start + dt.timedelta(seconds=draw.randrange(4 * 7 * 86_400)), [draw.random() ** 3, 0.0]) for k in range(60_000)]
    rows += [("nan", "v1", start, [math.nan, 0.5]), ("none", "v1", start, None)] + rows[:50]
    scores = spark.createDataFrame(rows, "image_url string, model_version string, scored_at timestamp, scores array<float>")
    target = str(tmp_path / "weeks")
    for weeks in (2, 3, 4):  # later runs only add what is new
        table = label_history_jobs.add_weekly_summaries(scores.filter(F.col("scored_at") < F.lit(start + dt.timedelta(weeks=weeks))), target)
        assert table.count() == 2 * weeks
    values = defaultdict(list)
    for _, version, at, s in set((u, v, at, s[0]) for u, v, at, s in rows if s and not math.isnan(s[0])):
        values[version, (start + dt.timedelta(weeks=(at - start).days // 7)).date()].append(s)
    before = {}
    for r in label_history_jobs.score_drift(table).orderBy("week_start").collect():
        ordered = sorted(values[r.model_version, r.week_start])
        assert r.n_scores == len(ordered)
        assert all(in_bounds(ordered, p, q + 1e-7) or in_bounds(ordered, p, q - 1e-7) for p, q in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)))
        assert r.median_shift == (pytest.approx(r.p50 - before[r.model_version]) if r.model_version in before else None)
        before[r.model_version] = r.p50
