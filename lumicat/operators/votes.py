"""Settle votes by how reliable each voter is, which the votes themselves show."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumicat.session import new_run_dir


def consensus(votes: DataFrame, choices: int, start: float = 0.8, precision: float = 1e-9, most_turns: int = 10_000) -> DataFrame:
    """The most probable choice of every item: ``item, choice, probability, votes``.

    ``votes`` has ``item``, ``voter`` and ``choice``. A voter is right with its own probability, else each
    of the other ``choices - 1`` is equally likely; beforehand, all choices with a vote for the item are. Expectation
    maximisation starts every voter at ``start`` and stops when none moves by more than ``precision``. Of
    choices within 1e-6 of the best, the highest wins.

    Votes are counted before they meet, and items whose counts look alike are one row in the turns: an item with
    very many votes is as small as any other. The driver only sees one number for each voter.
    """
    spark = votes.sparkSession
    folder = new_run_dir(spark, "votes")
    voters = sorted(r[0] for r in votes.select("voter").distinct().collect())  # a few model versions
    if not voters:
        return votes.select("item", "choice", F.lit(None).cast("double").alias("probability"), F.lit(0).cast("long").alias("votes"))
    counted = votes.groupBy("item", "choice").agg(F.array(*[F.count(F.when(F.col("voter") == v, 1)) for v in voters]).alias("counts"))
    counted.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("counts", "choice"))).alias("cast")).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    items.groupBy(F.col("cast.counts").alias("counts")).agg(F.count("*").alias("items")).write.parquet(f"{folder}/patterns")
    patterns = spark.read.parquet(f"{folder}/patterns")

    def probabilities(counts, right: list[float]):
        """Of each choice, given its votes: a vote multiplies the odds by how much likelier it is if the choice is true."""
        odds = [math.log(r * (choices - 1) / (1 - r)) for r in right]
        weight = lambda c: sum((c[k] * F.lit(odds[k]) for k in range(1, len(odds))), c[0] * F.lit(odds[0]))
        weights = F.transform(counts, weight)
        scaled = F.transform(weights, lambda w: F.exp(w - F.array_max(weights)))
        return F.transform(scaled, lambda s: s / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))

    totals = patterns.select("items", F.explode("counts").alias("c")).agg(*[F.sum(F.col("items") * F.col("c")[k]) for k in range(len(voters))]).first()
    right = [start] * len(voters)
    for _ in range(most_turns):
        shares = F.arrays_zip(probabilities(F.col("counts"), right).alias("p"), F.col("counts").alias("c"))
        parts = patterns.select("items", F.explode(shares).alias("s")).select("items", F.col("s.p").alias("p"), F.col("s.c").alias("c"))
        sums = parts.agg(*[F.sum(F.col("items") * F.col("p") * F.col("c")[k]) for k in range(len(voters))]).first()
        new = [(1 + s) / (2 + n) for s, n in zip(sums, totals)]
        moved = max(abs(a - b) for a, b in zip(new, right))
        right = new
        if moved <= precision:
            break
    found = F.arrays_zip(probabilities(F.col("cast.counts"), right).alias("p"), F.col("cast.choice").alias("choice"))
    best = lambda pairs: F.array_max(F.transform(F.filter(pairs, lambda x: x["p"] >= F.array_max(F.transform(pairs, lambda y: y["p"])) - 1e-6), lambda x: F.struct(x["choice"].alias("choice"), x["p"].alias("p"))))
    n = F.aggregate(F.flatten("cast.counts"), F.lit(0).cast("long"), lambda a, b: a + b)
    return items.select("item", best(found).alias("best"), n.alias("votes")).select("item", "best.choice", F.col("best.p").alias("probability"), "votes")
