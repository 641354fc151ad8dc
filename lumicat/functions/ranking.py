"""Ranking of score vectors inside one row, without a shuffle.

Position ``i`` of a score vector is class node ``i``. Higher scores rank
first, a NaN counts as the highest value (Spark orders NaN above every
number) and equal scores put the higher node id first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scored(scores) -> Column:
    s = F.col(scores) if isinstance(scores, str) else scores
    return F.transform(s, lambda v, i: F.struct(v.alias("score"), i.alias("node_id")))


def best_class(scores) -> Column:
    """``struct<score float, node_id int>`` of the first-ranked node; NULL for NULL or empty."""
    return F.array_max(_scored(scores))


def top_classes(scores, k: int) -> Column:
    """The ``k`` first-ranked ``struct<score, node_id>``, best first (all when fewer)."""
    if int(k) <= 0:
        raise ValueError(f"k must be positive, got {k}")
    return F.slice(F.sort_array(_scored(scores), asc=False), 1, int(k))
