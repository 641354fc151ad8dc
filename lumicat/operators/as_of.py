"""As-of join: the state that was current when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(events: DataFrame, states: DataFrame, key: str, at: str, since: str, days: int = 7) -> DataFrame:
    """Every row of ``events`` with the columns of the latest of ``states`` that has its ``key`` and isn't later than ``at``.

    ``states`` has one row for each ``key`` and ``since`` (both timestamps). Events without such a
    state, or without a key, keep their row with NULLs. Time is cut into spans of ``days``: each span
    starts with the last state of earlier ones. States are ordered, and events meet them, within one key and
    span, so the whole history of a busy key never lies in one task.
    """
    span = lambda time: F.floor(F.unix_micros(F.col(time)) / F.lit(days * 86_400_000_000))
    values = [c for c in states.columns if c not in (key, since)]
    states = states.filter(F.col(key).isNotNull()).select(F.col(key).alias("__key"), F.col(since), *values, span(since).alias("__span"))
    latest = states.groupBy("__key", "__span").agg(F.max_by(F.struct(since, *values), since).alias("last"))
    end = events.agg(F.max(span(at))).first()[0]
    following = F.lead("__span").over(Window.partitionBy("__key").orderBy("__span"))
    until = F.coalesce(following, F.greatest(F.lit(end), F.col("__span")))
    carried = latest.withColumn("until", until).filter("until > __span")
    carried = carried.select("__key", "last.*", F.explode(F.sequence(F.col("__span") + 1, "until")).alias("__span"))
    ordered = Window.partitionBy("__key", "__span").orderBy(since)
    states = states.unionByName(carried).withColumn("__next", F.lead(since).over(ordered))
    left = events.filter(F.col(key).isNotNull()).withColumn("__at_span", span(at))
    current = (
        (F.col(key) == F.col("__key"))
        & (F.col("__at_span") == F.col("__span"))
        & (F.col(at) >= F.col(since))
        & (F.col("__next").isNull() | (F.col(at) < F.col("__next")))
    )
    joined = left.join(states, current, "left").select(*events.columns, since, *values)
    blank = [F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in (since, *values)]
    return joined.unionByName(events.filter(F.col(key).isNull()).select("*", *blank))
