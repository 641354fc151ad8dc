"""Broadcast a join side only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A label dictionary has one row per model class; this bound is far above any
# real class count and keeps a broadcast side well below executor memory.
MAX_BROADCAST_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` as it is.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; the join then shuffles as usual.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
