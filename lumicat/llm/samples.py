"""Bounded samples of labelled rows, on which models are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def place(key: str) -> Column:
    """A number from 0 to 1 by the hash of ``key``, fine enough for a share of any table."""
    return F.xxhash64(F.lit("sample"), key) / F.lit(2.0**64) + 0.5


def sampled(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has no more; chosen by the hash of ``key``, so each run has the same."""
    share = rows / max(df.count(), rows)
    return df if share >= 1 else df.where(place(key) < share)


def remainder(key: str, parts: int):
    """crc32 of ``key`` as text modulo ``parts``: the fold of a row."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts
