"""Plan downloads so that no host gets more requests in a second than it allows.

Requests wait in the order in which they are ready, and a second is filled before the next one. A
busy host is split into lanes: each owns every n-th second, so lanes are planned in separate
tasks. A redirect is ready a second after the request that led to it; so the hops are planned one after the
other, each into what the earlier ones left free.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumicat.session import new_run_dir

#: Requests that one lane of a host takes, about.
LANE = 100_000


def request_host(url: str) -> Column:
    """Lower-cased text between the first ``//`` of a URL and the next ``/``, ``?``, ``#`` or the end; ``''`` without ``//``."""
    return F.lower(F.regexp_extract(url, r"^(?:(?!//)[\s\S])*//([^/?#]*)", 1))


def place_requests(ready: list[int], used: dict[int, int], limit: int, lane: int, lanes: int) -> list[int]:
    """The second of each request, given the seconds from which they are ready, in order, and the requests that seconds already have."""
    placed, turn = [], 0
    for second in ready:
        turn = max(turn, -(-(second - lane) // lanes), 0)
        while used.get(turn * lanes + lane, 0) >= limit:
            turn += 1
        at = turn * lanes + lane
        used[at] = used.get(at, 0) + 1
        placed.append(at)
    return placed


def paced(hops: list[DataFrame], limit: int = 10, lane_size: int = LANE) -> DataFrame:
    """All requests with their ``host`` and ``second``, none of which has more than ``limit`` requests of a host.

    ``hops`` are the requests of each hop (``image_url``, ``hop``, ``url``, ``status``), in order.
    """
    spark = hops[0].sparkSession
    folder = new_run_dir(spark, "requests")
    for number, hop in enumerate(hops):
        hop.withColumn("host", request_host("url")).write.parquet(f"{folder}/asked/n={number}")
    asked = spark.read.parquet(f"{folder}/asked")
    lanes = asked.groupBy("host").agg((F.floor(F.count("*") / lane_size) + 1).cast("int").alias("lanes"))

    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        taken, new = rows[rows["url"].isna()], rows[rows["url"].notna()].sort_values(["ready", "image_url"])
        used = dict(zip(taken["ready"].tolist(), taken["n"].tolist()))
        second = place_requests(new["ready"].tolist(), used, limit, int(rows["lane"].iloc[0]), int(rows["lanes"].iloc[0]))
        return new.assign(second=second)[["image_url", "hop", "url", "host", "second", "status", "lane"]].astype({"status": "Int32"})

    columns = ["image_url", "hop", "url", "status", "host", "lane", "lanes", "ready", "n"]
    planned = None
    for number in range(len(hops)):
        level = asked.filter(F.col("n") == number).drop("n").join(lanes, "host")
        level = level.withColumn("lane", F.pmod(F.xxhash64("image_url", "hop"), "lanes").cast("int")).withColumn("n", F.lit(1).cast("long"))
        if planned is None:
            rows = level.withColumn("ready", F.lit(0).cast("long")).select(columns)
        else:
            before = planned.filter(F.col("hop") == number - 1).select("image_url", (F.col("second") + 1).alias("ready"))
            new = level.join(before, "image_url").select(columns)
            used = planned.groupBy("host", "lane", F.col("second").alias("ready")).agg(F.count("*").alias("n"))
            used = used.join(new.select("host", "lane", "lanes").distinct(), ["host", "lane"])
            blank = {c: F.lit(None).cast(new.schema[c].dataType) for c in ("image_url", "hop", "url", "status")}
            rows = new.unionByName(used.withColumns(blank).select(columns))
        schema = "image_url string, hop int, url string, host string, second long, status int, lane int"
        rows.groupBy("host", "lane").applyInPandas(plan, schema).write.parquet(f"{folder}/planned/n={number}")
        planned = spark.read.parquet(f"{folder}/planned").drop("n")
    return planned.select("image_url", "hop", "url", "host", "second", "status")
