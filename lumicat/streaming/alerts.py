"""Watch the change feed and the enrichment log, and raise an alert for each changed image that isn't scored within a day.

Both are read as one stream, so that one checkpoint holds the progress of both. The latest
time in the log is the clock: a change is due once the clock has passed its deadline. Each
micro-batch judges the changes that have fallen due since the one before, and late ones that
are due already. A score that arrives after its alert clears the alert. So the alerts that
stand depend on what has been read, and not on its order.

The folder of the alerts holds the tables ``events`` (by kind and day), ``clock``, ``raised``
and ``cleared``, each with a folder for every micro-batch. A batch that is repeated after a
failure replaces its own folders and reads only those of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumicat.operators.as_of import as_of_join
from lumicat.session import new_run_dir
from lumicat.sources.tables import Tables
from lumicat.streaming.changes import read_change_stream

DAY = 86_400_000_000  # microseconds
#: Columns of the tables; times are microseconds, so that no session's time zone changes them.
EVENTS = "change_id long, id long, image_url string, time long, batch long, kind string, day long"
CLOCK = "time long, batch long"
RAISED = "change_id long, id long, image_url string, changed_at timestamp, alert_at timestamp, batch long"
CLEARED = "change_id long, batch long"


def watched_events(changes: DataFrame, log: DataFrame) -> DataFrame:
    """Deadlines of changed images, and times at which attempts ended, as one stream."""
    none = F.lit(None).cast("long")
    changed = changes.filter(F.col("op").isin("I", "U") & F.col("image_url").isNotNull())
    due = changed.select("change_id", "id", "image_url", (F.unix_micros("changed_at") + DAY).alias("time"), F.lit("change").alias("kind"))
    scored = (F.col("step") == "score") & (F.col("outcome") == "ok")
    kind = F.when(scored, "scored").otherwise("other")
    ended = log.select(none.alias("change_id"), none.alias("id"), F.when(scored, F.col("image_url")).alias("image_url"), F.unix_micros("finished_at").alias("time"), kind.alias("kind"))
    return due.unionByName(ended).withColumn("day", F.floor(F.col("time") / DAY))


def _read(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}")


def _last_score(changes: DataFrame, scores: DataFrame) -> DataFrame:
    """``changes`` with the time of the last score of their image before their deadline."""
    times = scores.select("image_url", F.timestamp_micros("time").alias("finished_at")).distinct()
    return as_of_join(changes, times, "image_url", "alert_at", "finished_at", days=1)


def _judge(spark: SparkSession, folder: str, batch_id: int) -> None:
    """Write the alerts that this batch raises and clears."""
    own, earlier = F.col("batch") == batch_id, F.col("batch") < batch_id
    events = _read(spark, folder, "events", EVENTS).filter(own | earlier)
    ended = events.filter(own & (F.col("kind") != "change")).agg(F.max("time").alias("time"))
    ended.write.mode("overwrite").parquet(f"{folder}/clock/batch={batch_id}")
    clock = _read(spark, folder, "clock", CLOCK)
    before, now = clock.agg(F.max(F.when(earlier, F.col("time"))), F.max(F.when(own | earlier, F.col("time")))).first()
    before, now = (0 if time is None else time for time in (before, now))

    on_days = lambda first, last: F.col("day").between(first // DAY, last // DAY)
    passed = (F.col("time") < now) & (own | (on_days(before, now) & (F.col("time") >= before)))
    due = events.filter((F.col("kind") == "change") & passed).dropDuplicates(["change_id"])
    first = due.agg(F.min("time")).first()[0]
    scores = events.filter(F.col("kind") == "scored")
    raised = _read(spark, folder, "raised", RAISED).filter(earlier)
    due = due.select("change_id", "id", "image_url", F.timestamp_micros(F.col("time") - DAY).alias("changed_at"), F.timestamp_micros("time").alias("alert_at"))
    judged = _last_score(due, scores.filter(on_days((now if first is None else first) - DAY, now)))
    missed = judged.filter(F.col("finished_at").isNull() | (F.col("finished_at") < F.col("changed_at"))).drop("finished_at")
    missed.join(raised, "change_id", "left_anti").write.mode("overwrite").parquet(f"{folder}/raised/batch={batch_id}")

    late = _last_score(raised.drop("batch"), scores.filter(own)).filter(F.col("finished_at") >= F.col("changed_at"))
    late.select("change_id").write.mode("overwrite").parquet(f"{folder}/cleared/batch={batch_id}")


def watch_changes(changes: DataFrame, log: DataFrame, folder: str, available_now: bool = True):
    """Start to watch both streams; alerts and progress are kept in ``folder``. Returns the ``StreamingQuery``."""
    spark, folder = changes.sparkSession, folder.rstrip("/")
    for table, schema in (("clock", CLOCK), ("raised", RAISED), ("cleared", CLEARED)):
        spark.createDataFrame([], schema).drop("batch").write.mode("ignore").parquet(f"{folder}/{table}/batch=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.partitionBy("kind", "day").mode("overwrite").parquet(f"{folder}/events/batch={batch_id}")
        _judge(spark, folder, batch_id)

    writer = watched_events(changes, log).writeStream.option("checkpointLocation", f"{folder}/_checkpoint").foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def standing_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that no late score has cleared, one for each change."""
    cleared = _read(spark, folder, "cleared", CLEARED)
    return _read(spark, folder, "raised", RAISED).drop("batch").join(cleared, "change_id", "left_anti")


def alert_unprocessed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changed images that weren't scored within a day, from the change feed and the log read as streams."""
    tables, folder = Tables(spark, root), new_run_dir(spark, "alerts")
    streams = [read_change_stream(spark, f"{root}/{name}.parquet", getattr(tables, name).schema) for name in ("image_changes", "enrichment_log")]
    watch_changes(*streams, folder).awaitTermination()
    return standing_alerts(spark, folder)


UNPROCESSED_CHANGES_SQL = """
SELECT DISTINCT change_id, id, image_url, changed_at, changed_at + INTERVAL 24 HOUR AS alert_at
FROM image_changes c
WHERE op IN ('I', 'U') AND image_url IS NOT NULL
  AND changed_at + INTERVAL 24 HOUR < (SELECT max(finished_at) FROM enrichment_log)
  AND NOT EXISTS (
    SELECT 1 FROM enrichment_log l
    WHERE l.image_url = c.image_url AND step = 'score' AND outcome = 'ok'
      AND finished_at BETWEEN changed_at AND changed_at + INTERVAL 24 HOUR)
"""
