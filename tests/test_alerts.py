"""Alerts for changed images that aren't scored in time: the same in any order and after restarts."""

from compare import diff, duck
from pyspark.sql import functions as F

from lumicat.session import new_run_dir
from lumicat.streaming import alerts
from lumicat.streaming.changes import read_change_stream


def test_alerts_equal_sql(spark, medium):
    found = alerts.alert_unprocessed_changes(spark, medium)
    assert found.count() > 100
    assert diff(found, duck(medium), alerts.UNPROCESSED_CHANGES_SQL) is None


def test_any_order_and_restarts_give_the_same_alerts(spark, medium):
    feeds = [spark.read.parquet(f"{medium}/{name}.parquet") for name in ("image_changes", "enrichment_log")]
    # Scores of some changes are made up, so that alerts are cleared by scores that arrive late.
    changed = feeds[0].filter("op <> 'D' and image_url is not null and change_id % 5 = 0").dropDuplicates(["change_id"])
    scored = changed.select(
        (-F.col("change_id")).alias("event_id"), F.lit(0).cast("long").alias("run_id"), "image_url", F.lit("score").alias("step"),
        F.lit("ok").alias("outcome"), F.lit(None).cast("string").alias("error"), (F.col("changed_at") + F.expr("INTERVAL 24 HOURS")).alias("finished_at"),
    )
    feeds[1] = feeds[1].unionByName(scored)
    folders = [new_run_dir(spark, "test-arrivals") for _ in feeds]
    target = new_run_dir(spark, "test-alerts")
    for part in range(3):
        for feed, folder, key in zip(feeds, folders, ("change_id", "event_id")):
            arrived = feed.filter(F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.lit(3)) == part)
            arrived.coalesce(1).write.mode("append").parquet(folder)
        streams = [read_change_stream(spark, folder, feed.schema, files_per_trigger=1) for feed, folder in zip(feeds, folders)]
        alerts.watch_changes(*streams, target).awaitTermination()
    con = duck(medium)
    for name, folder in zip(("image_changes", "enrichment_log"), folders):
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{folder.removeprefix('file:')}/*.parquet')")
    found = alerts.standing_alerts(spark, target)
    assert diff(found, con, alerts.UNPROCESSED_CHANGES_SQL) is None
    raised = spark.read.parquet(f"{target}/raised")
    assert raised.count() == raised.select("change_id").distinct().count() > found.count()
    alerts._judge(spark, target, 2)  # a repeated batch changes nothing
    assert diff(alerts.standing_alerts(spark, target), con, alerts.UNPROCESSED_CHANGES_SQL) is None
