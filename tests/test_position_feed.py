"""The feed of position changes equals a batch query, however the stream is cut and restarted."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankscope.streaming import position_feed as feed


@pytest.mark.parametrize("cuts", [[], [3, 4, 9]])
def test_feed_equals_one_window_over_everything(spark, scratch_dir, cuts):
    rnd = random.Random(6)
    start = dt.datetime(2025, 5, 1, 7)
    rows = [("d", f"k{rnd.randint(0, 5)}", "svk", rnd.choice([None, 10]), rnd.randint(100, 140) / 100, 1, 5, 0.1, None, None,
             start + dt.timedelta(days=rnd.randint(0, 11))) for _ in range(120)]
    rows += rows[:30]  # repeated rows count once
    frame = spark.createDataFrame(rows, feed.RANKING_SCHEMA)
    edges = [0, *cuts, 12]
    for low, high in zip(edges, edges[1:]):
        due = [start + dt.timedelta(days=d) for d in range(low, high)]
        frame.where(F.col("checked_at").isin(due)).write.mode("append").parquet(f"{scratch_dir}/landing")
        for _ in range(2):  # started again without news, it adds nothing
            feed.start_position_feed(spark, f"{scratch_dir}/landing", f"{scratch_dir}/feed", f"{scratch_dir}/checkpoint").awaitTermination()
    order = Window.partitionBy(*feed.KEY).orderBy("checked_at", F.desc("position"), F.asc_nulls_first("volume"), "clicks", "impressions")
    before = F.lag("position").over(order)
    change = F.round(before - F.col("position"), 6)
    want = frame.distinct().select(
        *feed.KEY, "checked_at", "position", before.alias("previous_position"), F.lag("checked_at").over(order).alias("previous_checked_at"),
        change.alias("change"), F.when(change > 0, "improved").when(change < 0, "declined").when(change == 0, "unchanged").otherwise("new").alias("status"))
    found = feed.read_feed(spark, f"{scratch_dir}/feed")
    assert found.count() == len(set(rows)) and found.exceptAll(want).isEmpty()
