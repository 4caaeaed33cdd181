"""Cutting lineage safely and grouping linked values, for operators that run in several steps."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.session import has_checkpoint_dir


def settled(df: DataFrame) -> DataFrame:
    """Compute a frame once and keep it in the cluster's shared checkpoint folder.

    Later steps read those files, so nothing is computed twice and a lost executor costs no
    rows. Only a local session without ``spark.checkpoint.dir`` gets a folder of its own.
    """
    context = df.sparkSession.sparkContext
    if not has_checkpoint_dir(df.sparkSession):
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return df.checkpoint()


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): one row (member, root) for every value in a link.

    The root is the component's smallest value. Each round points every value's larger, then
    smaller neighbours at the smallest one around it; the number of rounds grows with the
    logarithm of the longest chain. A link list never gets longer than it was, and no group is
    brought together in one place.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("least"))

    pairs = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a <> b").distinct())
    before = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("a").alias("member"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct())
        before = now
        both = pairs.union(pairs.select("b", "a"))
        outer = (both.join(smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        inner = outer.join(smallest(outer), "a")
        pairs = settled(inner.select("a", F.col("least").alias("b"))
                        .union(inner.where("b <> least").select("b", "least")).distinct())


def small_side(settled_rows: DataFrame, most: int = 100_000) -> DataFrame:
    """A join side that is broadcast if its counted rows are few, and joined by shuffle if not."""
    return F.broadcast(settled_rows) if settled_rows.count() <= most else settled_rows


def with_least(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the smallest ``value`` of each row's group, as column ``name``.

    The least values are settled before the join, so a group that holds most rows is merged where
    they lie and never brought together in one task.
    """
    return rows.join(small_side(settled(rows.groupBy(group).agg(F.min(value).alias(name)))), group)
