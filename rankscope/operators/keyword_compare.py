"""Comparing two checks by keyword alone.

Domain and country are ignored, so a keyword tracked in two stores pairs each
old row with each new row of that keyword. This is the quick comparison for
a single-store watchlist; ``snapshot_diff`` is the one to use across stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import exact_change


def _status(diff_col):
    return (F.when(diff_col > 0, "improved").when(diff_col < 0, "declined")
            .otherwise("unchanged"))


def keyword_compare(old: DataFrame, new: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Every (old row, new row) pair with an equal keyword.

    The pairs are the result itself, so the join is many to many by design.
    Adaptive execution splits a keyword whose rows dominate the input.
    ``by`` adds grouping columns that both sides must share (for example the
    account that owns two snapshot files).
    """
    by = by or []
    o = old.select(*by, "keyword", F.col("position").alias("old_position"))
    n = new.select(*by, "keyword", F.col("position").alias("new_position"))
    diff = exact_change("old_position", "new_position")
    return (o.join(n, [*by, "keyword"], "inner")
            .withColumn("_diff", diff)
            .select(*by, "keyword", "old_position", "new_position",
                    F.col("_diff").cast("double").alias("diff"),
                    _status(F.col("_diff")).alias("status"))
            .orderBy(F.abs("diff").desc(), "keyword"))


def keyword_compare_new(old: DataFrame, new: DataFrame, by: list[str] | None = None) -> DataFrame:
    """New rows whose keyword appears nowhere in the old check."""
    by = by or []
    return (new.join(old.select(*by, "keyword"), [*by, "keyword"], "left_anti")
            .select(*by, "keyword", "position").orderBy("keyword"))


def keyword_compare_lost(old: DataFrame, new: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Old rows whose keyword appears nowhere in the new check."""
    by = by or []
    return (old.join(new.select(*by, "keyword"), [*by, "keyword"], "left_anti")
            .select(*by, "keyword", "position").orderBy("keyword"))


def keyword_compare_summary(old: DataFrame, new: DataFrame,
                            by: list[str] | None = None) -> DataFrame:
    """Counts of improved, declined and unchanged pairs, new and lost rows.

    The pairs are counted without being formed. Both sides are first reduced
    to counts per (keyword, position); a running count of new rows per
    keyword in position order then gives, for each old position, how many new
    rows rank better. Work per keyword is bounded by its number of distinct
    positions, however many rows share the keyword.
    """
    by = by or []
    grp = [*by, "keyword"]
    o = (old.select(*grp, F.col("position").cast("decimal(12,2)").alias("pos"))
         .groupBy(*grp, "pos").agg(F.count("*").alias("n_old")))
    n = (new.select(*grp, F.col("position").cast("decimal(12,2)").alias("pos"))
         .groupBy(*grp, "pos").agg(F.count("*").alias("n_new")))
    both = o.join(n, [*grp, "pos"], "full").fillna(0, ["n_old", "n_new"])
    w_kw = Window.partitionBy(*grp)
    w_below = w_kw.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    per_pos = (both
               .withColumn("new_better", F.coalesce(F.sum("n_new").over(w_below), F.lit(0)))
               .withColumn("kw_old", F.sum("n_old").over(w_kw))
               .withColumn("kw_new", F.sum("n_new").over(w_kw)))
    improved = F.sum(F.col("n_old") * F.col("new_better"))
    unchanged = F.sum(F.col("n_old") * F.col("n_new"))
    pairs = F.sum(F.col("n_old") * F.col("kw_new"))
    return (per_pos.groupBy(*by).agg(
        _count(improved).alias("improved"),
        _count(pairs - improved - unchanged).alias("declined"),
        _count(unchanged).alias("unchanged"),
        _count(F.sum(F.when(F.col("kw_old") == 0, F.col("n_new")))).alias("new"),
        _count(F.sum(F.when(F.col("kw_new") == 0, F.col("n_old")))).alias("lost"),
    ))


def _count(total):
    return F.coalesce(total, F.lit(0)).cast("bigint")
