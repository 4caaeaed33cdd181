"""Trend jobs over the ranking history: one row per key and check date.

All of them start from ``per_key_and_date`` (the day's last check of each
key), then aggregate per key or per store and date. Every window here is
partitioned by a key, never global, so work spreads across the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, exact_change, safe_ratio, store_label
from rankscope.functions.history import clustered_by_key, per_key_and_date, with_check_date


def history_compact(history: DataFrame) -> DataFrame:
    """One row per key and check date, keeping the day's last check.

    ``checks`` counts the distinct rows of that key and day before compacting.
    """
    dated = with_check_date(clustered_by_key(history).dropDuplicates())
    w_all = Window.partitionBy(*KEY, "check_date")
    w = w_all.orderBy(F.col("checked_at").desc(), F.col("position").asc(),
                      F.col("volume").desc_nulls_last(), F.col("clicks").desc(),
                      F.col("impressions").desc(), F.col("ctr").desc(),
                      F.col("period_start").asc_nulls_last(),
                      F.col("period_end").asc_nulls_last())
    return (dated.withColumn("checks", F.count("*").over(w_all))
            .withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1)
            .select(*KEY, "check_date", "volume", "position", "clicks", "impressions",
                    "ctr", "period_start", "period_end", "checked_at", "checks"))


def keyword_volatility(history: DataFrame, min_checks: int = 3) -> DataFrame:
    """Per key: number of check dates, mean, population spread, best, worst."""
    daily = per_key_and_date(clustered_by_key(history))
    return (daily.groupBy(*KEY).agg(
        F.count("*").alias("checks"),
        F.avg("position").alias("mean_position"),
        F.stddev_pop("position").alias("stddev_position"),
        F.min("position").alias("best_position"),
        F.max("position").alias("worst_position"),
        F.min("check_date").alias("first_date"),
        F.max("check_date").alias("last_date"))
        .where(F.col("checks") >= min_checks))


def rank_drop_alerts(history: DataFrame, steps: int = 3) -> DataFrame:
    """Keys whose position got worse at each of their last ``steps`` checks.

    Only the newest ``steps + 1`` dates per key are kept (a window group
    limit), then one aggregate per key tests that they strictly increase.
    """
    daily = per_key_and_date(clustered_by_key(history))
    w = Window.partitionBy(*KEY).orderBy(F.col("check_date").desc())
    recent = (daily.withColumn("_age", F.row_number().over(w))
              .where(F.col("_age") <= steps + 1)
              .withColumn("_newer", F.lag("position").over(w)))
    worse = F.col("_newer") > F.col("position")
    flagged = (recent.groupBy(*KEY).agg(
        F.count("*").alias("_n"),
        F.count_if((F.col("_age") > 1) & ~worse).alias("_breaks"),
        F.max_by("position", "_age").alias("start_position"),
        F.min_by("position", "_age").alias("end_position"),
        F.max("check_date").alias("last_date"))
        .where((F.col("_n") == steps + 1) & (F.col("_breaks") == 0)))
    return flagged.select(*KEY, "start_position", "end_position",
                          exact_change("end_position", "start_position").cast("double")
                          .alias("drop"), "last_date")


def share_of_top10(history: DataFrame) -> DataFrame:
    """Per store and check date: keys in the top 3 and top 10, by count and volume."""
    daily = per_key_and_date(history)
    vol = F.coalesce(F.col("volume"), F.lit(0))
    return (daily.groupBy("domain", "check_date").agg(
        F.count("*").alias("keys"),
        F.count_if(F.col("position") <= 3).alias("top3"),
        F.count_if(F.col("position") <= 10).alias("top10"),
        F.sum(F.when(F.col("position") <= 10, vol).otherwise(0)).alias("_vol10"),
        F.sum(vol).alias("_vol"))
        .select("domain", "check_date", "keys", "top3", "top10",
                safe_ratio(F.col("top10"), F.col("keys")).alias("share_top10"),
                safe_ratio(F.col("_vol10"), F.col("_vol")).alias("volume_share_top10")))


def store_overview_by_date(history: DataFrame) -> DataFrame:
    """The store overview for every check date."""
    daily = per_key_and_date(history)
    return (daily.groupBy("domain", "check_date").agg(
        F.count("*").alias("keywords"),
        F.avg("position").alias("avg_position"),
        F.min("position").alias("best_position"),
        F.max("position").alias("worst_position"),
        F.sum("impressions").alias("total_impressions"),
        F.sum("clicks").alias("total_clicks"),
        F.avg(F.col("ctr") * 100).alias("avg_ctr_percent"))
        .select(store_label().alias("store"), "domain", "check_date", "keywords",
                "avg_position", "best_position", "worst_position", "total_impressions",
                "total_clicks", "avg_ctr_percent"))


def check_date_pairs(history: DataFrame) -> DataFrame:
    """Consecutive pairs of distinct check dates (old_date, new_date).

    The list of dates is bounded by the calendar (one row per day with
    checks), so ordering it in one partition is cheap at any data size.
    """
    dates = history.select(F.to_date("checked_at").alias("new_date")).distinct()
    w = Window.orderBy("new_date")
    return (dates.withColumn("old_date", F.lag("new_date").over(w))
            .where(F.col("old_date").isNotNull()))


def diff_series(history: DataFrame, min_change: float = 1.0) -> DataFrame:
    """Run-over-run change counts per store for every pair of consecutive dates.

    Each (key, date) row is routed, in one join with the small table of date
    pairs, to the pair where it is the new side and the pair where it is the
    old side. One aggregate per (pair, key) then puts both sides of a key
    together, which classifies it as a full outer join would, and a second
    aggregate counts the classes per store.
    """
    daily = per_key_and_date(history)
    pairs = check_date_pairs(history)
    sides = F.array(
        F.struct(F.col("old_date").alias("route_date"), F.lit(False).alias("is_new")),
        F.struct(F.col("new_date").alias("route_date"), F.lit(True).alias("is_new")))
    routes = pairs.select("old_date", "new_date", F.inline(sides))
    routed = daily.join(routes, daily.check_date == routes.route_date)
    diff = _paired_diff(routed, min_change)
    status = F.col("status")
    return (diff.groupBy("domain", "old_date", "new_date").agg(
        F.count_if(status == "improved").alias("improved"),
        F.count_if(status == "declined").alias("declined"),
        F.count_if(status == "new").alias("new"),
        F.count_if(status == "gone").alias("gone")))


def _paired_diff(routed: DataFrame, min_change: float) -> DataFrame:
    """``snapshot_diff`` statuses for many (old_date, new_date) pairs at once.

    ``routed`` holds at most one old-side and one new-side row per pair and
    key (one row per key and check date), flagged by ``is_new``.
    """
    pair = ["old_date", "new_date"]
    is_new = F.col("is_new")
    j = routed.groupBy(*pair, *KEY).agg(
        F.max(F.when(~is_new, F.col("position"))).alias("o_position"),
        F.max(F.when(~is_new, F.lit(True))).alias("o_seen"),
        F.max(F.when(is_new, F.col("position"))).alias("n_position"),
        F.max(F.when(is_new, F.lit(True))).alias("n_seen"))
    change = exact_change("o_position", "n_position")
    threshold = F.lit(min_change).cast("decimal(12,2)")
    status = (F.when(F.col("n_seen").isNull(), "gone")
              .when(F.col("o_seen").isNull(), "new")
              .when(change >= threshold, "improved")
              .when(change <= -threshold, "declined"))
    return j.select(*pair, *KEY, status.alias("status"))
