"""Forecasts and anomaly flags per tracked key, from its own history.

Both work on one observation per key and check date (the day's last check)
and use windows partitioned by key, so the work spreads across the cluster
and the state per key is bounded by its number of check dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, safe_ratio
from rankscope.functions.facts import current_facts
from rankscope.functions.history import clustered_by_key, per_key_and_date


def position_forecast(history: DataFrame, alpha: float = 0.25, trend_window: int = 8,
                      default_gap: int = 3) -> DataFrame:
    """Forecast each key's position at its next check.

    Positions of one key fluctuate around a level more than they follow a
    line, so the forecast is the key's exponentially weighted mean position:
    the check ``k`` dates back weighs ``(1 - alpha) ** k``. On held-out last
    checks this beats repeating the last position. The output also carries
    the least-squares slope over the last ``trend_window`` dates (positions
    per day, positive = getting worse) and the expected next check date: the
    last date plus the key's median gap between checks.
    """
    daily = per_key_and_date(clustered_by_key(history)).select(*KEY, "check_date", "position")
    w = Window.partitionBy(*KEY).orderBy(F.col("check_date").desc())
    aged = (daily.withColumn("_age", F.row_number().over(w) - 1)
            .withColumn("_gap", F.datediff(F.col("check_date"), F.lead("check_date").over(w))))
    weight = F.pow(F.lit(1.0 - alpha), F.col("_age"))
    recent = F.col("_age") < trend_window
    fitted = aged.groupBy(*KEY).agg(
        F.count("*").alias("checks_used"),
        F.max("check_date").alias("last_date"),
        F.min_by("position", "_age").alias("last_position"),
        (F.sum(F.col("position") * weight) / F.sum(weight)).alias("forecast_position"),
        F.regr_slope(F.when(recent, F.col("position")),
                     F.when(recent, F.unix_date("check_date").cast("double"))).alias("slope"),
        F.percentile(F.when(recent, F.col("_gap")), 0.5).alias("median_gap"))
    gap = F.coalesce(F.round("median_gap").cast("int"), F.lit(default_gap))
    return fitted.select(*KEY, "last_date", "last_position",
                         F.date_add("last_date", gap).alias("next_date"), "forecast_position",
                         F.coalesce(F.col("slope"), F.lit(0.0)).alias("trend_per_day"),
                         "checks_used")


# Positions, and logarithms of clicks and impressions, vary by this much at least.
LEAST_SPREAD = 0.25


def _flag(scored: DataFrame, when_col: str, metrics: list[str], z_threshold: float,
          min_history: int, source: str) -> DataFrame:
    flags = []
    for name in metrics:
        # A key that never moved has no spread; its first move still counts as one.
        spread = F.greatest(F.col(f"_{name}_sd"), F.lit(LEAST_SPREAD))
        z = (F.col(f"_{name}") - F.col(f"_{name}_mean")) / spread
        flags.append(F.struct(F.lit(name).alias("metric"),
                              F.col(name).cast("double").alias("value"),
                              F.col(f"_{name}_mean").alias("expected"), z.alias("z")))
    exploded = scored.select(*KEY, F.col(when_col).alias("date"), "_n",
                             F.explode(F.array(*flags)).alias("f"))
    is_position = F.col("f.metric") == "position"
    return (exploded.where((F.col("_n") >= min_history) & (F.abs(F.col("f.z")) > z_threshold))
            .select(F.lit(source).alias("source"), *KEY, "date",
                    F.col("f.metric").alias("metric"), F.col("f.value").alias("value"),
                    F.when(is_position, F.col("f.expected"))
                    .otherwise(F.expm1(F.col("f.expected"))).alias("expected"),
                    F.col("f.z").alias("z"),
                    F.when(is_position, F.when(F.col("f.z") > 0, "worse").otherwise("better"))
                    .otherwise(F.when(F.col("f.z") > 0, "higher").otherwise("lower"))
                    .alias("direction")))


def _score(df: DataFrame, window: Window) -> DataFrame:
    metrics = {"position": F.col("position"),
               "clicks": F.log1p(F.col("clicks").cast("double")),
               "impressions": F.log1p(F.col("impressions").cast("double"))}
    for name, value in metrics.items():
        df = (df.withColumn(f"_{name}", value)
              .withColumn(f"_{name}_mean", F.avg(f"_{name}").over(window))
              .withColumn(f"_{name}_sd", F.stddev_pop(f"_{name}").over(window)))
    return df.withColumn("_n", F.count("*").over(window))


def ranking_anomalies(history: DataFrame, facts: DataFrame | None = None,
                      z_threshold: float = 3.0, min_history: int = 4,
                      baseline_days: int = 28, min_days: int = 7) -> DataFrame:
    """Unusual moves of tracked keys against their own past.

    Per check (``source = 'rankings'``): each key's position, clicks and
    impressions at a check date are compared with the mean and population
    standard deviation over the key's *earlier* check dates (at least
    ``min_history`` of them).

    Per day (``source = 'facts'``, when ``facts`` are given): the tracked
    keys' current facts are rolled up per key and day, and each day is
    compared with the previous ``baseline_days`` calendar days (at least
    ``min_days`` with data).

    Clicks and impressions are compared on a log scale, so a doubling counts
    the same at any traffic level; a metric is flagged beyond ``z_threshold``
    deviations. Windows are per key over at most one row per date.
    """
    metrics = ["position", "clicks", "impressions"]
    daily = per_key_and_date(clustered_by_key(history)).select(
        *KEY, "check_date", "position", "clicks", "impressions")
    past_checks = (Window.partitionBy(*KEY).orderBy("check_date")
                   .rowsBetween(Window.unboundedPreceding, -1))
    flagged = _flag(_score(daily, past_checks), "check_date", metrics, z_threshold,
                    min_history, "rankings")
    if facts is None:
        return flagged
    tracked = history.select(*KEY).distinct()
    named = facts.where(F.col("keyword").isNotNull()).join(tracked, KEY, "left_semi")
    per_day = current_facts(named).groupBy(*KEY, "day").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        safe_ratio(F.sum(F.col("position") * F.col("impressions")),
                   F.sum("impressions")).alias("position"))
    past_days = (Window.partitionBy(*KEY).orderBy(F.unix_date("day"))
                 .rangeBetween(-baseline_days, -1))
    return flagged.unionByName(_flag(_score(per_day, past_days), "day", metrics, z_threshold,
                                     min_days, "facts"))
