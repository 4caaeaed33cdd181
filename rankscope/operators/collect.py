"""The collector as Spark jobs: check watchlist entries against search facts.

A collector run checks every watchlist entry (domain, keyword, country) over
a lagged reporting period, run date minus 10 days to minus 3 days, both
inclusive (the search service needs a few days to settle). An entry whose
key has current facts in the period is ``ok`` with summed clicks and
impressions, impression-weighted position and CTR; otherwise ``no_data``.

Instead of one request per entry, all entries are answered by one left join
from the entries to the facts rolled up per key (and run). Facts are first
reduced to watched keys with a semi join, so the rollup only touches rows
that can matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, as_date, safe_ratio
from rankscope.functions.facts import sound_facts

PERIOD_START_DAYS = 10
PERIOD_END_DAYS = 3


def run_schedule(spark: SparkSession, first: str | dt.date, last: str | dt.date,
                 weekdays: tuple[int, ...] = (2, 5), at: str = "07:00:00") -> DataFrame:
    """Scheduled runs between two dates: run_date, checked_at, period bounds.

    ``weekdays`` uses Spark's ``dayofweek`` numbering (1 = Sunday, 2 = Monday,
    5 = Thursday). The table has one row per run, bounded by the calendar.
    """
    first, last = as_date(first), as_date(last)
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    return with_period(days.where(F.dayofweek("run_date").isin(list(weekdays))), at)


def with_period(runs: DataFrame, at: str = "07:00:00") -> DataFrame:
    return runs.select(
        "run_date",
        F.to_timestamp_ntz(F.concat(F.col("run_date").cast("string"), F.lit(" " + at)))
        .alias("checked_at"),
        F.date_sub("run_date", PERIOD_START_DAYS).alias("period_start"),
        F.date_sub("run_date", PERIOD_END_DAYS).alias("period_end"))


def watched_facts(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Current facts of watched keys only."""
    keys = entries.select(*KEY).distinct()
    return sound_facts(facts.where(F.col("keyword").isNotNull()).join(keys, KEY, "left_semi"))


def _metrics(imp: str, clk: str, wpos: str):
    return [F.col(clk).alias("clicks"), F.col(imp).alias("impressions"),
            safe_ratio(F.col(wpos), F.col(imp)).alias("position"),
            safe_ratio(F.col(clk), F.col(imp)).alias("ctr")]


def totals_for_period(facts: DataFrame, start, end) -> DataFrame:
    """Per key over one inclusive period: clicks, impressions, position, ctr."""
    period = facts.where(F.col("day").between(F.lit(as_date(start)), F.lit(as_date(end))))
    agg = period.groupBy(*KEY).agg(
        F.sum("impressions").alias("_imp"), F.sum("clicks").alias("_clk"),
        F.sum(F.col("position") * F.col("impressions")).alias("_wpos"))
    return agg.select(*KEY, *_metrics("_imp", "_clk", "_wpos"))


def totals_per_run(facts: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run and key: totals over that run's period.

    Facts are rolled up per key and day first; each day is then routed to
    the runs whose period covers it (at most 8 candidate dates, kept only if
    they are scheduled runs), which keeps the join an equi-join on run_date.
    """
    daily = facts.groupBy(*KEY, "day").agg(
        F.sum("impressions").alias("imp"), F.sum("clicks").alias("clk"),
        F.sum(F.col("position") * F.col("impressions")).alias("wpos"))
    routed = daily.withColumn("run_date", F.explode(F.sequence(
        F.date_add("day", PERIOD_END_DAYS), F.date_add("day", PERIOD_START_DAYS))))
    agg = (routed.join(runs.select("run_date"), "run_date")
           .groupBy("run_date", *KEY).agg(
               F.sum("imp").alias("_imp"), F.sum("clk").alias("_clk"),
               F.sum("wpos").alias("_wpos")))
    return agg.select("run_date", *KEY, *_metrics("_imp", "_clk", "_wpos"))


def classify(entries: DataFrame, totals: DataFrame, on: list[str]) -> DataFrame:
    """Left join entries to totals; ``ok`` where facts matched, else ``no_data``."""
    joined = entries.join(totals, on, "left")
    ok = F.col("impressions").isNotNull()
    return joined.withColumn("outcome", F.when(ok, "ok").otherwise("no_data"))


def documents_in_effect(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """For every run and path, the document version in effect at ``checked_at``.

    A version is in effect from its ``updated_at`` until the next version of
    the same path (ties on ``updated_at`` go to the greatest doc_id). Each
    version is expanded to the calendar dates it covers and equi-joined to
    the runs on run_date, so no range join is needed.
    """
    order = Window.partitionBy("path").orderBy("updated_at", "doc_id")
    spans = docs.withColumn("_until", F.lead("updated_at").over(order))
    last_run = runs.agg(F.max("run_date")).scalar()
    days = spans.withColumn("run_date", F.explode(F.sequence(
        F.to_date("updated_at"),
        F.least(F.coalesce(F.to_date("_until"), last_run), last_run))))
    return (days.join(runs, "run_date")
            .where((F.col("updated_at") <= F.col("checked_at"))
                   & (F.col("_until").isNull() | (F.col("checked_at") < F.col("_until"))))
            .drop("_until"))
