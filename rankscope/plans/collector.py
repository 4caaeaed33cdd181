"""Collector jobs: build check results and ranking rows from search facts.

``collect_run`` answers one run, ``collect_backfill`` every scheduled run of a
date range (each with the watchlist version in effect at that run), and
``facts_vs_rankings`` reconciles stored ranking rows with the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, as_date, ntz, safe_ratio
from rankscope.functions.facts import current_measures
from rankscope.operators import collect
from rankscope.sources import watchlists as wl
from rankscope.sources.tables import rankings, search_facts, watch_docs

RUN_DATE = "2025-06-30"
BACKFILL_FIRST = "2025-03-13"
BACKFILL_LAST = "2025-09-01"
CHECK_TIME = "07:00:00"


def collect_run(spark: SparkSession, data_dir: str, run_date: str = RUN_DATE,
                at: str = CHECK_TIME) -> DataFrame:
    """Check every current watchlist entry for one run date."""
    day = as_date(run_date)
    checked_at = dt.datetime.combine(day, dt.time.fromisoformat(at))
    entries = wl.current_entries(watch_docs(spark, data_dir),
                                 as_of=ntz(checked_at))
    start = day - dt.timedelta(days=collect.PERIOD_START_DAYS)
    end = day - dt.timedelta(days=collect.PERIOD_END_DAYS)
    facts = search_facts(spark, data_dir).where(F.col("day").between(F.lit(start), F.lit(end)))
    totals = collect.totals_for_period(collect.watched_facts(facts, entries), start, end)
    checked = collect.classify(entries, totals, KEY)
    return checked.select(
        "account", *KEY, "volume", "position", "clicks", "impressions", "ctr",
        F.lit(start).alias("period_start"), F.lit(end).alias("period_end"),
        ntz(checked_at).alias("checked_at"), "outcome")


def collect_backfill(spark: SparkSession, data_dir: str, first: str = BACKFILL_FIRST,
                     last: str = BACKFILL_LAST, at: str = CHECK_TIME,
                     only: list | None = None) -> DataFrame:
    """Run the collector for every Monday and Thursday between two dates.

    ``only`` restricts the runs to the given run dates (used to resume).
    """
    runs = collect.run_schedule(spark, first, last, at=at)
    if only is not None:
        runs = runs.where(F.col("run_date").isin(list(only)))
    docs = watch_docs(spark, data_dir)
    in_effect = collect.documents_in_effect(docs.drop("body"), runs)
    parsed = wl.parse_documents(docs.join(in_effect.select("doc_id").distinct(), "doc_id",
                                          "left_semi"))
    entries = (wl.flatten_entries(parsed).drop("updated_at")
               .join(in_effect.select("doc_id", "run_date", "checked_at", "period_start",
                                      "period_end"), "doc_id"))
    facts = search_facts(spark, data_dir).where(
        F.col("day").between(F.lit(as_date(first) - dt.timedelta(days=collect.PERIOD_START_DAYS)),
                             F.lit(as_date(last) - dt.timedelta(days=collect.PERIOD_END_DAYS))))
    totals = collect.totals_per_run(collect.watched_facts(facts, entries), runs)
    checked = collect.classify(entries, totals, ["run_date", *KEY])
    return checked.select("run_date", "account", *KEY, "volume", "position", "clicks",
                          "impressions", "ctr", "period_start", "period_end", "checked_at",
                          "outcome")


def facts_vs_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored ranking row next to the facts of its key and period.

    Every ranking row's period is expanded to its days and equi-joined to the
    facts rolled up per key and day, so the work is linear in both inputs.
    Facts are dealt out by key once, for the choice of ranked keys, the version selection and the rollup.
    """
    ranks = (rankings(spark, data_dir).dropDuplicates()
             .where(F.col("period_start").isNotNull() & F.col("period_end").isNotNull()))
    facts = current_measures(search_facts(spark, data_dir).where(F.col("keyword").isNotNull())
                             .join(ranks.select(*KEY).distinct(), KEY, "left_semi"), [*KEY, "day"], KEY)
    daily = facts.groupBy(*KEY, "day").agg(
        F.sum("impressions").alias("imp"), F.sum("clicks").alias("clk"),
        F.sum(F.col("position") * F.col("impressions")).alias("wpos"))
    row_cols = ranks.columns
    expanded = ranks.withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    joined = expanded.join(daily, [*KEY, "day"], "left")
    per_row = joined.groupBy(*row_cols).agg(
        F.sum("imp").alias("imp"), F.sum("clk").alias("clk"), F.sum("wpos").alias("wpos"))
    return per_row.select(
        *KEY, "checked_at",
        F.col("position").alias("rank_position"),
        safe_ratio(F.col("wpos"), F.col("imp")).alias("facts_position"),
        F.col("clicks").alias("rank_clicks"),
        F.coalesce(F.col("clk"), F.lit(0)).alias("facts_clicks"),
        F.col("impressions").alias("rank_impressions"),
        F.coalesce(F.col("imp"), F.lit(0)).alias("facts_impressions"))
