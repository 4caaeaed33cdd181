"""Rollups and audits over delivered search-performance rows.

Unless stated, a job reads the *current facts*: valid rows, one preferred
version per natural key (see ``functions.facts``). Filters on the natural-key
columns (day, keyword) are applied before the version selection so they
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import FACT_KEY, KEY, between_days, safe_ratio
from rankscope.functions.facts import (current_facts, current_measures, fact_is_valid,
                                       fact_reject_reason, version_order)

FACT_COLUMNS = ["day", "domain", "page", "keyword", "country", "device", "impressions",
                "clicks", "position", "loaded_at"]


def _totals(prefix: str = ""):
    weighted = F.sum(F.col("position") * F.col("impressions"))
    return [F.sum("impressions").alias(f"{prefix}impressions"),
            F.sum("clicks").alias(f"{prefix}clicks"),
            safe_ratio(weighted, F.sum("impressions")).alias(f"{prefix}position")]


def facts_validate(facts: DataFrame) -> DataFrame:
    """Every row that breaks a rule, with the first rule it breaks."""
    return (facts.withColumn("reason", fact_reject_reason())
            .where(F.col("reason").isNotNull()))


def facts_current(facts: DataFrame) -> DataFrame:
    """One current row per natural key; a later load replaces an earlier one."""
    return current_facts(facts).select(*FACT_COLUMNS)


def facts_daily_domain(facts: DataFrame) -> DataFrame:
    """Per property and day: rows, impressions, clicks, weighted position, CTR."""
    return (current_measures(facts, ["domain", "day"], ["domain", "day"]).groupBy("domain", "day").agg(
        F.count("*").alias("rows"), *_totals())
        .withColumn("ctr", safe_ratio(F.col("clicks"), F.col("impressions")))
        .select("domain", "day", "rows", "impressions", "clicks", "position", "ctr"))


def facts_daily_keyword(facts: DataFrame) -> DataFrame:
    """Per key and day across pages and devices, with the number of pages.

    Facts are dealt out by key and day once, for the version selection and both counts.
    """
    named = facts.where(F.col("keyword").isNotNull())
    return (current_facts(named, [*KEY, "day"]).groupBy(*KEY, "day").agg(
        *_totals(), F.countDistinct("page").alias("pages")))


def keyword_performance(facts: DataFrame, start, end) -> DataFrame:
    """One row per key over an inclusive reporting period."""
    period = facts.where(between_days("day", start, end) & F.col("keyword").isNotNull())
    return (current_facts(period).groupBy(*KEY).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"),
        safe_ratio(F.sum(F.col("position") * F.col("impressions")),
                   F.sum("impressions")).alias("position"))
        .withColumn("ctr", safe_ratio(F.col("clicks"), F.col("impressions"))))


def facts_arrival_lag(facts: DataFrame, lag_days: int = 3) -> DataFrame:
    """How much of each day's final impressions was known ``lag_days`` after it.

    One window over the natural key serves both: in version order the first
    row is the final version, and the first early row is the best early one.
    """
    valid = facts.where(fact_is_valid())
    cutoff = F.date_add("day", lag_days + 1).cast("timestamp_ntz")
    early = F.col("loaded_at") < cutoff
    versions = Window.partitionBy(*FACT_KEY).orderBy(*version_order())
    so_far = versions.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = valid.select("day", "impressions", early.alias("_early"),
                          F.row_number().over(versions).alias("_final_rank"),
                          F.count_if(early).over(so_far).alias("_early_rank"))
    return (ranked.groupBy("day").agg(
        F.sum(F.when(F.col("_final_rank") == 1, F.col("impressions"))).alias("final_impressions"),
        F.coalesce(F.sum(F.when((F.col("_early_rank") == 1) & F.col("_early"),
                                F.col("impressions"))), F.lit(0)).alias("impressions_at_lag3"))
        .withColumn("share", safe_ratio(F.col("impressions_at_lag3"), F.col("final_impressions"))))


def facts_load_audit(facts: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per load date: rows, distinct rows, revisions, late and invalid rows.

    Rows are clustered by the natural key once; the exact de-duplication
    and the first load per key then share that exchange. The natural key
    includes page and device, so no cluster is large.
    """
    load_date = F.to_date("loaded_at")
    per_load = facts.groupBy(load_date.alias("load_date")).agg(F.count("*").alias("rows"))
    distinct = facts.repartition(*FACT_KEY).dropDuplicates()
    first_load = F.min("loaded_at").over(Window.partitionBy(*FACT_KEY))
    flagged = (distinct.withColumn("_first", first_load)
               .withColumn("load_date", load_date))
    counts = flagged.groupBy("load_date").agg(
        F.count("*").alias("distinct_rows"),
        F.count_if(F.col("loaded_at") > F.col("_first")).alias("revisions"),
        F.count_if(F.datediff("load_date", "day") > late_after_days).alias("late"),
        F.count_if(~F.coalesce(fact_is_valid(), F.lit(False))).alias("invalid"))
    return per_load.join(counts, "load_date").select(
        "load_date", "rows", "distinct_rows", "revisions", "late", "invalid")


def ctr_by_position(facts: DataFrame, last_bucket: int = 21) -> DataFrame:
    """Observed CTR by the integer part of the position; the tail is one bucket."""
    bucket = (F.when(F.col("position") < last_bucket, F.floor("position"))
              .otherwise(F.lit(last_bucket)).cast("int"))
    return (current_measures(facts, []).groupBy(bucket.alias("bucket")).agg(
        F.count("*").alias("rows"), F.sum("impressions").alias("impressions"),
        F.sum("clicks").alias("clicks"))
        .withColumn("ctr", safe_ratio(F.col("clicks"), F.col("impressions"))))


def device_split(facts: DataFrame) -> DataFrame:
    """Per property and device: totals, weighted position and impression share.

    The share divides by the property's total with a window over the already
    aggregated (domain, device) rows, which number a handful per property.
    """
    current = current_measures(facts, ["domain", "day", "device"], ["domain", "day"])
    per_device = current.groupBy("domain", "device").agg(*_totals())
    domain_total = F.sum("impressions").over(Window.partitionBy("domain"))
    return per_device.withColumn("impression_share",
                                 safe_ratio(F.col("impressions"), domain_total))


def anonymized_share(facts: DataFrame) -> DataFrame:
    """Per property and month: the part of traffic reported without a query."""
    anon = F.col("anonymized")
    return (current_measures(facts, ["domain", "day", F.col("keyword").isNull().alias("anonymized")], ["domain", "day"])
            .groupBy("domain", F.trunc("day", "month").alias("month")).agg(
                F.sum("impressions").alias("impressions"),
                F.sum("clicks").alias("clicks"),
                F.coalesce(F.sum(F.when(anon, F.col("impressions"))), F.lit(0))
                .alias("anonymized_impressions"),
                F.coalesce(F.sum(F.when(anon, F.col("clicks"))), F.lit(0))
                .alias("anonymized_clicks"))
            .withColumn("anonymized_share",
                        safe_ratio(F.col("anonymized_impressions"), F.col("impressions"))))


def rolling_keyword_position(facts: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day totals per key, for every day the key has data.

    Facts are first rolled up to one row per key and day, so each key's
    window holds at most one row per calendar day. They are dealt out by key
    once, for the version selection, the rollup and the window.
    """
    named = facts.where(F.col("keyword").isNotNull())
    daily = (current_facts(named, KEY).groupBy(*KEY, "day").agg(
        F.sum("impressions").alias("imp"), F.sum("clicks").alias("clk"),
        F.sum(F.col("position") * F.col("impressions")).alias("wpos")))
    w = (Window.partitionBy(*KEY).orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        *KEY, "day",
        F.sum("imp").over(w).alias("impressions_7d"),
        F.sum("clk").over(w).alias("clicks_7d"),
        safe_ratio(F.sum("wpos").over(w), F.sum("imp").over(w)).alias("position_7d"),
        F.count("*").over(w).alias("days_7d"))


def top_pages_per_keyword(facts: DataFrame, start, end) -> DataFrame:
    """Per key: the landing page with most impressions in a period and its share.

    Ties go to the smallest page by code point: ``min_by`` over the ordering
    (fewest negated impressions, then page) picks it in one aggregate.
    """
    period = facts.where(between_days("day", start, end) & F.col("keyword").isNotNull())
    per_page = current_facts(period).groupBy(*KEY, "page").agg(
        F.sum("impressions").alias("page_impressions"))
    top = F.min_by(F.struct("page", "page_impressions"),
                   F.struct((-F.col("page_impressions")).alias("neg"), F.col("page")))
    return (per_page.groupBy(*KEY).agg(
        top.alias("_top"),
        F.sum("page_impressions").alias("key_impressions"),
        F.count("*").alias("pages"))
        .select(*KEY, F.col("_top.page").alias("page"),
                F.col("_top.page_impressions").alias("page_impressions"),
                "key_impressions",
                safe_ratio(F.col("_top.page_impressions"), F.col("key_impressions"))
                .alias("share"), "pages"))


def distinct_queries_approx(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct queries per property and month (HyperLogLog++).

    ``rsd`` is the relative standard deviation of the estimate; 0.01 keeps
    the estimate well within a few percent while the sketch stays a few KB.
    """
    return (facts.where(F.col("keyword").isNotNull())
            .groupBy("domain", F.trunc("day", "month").alias("month")).agg(
                F.count("*").alias("rows"),
                F.approx_count_distinct("keyword", rsd).alias("queries_approx")))


def position_quantiles_approx(facts: DataFrame, start, end, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of row positions per property."""
    period = facts.where(between_days("day", start, end))
    q = F.percentile_approx("position", [0.5, 0.9], accuracy)
    return (current_facts(period).groupBy("domain").agg(
        F.count("*").alias("rows"), q.alias("_q"))
        .select("domain", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def keyword_cannibalization(facts: DataFrame, start, end, min_share: float = 0.1) -> DataFrame:
    """Keys whose impressions in a period split across several landing pages.

    A page competes for a key when it draws at least ``min_share`` of the
    key's impressions; keys with two or more competing pages are returned with
    the number of competing pages and the two biggest pages with their shares
    (ties by page in code point order). Work is two aggregations over
    (key, page) totals, so a key with many pages costs one row per page; at
    most ``1 / min_share`` pages per key can compete, which bounds the list
    gathered per key.
    """
    period = facts.where(between_days("day", start, end) & F.col("keyword").isNotNull())
    per_page = current_facts(period).groupBy(*KEY, "page").agg(
        F.sum("impressions").alias("page_impressions"))
    totals = per_page.groupBy(*KEY).agg(F.sum("page_impressions").alias("key_impressions"))
    shared = (per_page.join(totals, KEY)
              .withColumn("share", safe_ratio(F.col("page_impressions"), F.col("key_impressions")))
              .where(F.col("share") >= min_share))
    ranked = F.sort_array(F.collect_list(F.struct(
        (-F.col("page_impressions")).alias("neg"), F.col("page"), F.col("share"))))
    return (shared.groupBy(*KEY, "key_impressions").agg(
        F.count("*").alias("competing_pages"), F.slice(ranked, 1, 2).alias("_top"))
        .where(F.col("competing_pages") >= 2)
        .select(*KEY, "key_impressions", "competing_pages",
                F.col("_top")[0]["page"].alias("top_page"),
                F.col("_top")[0]["share"].alias("top_share"),
                F.col("_top")[1]["page"].alias("second_page"),
                F.col("_top")[1]["share"].alias("second_share")))
