"""Reports over the ranking history.

Each function takes the history (``rankings``) and returns a lazy DataFrame.
"Latest check" means rows whose ``checked_at`` equals the greatest one in the
table; the maximum is an uncorrelated scalar subquery over one column.
Limits appear only where a top-k is the report itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, contains_pattern, exact_change, store_label
from rankscope.functions.history import clustered_by_key, latest_check, latest_per_key


def _key_asc():
    return [F.col(c).asc() for c in KEY]


def newest_slice(history: DataFrame, n: int) -> DataFrame:
    """Rows whose ``checked_at`` is among the ``n`` newest distinct values.

    Every distinct check time holds at least one distinct row, so the ``n``
    newest distinct rows all lie in this slice; de-duplicating only the slice
    avoids shuffling the whole history for a top-``n`` report.
    """
    times = history.select("checked_at").distinct().orderBy(F.col("checked_at").desc()).limit(n)
    cutoff = times.select(F.min("checked_at")).scalar()
    return history.where(F.col("checked_at") >= cutoff)


def latest_rankings(history: DataFrame, by: str = "checked_at") -> DataFrame:
    """All rows of the latest check, best position first."""
    return (latest_check(history, by)
            .select(store_label().alias("store"), *KEY, "position", "impressions",
                    "clicks", (F.col("ctr") * 100).alias("ctr_percent"),
                    F.to_date("checked_at").alias("date"))
            .orderBy("position", *_key_asc()))


def best_performers(history: DataFrame, n: int = 10, by: str = "checked_at") -> DataFrame:
    """The ``n`` best-placed rows of the latest check across all stores."""
    return (latest_check(history, by)
            .orderBy(F.col("position").asc(), *_key_asc(), F.col("impressions").desc(),
                     F.col("clicks").desc())
            .limit(n)
            .select(store_label().alias("store"), *KEY, "position", "impressions",
                    "clicks", (F.col("ctr") * 100).alias("ctr_percent")))


def worst_performers(history: DataFrame, threshold: float = 10.0,
                     by: str = "checked_at") -> DataFrame:
    """Rows of the latest check placed strictly below ``threshold``, worst first."""
    return (latest_check(history, by)
            .where(F.col("position") > threshold)
            .select(store_label().alias("store"), *KEY, "position", "impressions", "clicks")
            .orderBy(F.col("position").desc(), *_key_asc()))


def keyword_trends(history: DataFrame, pattern: str, n: int = 20) -> DataFrame:
    """The ``n`` newest observations of keywords containing ``pattern``.

    ``%`` and ``_`` in the pattern are wildcards and only A-Z fold case, so
    accented letters match only themselves.
    """
    matching = history.where(contains_pattern("keyword", pattern))
    return (newest_slice(matching, n).dropDuplicates()
            .orderBy(F.col("checked_at").desc(), *_key_asc(), F.col("position").asc(),
                     F.col("impressions").desc(), F.col("clicks").desc())
            .limit(n)
            .select(F.to_date("checked_at").alias("date"), store_label().alias("store"),
                    "position", "impressions", "clicks",
                    (F.col("ctr") * 100).alias("ctr_percent")))


def _overview_aggs():
    return [F.count("*").alias("keywords"),
            F.avg("position").alias("avg_position"),
            F.min("position").alias("best_position"),
            F.max("position").alias("worst_position"),
            F.sum("impressions").alias("total_impressions"),
            F.sum("clicks").alias("total_clicks"),
            F.avg(F.col("ctr") * 100).alias("avg_ctr_percent")]


def store_overview(history: DataFrame, by: str = "checked_at") -> DataFrame:
    """Per store in the latest check: counts, plain mean/best/worst position,
    totals and the plain mean CTR in percent."""
    return (latest_check(history, by).groupBy("domain").agg(*_overview_aggs())
            .select(store_label().alias("store"), "domain", "keywords", "avg_position",
                    "best_position", "worst_position", "total_impressions",
                    "total_clicks", "avg_ctr_percent")
            .orderBy("avg_position", "domain"))


def recent_observations(history: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest observations."""
    return (newest_slice(history, n).dropDuplicates()
            .orderBy(F.col("checked_at").desc(), *_key_asc(), F.col("position").asc(),
                     F.col("impressions").desc())
            .limit(n)
            .select("domain", "keyword", "position", "impressions", "checked_at"))


def keyword_history(history: DataFrame, domain: str, keyword: str) -> DataFrame:
    """Every observation of one exact domain and keyword, in any country."""
    return (history.where((F.col("domain") == domain) & (F.col("keyword") == keyword))
            .dropDuplicates()
            .select("keyword", "country", "position", "impressions", "checked_at")
            .orderBy(F.col("checked_at").desc(), "country"))


def store_latest(history: DataFrame, domain: str, by: str = "checked_at") -> DataFrame:
    """One domain's rows in the latest check of the whole table, best first."""
    return (latest_check(history, by).where(F.col("domain") == domain)
            .select("keyword", "country", "position", "clicks", "impressions", "ctr")
            .orderBy("position", "keyword", "country"))


def keyword_daily_positions(history: DataFrame, domain: str, keyword: str) -> DataFrame:
    """Like ``keyword_history`` with the check date; not aggregated."""
    return (history.where((F.col("domain") == domain) & (F.col("keyword") == keyword))
            .dropDuplicates()
            .select(F.to_date("checked_at").alias("date"), "keyword", "country",
                    "position", "impressions")
            .orderBy(F.col("date").desc(), "country"))


def position_changes(history: DataFrame) -> DataFrame:
    """Each key's newest observation against its previous one.

    Only the two newest rows per key are needed, so the window keeps at most
    two rows per key before ``lead`` pairs them.
    """
    w = Window.partitionBy(*KEY).orderBy(
        F.col("checked_at").desc(), F.col("position").asc(),
        F.col("volume").desc_nulls_last(), F.col("clicks").desc(),
        F.col("impressions").desc())
    top2 = (clustered_by_key(history).dropDuplicates().withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= 2))
    paired = (top2.withColumn("previous", F.lead("position").over(w))
              .where(F.col("_rn") == 1))
    delta = exact_change("previous", "position")
    magnitude = F.round(F.abs(delta), 1).cast("string")
    label = (F.when(F.col("previous").isNull(), F.lit("NEW"))
             .when(delta > 0, F.concat(F.lit("↑ "), magnitude))
             .when(delta < 0, F.concat(F.lit("↓ "), magnitude))
             .otherwise(F.lit("→ 0")))
    return (paired.select(
        store_label().alias("store"), *KEY,
        F.col("position").alias("current"), "previous",
        delta.cast("double").alias("delta"), label.alias("change"),
        F.to_date("checked_at").alias("date"))
        .orderBy(F.coalesce(F.abs("delta"), F.lit(999.0)).desc(), *_key_asc()))


def history_export_rows(history: DataFrame) -> DataFrame:
    """The whole history as exported: ten columns, no volume, newest first.

    Repeated rows are kept; the order is checked_at descending, then domain
    and keyword by code point.
    """
    return (history.select("domain", "keyword", "country", "position", "clicks",
                           "impressions", "ctr", "period_start", "period_end",
                           "checked_at")
            .orderBy(F.col("checked_at").desc(), "domain", "keyword"))


def latest_entries(history: DataFrame, by: str = "checked_at") -> DataFrame:
    """Keys present in the latest check (one row per key)."""
    return latest_per_key(latest_check(history, by)).select(*KEY)


def striking_distance(history: DataFrame, best: float = 3.0, worst: float = 20.0,
                      by: str = "checked_at") -> DataFrame:
    """Keys of the latest check just off the top: position above ``best`` and
    at most ``worst``, biggest search volume first.

    These are the keywords where a small gain moves traffic most, so they
    head the list of pages to work on.
    """
    return (latest_check(history, by)
            .where((F.col("position") > best) & (F.col("position") <= worst))
            .select(store_label().alias("store"), *KEY, "volume", "position", "impressions",
                    "clicks", (F.col("ctr") * 100).alias("ctr_percent"))
            .orderBy(F.col("volume").desc_nulls_last(), F.col("position").asc(), *_key_asc()))
