"""Ready-made report jobs over the stored ranking history.

Each job takes a Spark session and the folder that holds the tables, reads
``rankings`` and returns a lazy DataFrame. Report parameters are keyword
arguments with everyday defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.operators import forecasting, reports, trends
from rankscope.sources.tables import rankings, search_facts

WATCHED_DOMAIN = "sc-domain:velkosklad-domov.example"
WATCHED_KEYWORD = "drevená polica"


def latest_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_rankings(rankings(spark, data_dir))


def best_performers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.best_performers(rankings(spark, data_dir), n)


def worst_performers(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    return reports.worst_performers(rankings(spark, data_dir), threshold)


def keyword_trends(spark: SparkSession, data_dir: str, pattern: str = "polica",
                   n: int = 20) -> DataFrame:
    return reports.keyword_trends(rankings(spark, data_dir), pattern, n)


def store_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.store_overview(rankings(spark, data_dir))


def recent_observations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.recent_observations(rankings(spark, data_dir), n)


def keyword_history(spark: SparkSession, data_dir: str, domain: str = WATCHED_DOMAIN,
                    keyword: str = WATCHED_KEYWORD) -> DataFrame:
    return reports.keyword_history(rankings(spark, data_dir), domain, keyword)


def store_latest(spark: SparkSession, data_dir: str, domain: str = WATCHED_DOMAIN) -> DataFrame:
    return reports.store_latest(rankings(spark, data_dir), domain)


def keyword_daily_positions(spark: SparkSession, data_dir: str, domain: str = WATCHED_DOMAIN,
                            keyword: str = WATCHED_KEYWORD) -> DataFrame:
    return reports.keyword_daily_positions(rankings(spark, data_dir), domain, keyword)


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.position_changes(rankings(spark, data_dir))


def history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.history_export_rows(rankings(spark, data_dir))


def history_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.history_compact(rankings(spark, data_dir))


def keyword_volatility(spark: SparkSession, data_dir: str, min_checks: int = 3) -> DataFrame:
    return trends.keyword_volatility(rankings(spark, data_dir), min_checks)


def rank_drop_alerts(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    return trends.rank_drop_alerts(rankings(spark, data_dir), steps)


def share_of_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.share_of_top10(rankings(spark, data_dir))


def store_overview_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.store_overview_by_date(rankings(spark, data_dir))


def diff_series(spark: SparkSession, data_dir: str, min_change: float = 1.0) -> DataFrame:
    return trends.diff_series(rankings(spark, data_dir), min_change)


def position_forecast(spark: SparkSession, data_dir: str, alpha: float = 0.25) -> DataFrame:
    return forecasting.position_forecast(rankings(spark, data_dir), alpha)


def ranking_anomalies(spark: SparkSession, data_dir: str, z_threshold: float = 3.0) -> DataFrame:
    return forecasting.ranking_anomalies(rankings(spark, data_dir), search_facts(spark, data_dir),
                                         z_threshold)


def striking_distance(spark: SparkSession, data_dir: str, best: float = 3.0,
                      worst: float = 20.0) -> DataFrame:
    return reports.striking_distance(rankings(spark, data_dir), best, worst)
