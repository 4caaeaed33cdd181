"""Ready-made jobs over the delivered search-performance rows (``search_facts``).

Each job takes a Spark session and the folder that holds the tables and
returns a lazy DataFrame (the CTR fit returns its one fitted row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.columns import between_days
from rankscope.functions.facts import current_measures, fact_is_valid
from rankscope.operators import clusters, ctr_model
from rankscope.operators import facts as ops
from rankscope.sources.tables import search_facts

REPORT_START = "2025-06-20"
REPORT_END = "2025-06-27"
MONTH_START = "2025-06-01"
MONTH_END = "2025-06-30"


def facts_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.facts_validate(search_facts(spark, data_dir))


def facts_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.facts_current(search_facts(spark, data_dir))


def facts_daily_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.facts_daily_domain(search_facts(spark, data_dir))


def facts_daily_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.facts_daily_keyword(search_facts(spark, data_dir))


def keyword_performance(spark: SparkSession, data_dir: str, start: str = REPORT_START,
                        end: str = REPORT_END) -> DataFrame:
    return ops.keyword_performance(search_facts(spark, data_dir), start, end)


def facts_arrival_lag(spark: SparkSession, data_dir: str, lag_days: int = 3) -> DataFrame:
    return ops.facts_arrival_lag(search_facts(spark, data_dir), lag_days)


def facts_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.facts_load_audit(search_facts(spark, data_dir))


def ctr_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.ctr_by_position(search_facts(spark, data_dir))


def device_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.device_split(search_facts(spark, data_dir))


def anonymized_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.anonymized_share(search_facts(spark, data_dir))


def rolling_keyword_position(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    return ops.rolling_keyword_position(search_facts(spark, data_dir), days)


def top_pages_per_keyword(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                          end: str = MONTH_END) -> DataFrame:
    return ops.top_pages_per_keyword(search_facts(spark, data_dir), start, end)


def distinct_queries_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_queries_approx(search_facts(spark, data_dir))


def position_quantiles_approx(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                              end: str = MONTH_END) -> DataFrame:
    return ops.position_quantiles_approx(search_facts(spark, data_dir), start, end)


def ctr_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ctr_model.ctr_curve_fit(spark, current_measures(search_facts(spark, data_dir), []))


def keyword_page_clusters(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                          end: str = MONTH_END) -> DataFrame:
    facts = search_facts(spark, data_dir)
    edges = facts.where(between_days("day", start, end) & F.col("keyword").isNotNull()
                        & fact_is_valid())
    return clusters.keyword_page_clusters(edges)


def keyword_cannibalization(spark: SparkSession, data_dir: str, start: str = MONTH_START,
                            end: str = MONTH_END, min_share: float = 0.1) -> DataFrame:
    return ops.keyword_cannibalization(search_facts(spark, data_dir), start, end, min_share)
