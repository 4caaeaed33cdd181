"""Ready-made jobs on what earns and costs clicks, over the delivered facts (``search_facts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.operators import clicks as ops
from rankscope.sources.tables import search_facts

BEFORE = ("2025-06-02", "2025-06-29")
AFTER = ("2025-06-30", "2025-07-27")
MONTHS = {"may": ("2025-05-01", "2025-05-31"), "jun": ("2025-06-01", "2025-06-30"),
          "jul": ("2025-07-01", "2025-07-31"), "aug": ("2025-08-01", "2025-08-31")}


def expected_clicks(spark: SparkSession, data_dir: str, start: str = "2025-06-01", end: str = "2025-06-30") -> DataFrame:
    """Which searches bring fewer clicks than their positions usually earn."""
    return ops.expected_clicks(search_facts(spark, data_dir), start, end)


def click_change_drivers(spark: SparkSession, data_dir: str, before: tuple[str, str] = BEFORE,
                         after: tuple[str, str] = AFTER) -> DataFrame:
    """Why each property's clicks changed between two periods of four weeks."""
    return ops.click_change_drivers(search_facts(spark, data_dir), before, after)


def page_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing pages that lose clicks month after month."""
    return ops.page_decay(search_facts(spark, data_dir), MONTHS)


def landing_page_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches for which another landing page took over."""
    return ops.landing_page_switches(search_facts(spark, data_dir))


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property's months, compared with the month before."""
    return ops.monthly_report(search_facts(spark, data_dir))
