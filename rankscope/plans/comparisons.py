"""Jobs that compare two checks of the stored ranking history.

The default comparison takes the checks of two calendar days, keeps one row
per key and side (the day's last check), and labels keys improved, declined,
new or gone with a threshold of one position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.columns import on_day
from rankscope.functions.history import check_on, latest_per_key
from rankscope.operators import diff as diff_ops
from rankscope.operators import keyword_compare as kc
from rankscope.sources.tables import rankings

OLD_DAY = "2025-05-01"
NEW_DAY = "2025-05-05"
STORE = "sc-domain:velkosklad-domov.example"


def _diff(spark, data_dir, old_day, new_day, min_change=1.0, verbose=False, domain=None):
    history = rankings(spark, data_dir)
    return diff_ops.snapshot_diff(check_on(history, old_day), check_on(history, new_day),
                                  min_change=min_change, verbose=verbose, domain=domain)


def snapshot_diff(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                  new_day: str = NEW_DAY, min_change: float = 1.0, verbose: bool = False,
                  domain: str | None = None) -> DataFrame:
    return _diff(spark, data_dir, old_day, new_day, min_change, verbose, domain)


def diff_improvements(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                      new_day: str = NEW_DAY, min_change: float = 1.0,
                      sort: str = "change",
                      domain: str | None = None) -> DataFrame:
    return diff_ops.diff_improvements(
        _diff(spark, data_dir, old_day, new_day, min_change, domain=domain), sort)


def diff_declines(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                  new_day: str = NEW_DAY, min_change: float = 1.0,
                  sort: str = "change",
                      domain: str | None = None) -> DataFrame:
    return diff_ops.diff_declines(
        _diff(spark, data_dir, old_day, new_day, min_change, domain=domain), sort)


def diff_new(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
             new_day: str = NEW_DAY,
             domain: str | None = None) -> DataFrame:
    return diff_ops.diff_new(_diff(spark, data_dir, old_day, new_day, domain=domain))


def diff_gone(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
              new_day: str = NEW_DAY,
             domain: str | None = None) -> DataFrame:
    return diff_ops.diff_gone(_diff(spark, data_dir, old_day, new_day, domain=domain))


def diff_unchanged(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                   new_day: str = NEW_DAY, sort: str = "change",
                      domain: str | None = None) -> DataFrame:
    return diff_ops.diff_unchanged(
        _diff(spark, data_dir, old_day, new_day, verbose=True, domain=domain), sort)


def diff_summary(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                 new_day: str = NEW_DAY, min_change: float = 1.0,
                 domain: str | None = None) -> DataFrame:
    return diff_ops.diff_summary(_diff(spark, data_dir, old_day, new_day, min_change, domain=domain))


def store_diff(spark: SparkSession, data_dir: str, domain: str = STORE,
               old_day: str = OLD_DAY, new_day: str = NEW_DAY,
               min_change: float = 0.5) -> DataFrame:
    return _diff(spark, data_dir, old_day, new_day, min_change, domain=domain).drop(
        "old_checked_at", "new_checked_at")


def two_latest_days(history: DataFrame) -> tuple:
    """The latest check date and the latest earlier one, as scalar subqueries."""
    newest = history.select(F.max(F.to_date("checked_at"))).scalar()
    previous = (history.where(F.col("checked_at") < newest.cast("timestamp_ntz"))
                .select(F.max(F.to_date("checked_at"))).scalar())
    return newest, previous


def diff_latest(spark: SparkSession, data_dir: str, min_change: float = 1.0,
                verbose: bool = False, domain: str | None = None) -> DataFrame:
    """The comparison between the two most recent check dates (same options)."""
    history = rankings(spark, data_dir)
    newest, previous = two_latest_days(history)
    new = latest_per_key(history.where(_within_day("checked_at", newest)))
    old = latest_per_key(history.where(_within_day("checked_at", previous)))
    return diff_ops.snapshot_diff(old, new, min_change=min_change, verbose=verbose, domain=domain)


def _within_day(ts: str, day: Column) -> Column:
    col = F.col(ts)
    return (col >= day.cast("timestamp_ntz")) & (
        col < F.date_add(day, 1).cast("timestamp_ntz"))


def _sides(spark, data_dir, old_day, new_day):
    history = rankings(spark, data_dir)
    old = history.where(on_day("checked_at", old_day)).dropDuplicates()
    new = history.where(on_day("checked_at", new_day)).dropDuplicates()
    return old, new


def keyword_compare(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                    new_day: str = NEW_DAY) -> DataFrame:
    return kc.keyword_compare(*_sides(spark, data_dir, old_day, new_day))


def keyword_compare_new(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                        new_day: str = NEW_DAY) -> DataFrame:
    return kc.keyword_compare_new(*_sides(spark, data_dir, old_day, new_day))


def keyword_compare_lost(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                         new_day: str = NEW_DAY) -> DataFrame:
    return kc.keyword_compare_lost(*_sides(spark, data_dir, old_day, new_day))


def keyword_compare_summary(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                            new_day: str = NEW_DAY) -> DataFrame:
    return kc.keyword_compare_summary(*_sides(spark, data_dir, old_day, new_day))

