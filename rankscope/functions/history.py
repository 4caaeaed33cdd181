"""Selecting observations from the ranking history.

The history keeps every observation, including exact repeats from re-loads
and several checks of one key on one day. Comparisons read it as one row per
key and check: the latest check wins, and among rows stamped at the same time
the best position, then the highest volume, clicks and impressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, on_day


def clustered_by_key(rankings: DataFrame) -> DataFrame:
    """Hash-partition the history by (domain, keyword, country).

    The history holds one row per key and check, so no key is large. One
    exchange on the key then serves every later step keyed by it (exact
    de-duplication, per-date selection, windows and aggregates per key),
    instead of one exchange per step.
    """
    return rankings.repartition(*KEY)


def observation_order() -> list[Column]:
    return [F.col("checked_at").desc(), F.col("position").asc(),
            F.col("volume").desc_nulls_last(), F.col("clicks").desc(),
            F.col("impressions").desc()]


def latest_per_key(df: DataFrame, extra: list[str | Column] | None = None,
                   order: list[Column] | None = None) -> DataFrame:
    """One row per key (and ``extra`` columns, e.g. the check date)."""
    parts = [F.col(c) for c in KEY] + [F.col(c) if isinstance(c, str) else c
                                       for c in (extra or [])]
    w = Window.partitionBy(*parts).orderBy(*(order or observation_order()))
    return (df.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def with_check_date(df: DataFrame) -> DataFrame:
    return df.withColumn("check_date", F.to_date("checked_at"))


def per_key_and_date(rankings: DataFrame) -> DataFrame:
    """One observation per key and calendar date of ``checked_at``."""
    return latest_per_key(with_check_date(rankings), extra=["check_date"])


def check_on(rankings: DataFrame, day: str | dt.date) -> DataFrame:
    """Rows checked on ``day``, one per key."""
    return latest_per_key(rankings.where(on_day("checked_at", day)))


def latest_check(rankings: DataFrame, by: str = "checked_at") -> DataFrame:
    """Rows of the latest check; exact repeated rows count once.

    With ``by="checked_at"`` the latest check is every row whose check time
    equals the global maximum (an uncorrelated scalar subquery over one
    column). With ``by="run_date"`` (histories written partitioned by run
    date) it is every row of the newest run date, which also prunes the scan
    to that one partition, and keeps rows of one run stamped in different
    seconds together.
    """
    if by not in ("checked_at", "run_date"):
        raise ValueError(f"latest check by {by!r}; expected checked_at or run_date")
    newest = rankings.select(F.max(by)).scalar()
    return rankings.where(F.col(by) == newest).dropDuplicates()
