"""Comparing two checks of the ranking history key by key.

``snapshot_diff`` matches the two sides on (domain, keyword, country) with one
full outer join and labels every key: improved, declined, unchanged, new or
gone. ``change`` is old minus new position, computed on exact 2-decimal
values, so a positive change is an improvement. The other functions here are
views of one diff.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, exact_change

SORTS = ("change", "volume", "position")


def _side(df: DataFrame, prefix: str, by: list[str]) -> DataFrame:
    cols = ["volume", "position", "clicks", "impressions", "checked_at"]
    return df.select(*by, *KEY, *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def snapshot_diff(old: DataFrame, new: DataFrame, min_change: float = 1.0,
                  verbose: bool = False, domain: str | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """Classify every key of two checks.

    ``old`` and ``new`` hold one row per key (see
    ``functions.history.check_on``). Matched keys are kept when they moved by at
    least ``min_change``; ``verbose`` keeps every matched key, unchanged ones
    included. Keys on one side only are always kept. Volume, clicks and
    impressions come from the new row, or the old row for a gone key. With
    ``domain`` both sides are restricted to that exact domain. ``by`` names
    extra columns that both sides share and that scope the match (for
    example the account owning two snapshot files).
    """
    by = by or []
    if domain is not None:
        old = old.where(F.col("domain") == domain)
        new = new.where(F.col("domain") == domain)
    joined = _side(old, "o", by).join(_side(new, "n", by), [*by, *KEY], "full")
    in_old = F.col("o_checked_at").isNotNull()
    in_new = F.col("n_checked_at").isNotNull()
    change = exact_change("o_position", "n_position")
    status = (F.when(in_old & ~in_new, "gone")
              .when(~in_old & in_new, "new")
              .when(change > 0, "improved")
              .when(change < 0, "declined")
              .otherwise("unchanged"))
    threshold = F.lit(min_change).cast("decimal(12,2)")
    keep = (~(in_old & in_new)) | F.lit(verbose) | (F.abs(change) >= threshold)
    if not verbose:
        keep = keep & (status != "unchanged")
    return (joined
            .withColumn("change", change)
            .withColumn("status", status)
            .where(keep)
            .select(
                *by, *KEY, "status",
                _from_side("volume"),
                F.col("o_position").alias("old_position"),
                F.col("n_position").alias("new_position"),
                F.col("change").cast("double").alias("change"),
                _from_side("clicks"),
                _from_side("impressions"),
                F.col("o_checked_at").alias("old_checked_at"),
                F.col("n_checked_at").alias("new_checked_at")))


def _from_side(name: str) -> Column:
    """The new row's value when the key is on the new side, else the old row's."""
    return (F.when(F.col("n_checked_at").isNotNull(), F.col(f"n_{name}"))
            .otherwise(F.col(f"o_{name}")).alias(name))


def _order(sort: str) -> list[Column]:
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {SORTS}")
    first = {"change": F.col("change").desc(), "volume": F.col("volume").desc(),
             "position": F.col("new_position").asc()}[sort]
    return [first] + [F.col(c).asc() for c in KEY]


def diff_improvements(diff: DataFrame, sort: str = "change") -> DataFrame:
    """Improved keys, biggest gain first by default."""
    return (diff.where(F.col("status") == "improved")
            .select(*KEY, "volume", "old_position", "new_position", "change",
                    "clicks", "impressions")
            .orderBy(*_order(sort)))


def diff_declines(diff: DataFrame, sort: str = "change") -> DataFrame:
    """Declined keys; by default the mildest drop first (change descending)."""
    return (diff.where(F.col("status") == "declined")
            .select(*KEY, "volume", "old_position", "new_position", "change",
                    "clicks", "impressions")
            .orderBy(*_order(sort)))


def diff_unchanged(diff: DataFrame, sort: str = "change") -> DataFrame:
    """Matched keys whose position did not move (present only in verbose diffs)."""
    if sort not in SORTS:
        raise ValueError(f"unknown sort {sort!r}; expected one of {SORTS}")
    first = [F.col("volume").desc()] if sort == "volume" else []
    return (diff.where(F.col("status") == "unchanged")
            .select(*KEY, "volume", F.col("new_position").alias("position"),
                    "clicks", "impressions")
            .orderBy(*first, *[F.col(c).asc() for c in KEY]))


def diff_new(diff: DataFrame) -> DataFrame:
    """Keys only in the newer check, with their new metrics, by volume."""
    return (diff.where(F.col("status") == "new")
            .select(*KEY, "volume", F.col("new_position").alias("position"),
                    "clicks", "impressions")
            .orderBy(F.col("volume").desc(), *[F.col(c).asc() for c in KEY]))


def diff_gone(diff: DataFrame) -> DataFrame:
    """Keys only in the older check, with their old metrics, by volume."""
    return (diff.where(F.col("status") == "gone")
            .select(*KEY, "volume", F.col("old_position").alias("position"),
                    "clicks", "impressions")
            .orderBy(F.col("volume").desc(), *[F.col(c).asc() for c in KEY]))


def _exact_mean(chosen: Column, change: Column) -> Column:
    """Mean of 2-decimal changes: an exact sum, divided once."""
    total = F.sum(F.when(chosen, change.cast("decimal(12,2)"))).cast("double")
    return F.try_divide(total, F.count_if(chosen))


def diff_summary(diff: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts per class and the mean gain and mean drop (both positive).

    Without ``by`` this is a global aggregate, so it returns exactly one row
    even for an empty diff; the means are NULL for an empty class.
    """
    status = F.col("status")
    aggs = [
        F.count_if(status == "improved").alias("improved"),
        F.count_if(status == "declined").alias("declined"),
        F.count_if(status == "new").alias("new"),
        F.count_if(status == "gone").alias("gone"),
        _exact_mean(status == "improved", F.col("change")).alias("mean_improvement"),
        _exact_mean(status == "declined", -F.col("change")).alias("mean_decline"),
    ]
    return diff.groupBy(*(by or [])).agg(*aggs)
