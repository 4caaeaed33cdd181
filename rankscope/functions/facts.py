"""Validity rules and current-version selection for search-performance rows.

Bulk deliveries repeat rows, revise rows (same natural key, later load, other
numbers) and carry a few impossible rows. Every fact job first drops the
impossible rows and keeps, per natural key, the latest delivered version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import FACT_KEY, KEY


def fact_is_valid() -> Column:
    """Impressions at least 1, clicks within 0..impressions, position >= 1."""
    return (
        (F.col("impressions") >= 1)
        & (F.col("clicks") >= 0)
        & (F.col("clicks") <= F.col("impressions"))
        & F.col("position").isNotNull()
        & (F.col("position") >= 1)
    )


def fact_reject_reason() -> Column:
    """Name of the first validity rule a row breaks, NULL for a good row.

    Rules are tested in a fixed order: impressions, clicks, position. NaN
    positions are rejected here explicitly (Spark orders NaN above numbers).
    """
    return (
        F.when(F.col("impressions") < 1, F.lit("impressions"))
        .when((F.col("clicks") < 0) | (F.col("clicks") > F.col("impressions")), F.lit("clicks"))
        .when(F.col("position").isNull() | F.isnan("position") | (F.col("position") < 1),
              F.lit("position"))
    )


def version_order() -> list[Column]:
    """Latest load first; ties: most impressions, most clicks, lowest position."""
    return [F.col("loaded_at").desc(), F.col("impressions").desc(),
            F.col("clicks").desc(), F.col("position").asc()]


def key_hashes() -> list[Column]:
    """Two 64-bit hashes that stand for the natural key wherever only its equality matters."""
    absent = [F.col(c).isNull() for c in FACT_KEY]  # hashes pass over nulls
    return [F.xxhash64(F.lit(i), *FACT_KEY, *absent).alias(f"_hash{i}") for i in range(2)]


def latest_versions(facts: DataFrame, near: list[str] | None = None, key: list[str] = FACT_KEY,
                    tasks: int | None = None) -> DataFrame:
    """One row per natural key: the preferred version.

    Rows are dealt out by ``near`` before they are sorted, so a task sorts one shuffle
    partition and never a whole input split, which would spill. ``near`` names columns
    that follow from the natural key, by default day and page: rows of one page compress
    well together, and no page has many rows a day. A job that groups by other columns
    of the key afterwards can name those and needs no second shuffle.
    NULL keywords form their own group, as grouping treats NULLs as equal. ``key`` names other
    columns that stand for the natural key; ``tasks`` asks for more tasks than the session has.
    """
    near = near or ["day", "page"]
    w = Window.partitionBy(*dict.fromkeys([*near, *key])).orderBy(*version_order())
    return (facts.repartition(*([tasks] if tasks else []), *near).withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1).drop("_version"))


def current_facts(facts: DataFrame, near: list[str] | None = None) -> DataFrame:
    """Valid rows, then one current version per natural key."""
    return latest_versions(facts.where(fact_is_valid()), near)


def sound_facts(facts: DataFrame, near: list[str] | None = None) -> DataFrame:
    """Current facts whose position is a number; NaN would spoil every mean it enters."""
    return current_facts(facts.where(~F.isnan("position")), near)


def current_measures(facts: DataFrame, keep: list[str | Column], near: list[str] | None = None) -> DataFrame:
    """Current facts with the columns ``keep`` and the measures, for reports that add the measures up.

    ``keep`` names columns that follow from the natural key. Of the rest only equality matters,
    so two 64-bit hashes stand for it, and no page is shuffled or sorted. Rows are dealt out once,
    by ``near`` (some of ``keep``) or else by hash. A job that groups by ``near`` needs no second
    shuffle; one that groups by fewer columns shuffles a few sums for each group.
    """
    rows = facts.where(fact_is_valid()).select(*keep, *key_hashes(), "impressions", "clicks", "position", "loaded_at")
    kept = [c for c in rows.columns if c not in ("impressions", "clicks", "position", "loaded_at")]
    w = Window.partitionBy(*reversed(kept)).orderBy(*version_order())
    return (rows.repartition(*(near or ["_hash0"])).withColumn("_version", F.row_number().over(w))
            .where(F.col("_version") == 1).drop("_version", "_hash0", "_hash1", "loaded_at"))


def sound_measures_by_key(facts: DataFrame) -> DataFrame:
    """Measures of current facts by key and day, each key's rows together; NaN positions are left out.

    Rows without a keyword are a large part of a property, so they are dealt out by day as well.
    """
    unnamed = F.when(F.col("keyword").isNull(), F.col("day")).alias("_unnamed_day")
    return current_measures(facts.where(~F.isnan("position")), [*KEY, "day", unnamed], [*KEY, "_unnamed_day"]).drop("_unnamed_day")
