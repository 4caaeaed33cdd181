"""Fitting expected click-through rate as a power law of position.

Model: ``ctr = a * position ** (-b)`` with ``a > 0`` and ``b >= 0``, fitted by
impression-weighted least squares over fact rows:

    minimise  sum_i w_i * (y_i - a * x_i(b))^2,   w = impressions,
              y = clicks / impressions,           x(b) = position ** -b

For a fixed ``b`` the best ``a`` has a closed form, ``a = Sxy / Sxx`` with
``Sxy = sum w*y*x`` and ``Sxx = sum w*x*x``, and the remaining error is
``Syy - Sxy**2 / Sxx``. So the fit is a one-dimensional search over ``b``.
Each search step evaluates a grid of ``b`` values in *one* distributed
aggregate (two sums per grid point); the grid then narrows around the best
point. Facts are first summed by exact position, so a step scans few rows, and
only a few dozen numbers reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _grid_sums(rows: DataFrame, grid: list[float]) -> list[tuple[float, float]]:
    aggs = []
    for i, b in enumerate(grid):
        x = F.pow(F.col("position"), F.lit(-b))
        aggs.append(F.sum(F.col("clicks") * x).alias(f"sxy{i}"))
        aggs.append(F.sum(F.col("impressions") * x * x).alias(f"sxx{i}"))
    row = rows.agg(*aggs).first()
    return [(row[f"sxy{i}"], row[f"sxx{i}"]) for i in range(len(grid))]


def by_position(rows: DataFrame) -> DataFrame:
    """Facts summed by exact position; the fit needs no more than these sums."""
    return rows.groupBy("position").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum(F.col("clicks") * F.col("clicks") / F.col("impressions")).alias("syy"))


def fit_power_law(rows: DataFrame, points: int = 11, rounds: int = 8) -> tuple[float, float, float]:
    """Fit ``a`` and ``b`` on sums by position (see ``by_position``).

    The searched range of ``b`` doubles until the best point lies inside it.
    Returns ``(a, b, wsse)`` where ``wsse`` is the minimum weighted error
    divided by the total impressions.
    """
    base = rows.agg(F.sum("syy").alias("syy"), F.sum("impressions").alias("w")).first()
    syy, total = float(base["syy"] or 0.0), float(base["w"] or 0.0)
    if total <= 0:
        return (None, None, None)
    lo, hi = 0.0, 6.0
    best = (float("inf"), 0.0, 0.0)
    while rounds:
        step = (hi - lo) / (points - 1)
        grid = [lo + i * step for i in range(points)]
        for b, (sxy, sxx) in zip(grid, _grid_sums(rows, grid)):
            if not sxx or sxy is None or sxy <= 0:
                continue
            err = syy - sxy * sxy / sxx
            if err < best[0]:
                best = (err, b, sxy / sxx)
        if best[1] == hi:
            lo, hi = hi - step, 2 * hi
            continue
        lo, hi = max(0.0, best[1] - step), best[1] + step
        rounds -= 1
    err, b, a = best
    return (a, b, max(err, 0.0) / total)


def ctr_curve_fit(spark: SparkSession, facts: DataFrame) -> DataFrame:
    """One row (a, b, wsse) fitted on the given current fact rows.

    The sums by position are persisted once, because every search step scans
    them again.
    """
    rows = by_position(facts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        a, b, wsse = fit_power_law(rows)
    finally:
        rows.unpersist()
    return spark.createDataFrame([(a, b, wsse)], "a double, b double, wsse double")
