"""Forecasts are scored on held-out checks; anomaly flags on an injected spike."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY
from rankscope.functions.history import per_key_and_date
from rankscope.operators.forecasting import position_forecast, ranking_anomalies
from rankscope.sources.tables import rankings

from conftest import data_root


def test_forecast_beats_last_value_on_held_out_checks(spark):
    daily = per_key_and_date(rankings(spark, os.path.join(data_root(), "sf0.01")))
    w = Window.partitionBy(*KEY).orderBy(F.col("check_date").desc())
    aged = daily.withColumn("_age", F.row_number().over(w))
    truth = aged.where("_age = 1").select(*KEY, F.col("position").alias("truth"))
    train = aged.where("_age > 1").drop("_age")
    scored = position_forecast(train).join(truth, KEY)
    r = scored.agg(F.avg(F.abs(F.col("forecast_position") - F.col("truth"))).alias("model"),
                   F.avg(F.abs(F.col("last_position") - F.col("truth"))).alias("naive"),
                   F.count("*").alias("n")).first()
    assert r.n > 20
    assert r.model < r.naive


COLS = ("domain string, keyword string, country string, volume bigint, position double, "
        "clicks bigint, impressions bigint, ctr double, period_start date, period_end date, "
        "checked_at timestamp_ntz")


def test_anomalies_flag_an_injected_spike_only(spark):
    # Made-up history: a steady key whose position jumps at the last check, and
    # a noisy key whose last move is within its usual spread.
    base = dt.datetime(2025, 3, 3, 7)
    rows = []
    steady = [5.0, 5.2, 4.9, 5.1, 5.0, 4.8, 5.1, 14.0]
    noisy = [5.0, 9.0, 4.0, 10.0, 3.0, 9.5, 4.5, 8.0]
    for i, (a, b) in enumerate(zip(steady, noisy)):
        at = base + dt.timedelta(days=3 * i)
        rows.append(("sc-domain:a.example", "steady", "svk", 10, a, 10, 100, 0.1, None, None, at))
        rows.append(("sc-domain:a.example", "noisy", "svk", 10, b, 10, 100, 0.1, None, None, at))
    flags = ranking_anomalies(spark.createDataFrame(rows, COLS)).collect()
    assert [(f.source, f.keyword, f.metric, f.direction, f.date) for f in flags] == [
        ("rankings", "steady", "position", "worse", (base + dt.timedelta(days=21)).date())]
    assert flags[0].expected == pytest.approx(sum(steady[:-1]) / 7)


def test_anomalies_read_daily_facts_of_tracked_keys(spark):
    # Made-up facts: a tracked key with two weeks of steady traffic and a surge
    # on the last day, and an untracked key with the same surge.
    history = spark.createDataFrame(
        [("sc-domain:a.example", "steady", "svk", 10, 5.0, 10, 100, 0.1, None, None,
          dt.datetime(2025, 3, 20, 7))], COLS)
    facts = []
    for i in range(15):
        day = dt.date(2025, 3, 1) + dt.timedelta(days=i)
        imp = 5000 if i == 14 else 100 + (i % 3)
        for kw in ("steady", "untracked"):
            facts.append((day, "sc-domain:a.example", "https://a.example/p", kw, "svk", "MOBILE",
                          imp, 5, 4.0, dt.datetime.combine(day, dt.time(6)) + dt.timedelta(days=2)))
    facts_df = spark.createDataFrame(
        facts, "day date, domain string, page string, keyword string, country string, "
               "device string, impressions bigint, clicks bigint, position double, "
               "loaded_at timestamp_ntz")
    flags = ranking_anomalies(history, facts_df).where("source = 'facts'").collect()
    assert {(f.keyword, f.metric, f.direction, f.date) for f in flags} == {
        ("steady", "impressions", "higher", dt.date(2025, 3, 15))}
