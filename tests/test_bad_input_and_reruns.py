"""Bad input is rejected without stopping a job, and reruns replace what they own."""

import datetime as dt

import pytest

from rankscope.functions.watchlist_yaml import parse_to_json
from rankscope.operators import ctr_model, forecasting
from rankscope.sinks import tables as sinks
from rankscope.streaming import history as hstream

AT = dt.datetime(2025, 5, 5, 7)
GOOD = '{},shelf,svk,10,4.10,3,40,7.50,2025-04-25,2025-05-02,2025-05-05 07:00:00'


@pytest.mark.parametrize("body", [
    "stores:\n- {domain: a, country: b, keywords: [{keyword: k, volume: !!int abc}]}",
    "stores: " + "[" * 5000,
    "stores:\n- {domain: a, country: b, keywords: [{keyword: k, volume: " + "9" * 5000 + "}]}",
    "stores:\n- {domain: a, country: b, keywords: [{keyword: k, volume: 9223372036854775808}]}",
])
def test_unloadable_watchlists_are_rejected(body):
    stores, error = parse_to_json(body)
    assert stores is None and error


def lines(spark, rows):
    return spark.createDataFrame([(p, n, t, AT) for p, n, t in rows], hstream.LINE_SCHEMA)


def test_rerun_without_rows_empties_only_its_partition(spark, scratch_dir):
    table = scratch_dir + "/history"
    df = spark.createDataFrame([(1, dt.date(2025, 5, 1)), (2, dt.date(2025, 5, 5))], "n int, run_date date")
    days = [dt.date(2025, 5, 1), dt.date(2025, 5, 5), dt.date(2025, 5, 8)]
    sinks.replace_partitions(df, table, "run_date", days)
    assert sinks.existing_partition_values(spark, table, "run_date") == [str(d) for d in days]
    sinks.replace_partitions(df.where("n = 0"), table, "run_date", days[1:2])
    assert [r.n for r in spark.read.parquet(table).collect()] == [1]
    sinks.replace_table(df.where("n = 2"), table, ["run_date"])
    assert sinks.existing_partition_values(spark, table, "run_date") == ["2025-05-05"]


def test_steep_click_curves_are_fitted(spark):
    rows = spark.createDataFrame([(1 + i / 20, 10**9, round(4e8 * (1 + i / 20) ** -9)) for i in range(40)],
                                 "position double, impressions bigint, clicks bigint")
    a, b, _ = ctr_model.fit_power_law(ctr_model.by_position(rows))
    assert a == pytest.approx(0.4, rel=0.005) and b == pytest.approx(9, rel=0.005)


def test_first_move_of_a_steady_key_is_flagged(spark):
    def checks(last):
        days = [dt.datetime(2025, 5, 1) + dt.timedelta(days=3 * i) for i in range(12)]
        return spark.createDataFrame(
            [("d", "k", "svk", 10, p, 5, 50, 0.1, None, None, t) for t, p in zip(days, [1.0] * 11 + [last])],
            "domain string, keyword string, country string, volume bigint, position double, clicks bigint, "
            "impressions bigint, ctr double, period_start date, period_end date, checked_at timestamp_ntz")
    flagged = forecasting.ranking_anomalies(checks(60.0)).collect()
    assert [(r.metric, r.value, r.direction) for r in flagged] == [("position", 60.0, "worse")]
    assert forecasting.ranking_anomalies(checks(1.0)).count() == 0
