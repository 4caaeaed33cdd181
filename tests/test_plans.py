"""Physical plans: filters reach the scan, top-k stays a top-k, Python runs only
where YAML is parsed."""

import contextlib
import io
import os
import re

import pytest

from rankscope.functions.facts import fact_is_valid
from rankscope.plans import (click_reports, collector, comparisons, facts_reports,
                             history_reports, snapshot_jobs, watchlist_advice)

from conftest import data_root


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def inputs(df, node: str = "Exchange") -> list[str]:
    """The columns that go into each node of a kind, by default into each shuffle."""
    return [part.split("Input")[1].split("\n")[0] for part in plan(df).split("\n\n")
            if re.match(rf"\n*\(\d+\) {node}", part)]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_period_filter_is_pushed_to_the_scan(spark, folder):
    text = plan(facts_reports.keyword_performance(spark, folder))
    assert "PushedFilters: [IsNotNull(day)" in text
    assert "GreaterThanOrEqual(day,2025-06-20)" in text
    assert "LessThanOrEqual(day,2025-06-27)" in text


def test_version_selection_limits_before_the_shuffle(spark, folder):
    text = plan(facts_reports.facts_current(spark, folder))
    assert "WindowGroupLimit" in text


def test_facts_are_dealt_out_before_they_are_sorted(spark, folder):
    tree = plan(facts_reports.facts_current(spark, folder)).split("\n\n")[0]
    before_the_shuffle = tree.split("Exchange")[-1]
    assert "Scan parquet" in before_the_shuffle
    assert "Sort" not in before_the_shuffle and "WindowGroupLimit" not in before_the_shuffle


@pytest.mark.parametrize("job", [facts_reports.facts_daily_keyword, facts_reports.rolling_keyword_position,
                                 click_reports.landing_page_switches])
def test_reports_by_key_shuffle_facts_once(spark, folder, job):
    assert plan(job(spark, folder)).split("\n\n")[0].count("Exchange") == 1


@pytest.mark.parametrize("job", [
    facts_reports.facts_daily_domain, facts_reports.ctr_by_position, facts_reports.device_split,
    facts_reports.anonymized_share, facts_reports.ctr_curve_fit, click_reports.expected_clicks,
    click_reports.click_change_drivers, click_reports.monthly_report, watchlist_advice.watchlist_repair])
def test_reports_that_add_up_measures_shuffle_no_pages(spark, folder, job, monkeypatch):
    monkeypatch.setattr(facts_reports.ctr_model, "ctr_curve_fit", lambda spark, facts: facts)
    moved = inputs(job(spark, folder))
    assert moved and not any("page#" in columns for columns in moved)


def test_loose_forms_are_not_computed_for_every_fact(spark, folder):
    words = inputs(watchlist_advice.watchlist_repair(spark, folder), "ArrowEvalPython")
    assert words and not any("impressions#" in columns for columns in words)


def test_facts_of_many_ranked_keys_are_shuffled_once(spark, folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for more keys than can be broadcast
    try:
        moved = inputs(collector.facts_vs_rankings(spark, folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sum("page#" in columns or "_hash0#" in columns for columns in moved) == 1


def test_tasks_of_a_merge_follow_its_rows(spark, folder, scratch_dir, monkeypatch):
    from rankscope.sources.tables import search_facts
    from rankscope.streaming import facts as fstream

    monkeypatch.setattr(fstream, "FACTS_PER_TASK", 500, raising=False)
    facts = search_facts(spark, folder)
    tasks = fstream.merged_days(spark, facts, os.path.join(scratch_dir, "none")).rdd.getNumPartitions()
    assert tasks >= facts.where(fact_is_valid()).count() / 500 > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_daily_totals_store_no_pages(spark, folder, scratch_dir):
    from rankscope.sources.tables import search_facts
    from rankscope.streaming.facts import WatermarkDaily

    state = WatermarkDaily(spark, scratch_dir)
    state.process(search_facts(spark, folder), 0)
    assert not {"page", "keyword"} & set(spark.read.parquet(state.admitted).columns)


def test_check_day_filter_is_pushed(spark, folder):
    text = plan(comparisons.snapshot_diff(spark, folder))
    assert "GreaterThanOrEqual(checked_at,2025-05-01T00:00)" in text


def test_domain_filter_is_pushed(spark, folder):
    text = plan(comparisons.store_diff(spark, folder))
    assert "EqualTo(domain,sc-domain:velkosklad-domov.example)" in text


def test_top_k_reports_use_take_ordered(spark, folder):
    for df in (history_reports.best_performers(spark, folder),
               history_reports.recent_observations(spark, folder),
               history_reports.keyword_trends(spark, folder)):
        assert "TakeOrderedAndProject" in plan(df)


@pytest.mark.parametrize("job", [
    history_reports.latest_rankings, history_reports.position_changes,
    history_reports.diff_series, comparisons.snapshot_diff, comparisons.keyword_compare_summary,
    facts_reports.facts_daily_domain, facts_reports.rolling_keyword_position,
    collector.facts_vs_rankings,
    snapshot_jobs.history_ingest, snapshot_jobs.change_report,
])
def test_no_python_outside_yaml_parsing(spark, folder, job):
    text = plan(job(spark, folder))
    assert "Python" not in text and "ArrowEval" not in text and "BatchEval" not in text


def test_latest_check_by_run_date_prunes_partitions(spark, scratch_dir):
    import datetime as dt

    from rankscope.operators import reports

    # Made-up history rows for three run dates, written partitioned by run date.
    rows = [("sc-domain:a.example", f"k{i}", "svk", 10, 3.0 + i, 1, 10, 0.1, None, None,
             dt.datetime(2025, 5, d, 7), dt.date(2025, 5, d)) for i, d in enumerate((1, 5, 8))]
    schema = ("domain string, keyword string, country string, volume bigint, position double, "
              "clicks bigint, impressions bigint, ctr double, period_start date, "
              "period_end date, checked_at timestamp_ntz, run_date date")
    path = os.path.join(scratch_dir, "history")
    spark.createDataFrame(rows, schema).write.partitionBy("run_date").parquet(path)
    history = spark.read.parquet(path)
    report = reports.latest_rankings(history, by="run_date")
    text = plan(report)
    assert "PartitionFilters: [isnotnull(run_date" in text
    assert "Subquery" in text.split("PartitionFilters:")[1].split("\n")[0]
    assert [r.keyword for r in report.collect()] == ["k2"]


@pytest.mark.parametrize("job", [snapshot_jobs.change_report, snapshot_jobs.keyword_compare_report])
def test_snapshot_reports_read_files_of_two_dates(spark, folder, job):
    scans = [line for line in plan(job(spark, folder)).splitlines() if line.startswith("PushedFilters")]
    assert scans and all("StringEndsWith(path,rankings_2025-05-01.csv)" in line for line in scans)
