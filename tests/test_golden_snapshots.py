"""Hand-made snapshot pairs with known comparison results."""

import datetime as dt

import pytest

from rankscope.functions.history import check_on
from rankscope.operators import diff as diff_ops
from rankscope.operators import keyword_compare as kc
from rankscope.operators import reports, trends

COLS = ("domain string, keyword string, country string, volume bigint, position double, "
        "clicks bigint, impressions bigint, ctr double, period_start date, period_end date, "
        "checked_at timestamp_ntz")

OLD_AT = dt.datetime(2024, 1, 29, 9)
NEW_AT = dt.datetime(2024, 2, 1, 9)
S, N = "sc-domain:shop.example", "sc-domain:shop.example.net"

# Two made-up checks of two stores; "drôt" and "drot" differ only by an accent.
OLD = [(S, "foam", "svk", 100, 8.00, 2, 40, 0.05), (S, "magnet", "svk", 900, 3.00, 30, 200, 0.15),
       (S, "wire", "svk", 50, 4.10, 1, 10, 0.10), (S, "tape", "svk", 20, 7.00, 0, 5, 0.0),
       (S, "glass, blue", "svk", 0, 10.00, 0, 4, 0.0), (S, "drôt", "svk", 30, 12.00, 0, 3, 0.0),
       (N, "foam", "svk", 500, 2.00, 20, 80, 0.25)]
NEW = [(S, "foam", "svk", 100, 5.00, 5, 50, 0.10), (S, "magnet", "svk", 900, 9.50, 4, 200, 0.02),
       (S, "wire", "svk", 50, 3.10, 3, 10, 0.30), (S, "tape", "svk", 20, 7.40, 0, 5, 0.0),
       (S, "glass, blue", "svk", 0, 10.00, 0, 4, 0.0), (S, "drot", "svk", 40, 15.00, 0, 1, 0.0),
       (N, "foam", "svk", 500, 4.00, 10, 80, 0.125)]


def _rows(rows, at):
    return [r + (at.date() - dt.timedelta(days=10), at.date() - dt.timedelta(days=3), at)
            for r in rows]


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(_rows(OLD, OLD_AT) + _rows(NEW, NEW_AT), COLS)


def _diff(history, **kw):
    return diff_ops.snapshot_diff(check_on(history, "2024-01-29"), check_on(history, "2024-02-01"),
                                  **kw)


def test_default_diff_and_summary(history):
    diff = _diff(history)
    by_status = {}
    for r in diff.collect():
        by_status.setdefault(r.status, []).append((r.domain, r.keyword, r.change))
    assert sorted(by_status["improved"]) == [(S, "foam", 3.0), (S, "wire", 1.0)]
    assert sorted(by_status["declined"]) == [(S, "magnet", -6.5), (N, "foam", -2.0)]
    assert by_status["new"] == [(S, "drot", None)]
    assert by_status["gone"] == [(S, "drôt", None)]
    s = diff_ops.diff_summary(diff).first()
    assert (s.improved, s.declined, s.new, s.gone) == (2, 2, 1, 1)
    assert s.mean_improvement == pytest.approx(2.0)
    assert s.mean_decline == pytest.approx(4.25)


def test_exact_decimal_threshold_keeps_one_position_move(history):
    wire = _diff(history).where("keyword = 'wire'").first()
    assert wire.status == "improved" and wire.change == 1.0


def test_declines_mildest_first(history):
    rows = diff_ops.diff_declines(_diff(history)).collect()
    assert [(r.keyword, r.change) for r in rows] == [("foam", -2.0), ("magnet", -6.5)]


def test_verbose_adds_small_moves_and_unchanged(history):
    diff = _diff(history, verbose=True)
    statuses = {r.keyword + "|" + r.domain: r.status for r in diff.collect()}
    assert statuses["tape|" + S] == "declined"
    assert statuses["glass, blue|" + S] == "unchanged"
    s = diff_ops.diff_summary(diff).first()
    assert s.mean_decline == pytest.approx((2.0 + 6.5 + 0.4) / 3)


def test_domain_filter_is_exact(history):
    diff = _diff(history, domain=S)
    assert {r.domain for r in diff.collect()} == {S}
    s = diff_ops.diff_summary(diff).first()
    assert (s.improved, s.declined, s.new, s.gone) == (2, 1, 1, 1)


def test_swapping_sides_swaps_classes(history):
    fwd = diff_ops.diff_summary(_diff(history, verbose=True)).first()
    back = diff_ops.diff_summary(diff_ops.snapshot_diff(
        check_on(history, "2024-02-01"), check_on(history, "2024-01-29"), verbose=True)).first()
    assert (fwd.improved, fwd.declined, fwd.new, fwd.gone) == (
        back.declined, back.improved, back.gone, back.new)


def test_self_diff_is_all_unchanged(history):
    side = check_on(history, "2024-01-29")
    statuses = {r.status for r in diff_ops.snapshot_diff(side, side, verbose=True).collect()}
    assert statuses == {"unchanged"}


def test_keyword_compare_pairs_across_stores(history):
    old = history.where("checked_at < '2024-01-30'")
    new = history.where("checked_at > '2024-01-30'")
    pairs = kc.keyword_compare(old, new).where("keyword = 'foam'").count()
    assert pairs == 4
    s = kc.keyword_compare_summary(old, new).first()
    brute = {"improved": 0, "declined": 0, "unchanged": 0}
    for r in kc.keyword_compare(old, new).collect():
        brute[r.status] += 1
    assert (s.improved, s.declined, s.unchanged) == (
        brute["improved"], brute["declined"], brute["unchanged"])
    assert (s.new, s.lost) == (1, 1)


def test_position_changes_labels(history):
    rows = {(r.domain, r.keyword): r for r in reports.position_changes(history).collect()}
    assert rows[(S, "foam")].change == "↑ 3.0"
    assert rows[(S, "magnet")].change == "↓ 6.5"
    assert rows[(S, "glass, blue")].change == "→ 0"
    assert rows[(S, "drot")].change == "NEW" and rows[(S, "drot")].previous is None
    assert rows[(S, "drôt")].change == "NEW"
    assert len(rows) == 8


def test_worst_performers_excludes_ten(history):
    rows = reports.worst_performers(history).collect()
    assert [r.keyword for r in rows] == ["drot"]


def test_store_overview_plain_means(history):
    rows = {r.domain: r for r in reports.store_overview(history).collect()}
    shop = rows[S]
    assert shop.keywords == 6
    assert shop.avg_position == pytest.approx((5 + 9.5 + 3.1 + 7.4 + 10 + 15) / 6)
    assert (shop.best_position, shop.worst_position) == (3.1, 15.0)
    assert (shop.total_impressions, shop.total_clicks) == (270, 12)
    assert shop.avg_ctr_percent == pytest.approx(7.0)


def test_keyword_trends_folds_ascii_only(spark, history):
    assert reports.keyword_trends(history, "MAGNET").count() == 2
    assert reports.keyword_trends(history, "DRÔT").count() == 0
    assert reports.keyword_trends(history, "dr_t").count() == 2


def test_rank_drop_alerts_needs_strict_increase(spark):
    base = dt.datetime(2025, 5, 1, 7)
    # Made-up key that worsens at every one of four checks, and one that stalls once.
    rows = []
    for i, (a, b) in enumerate([(3.0, 3.0), (4.0, 4.0), (5.5, 5.5), (7.0, 5.5)]):
        at = base + dt.timedelta(days=3 * i)
        rows.append((S, "down", "svk", 10, a, 1, 10, 0.1, None, None, at))
        rows.append((S, "flat", "svk", 10, b, 1, 10, 0.1, None, None, at))
    alerts = trends.rank_drop_alerts(spark.createDataFrame(rows, COLS)).collect()
    assert [(r.keyword, r.start_position, r.end_position, r.drop) for r in alerts] == [
        ("down", 3.0, 7.0, 4.0)]


def test_latest_check_by_run_date_keeps_a_run_together(spark):
    # A made-up run whose rows were stamped one second apart, as a per-keyword
    # collector does; by check time only the last second's row is "latest".
    rows = [(S, "foam", "svk", 10, 3.0, 1, 10, 0.1, None, None, dt.datetime(2025, 9, 1, 7, 0, 0),
             dt.date(2025, 9, 1)),
            (S, "wire", "svk", 10, 4.0, 1, 10, 0.1, None, None, dt.datetime(2025, 9, 1, 7, 0, 1),
             dt.date(2025, 9, 1)),
            (S, "tape", "svk", 10, 5.0, 1, 10, 0.1, None, None, dt.datetime(2025, 8, 28, 7, 0, 0),
             dt.date(2025, 8, 28))]
    history = spark.createDataFrame(rows, COLS + ", run_date date")
    assert [r.keyword for r in reports.latest_rankings(history).collect()] == ["wire"]
    by_run = reports.latest_rankings(history, by="run_date").collect()
    assert [r.keyword for r in by_run] == ["foam", "wire"]
    with pytest.raises(ValueError):
        reports.latest_rankings(history, by="day")
