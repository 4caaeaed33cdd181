"""Properties that hold for any pair of checks and any snapshot text."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rankscope.functions.history import check_on
from rankscope.operators import diff as diff_ops

COLS = ("domain string, keyword string, country string, volume bigint, position double, "
        "clicks bigint, impressions bigint, ctr double, period_start date, period_end date, "
        "checked_at timestamp_ntz")
OLD_AT = dt.datetime(2025, 5, 1, 7)
NEW_AT = dt.datetime(2025, 5, 5, 7)

# Made-up keys: a few domains and keywords with accents, case and commas.
keys = st.tuples(st.sampled_from(["sc-domain:a.example", "sc-domain:a.example.net"]),
                 st.sampled_from(["foam", "Foam", "drôt", "drôt", "tape, copper", "x "]),
                 st.sampled_from(["svk", "aut"]))
positions = st.integers(min_value=100, max_value=5000).map(lambda c: c / 100)
sides = st.dictionaries(keys, positions, max_size=8)

FAST = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def _history(spark, old, new):
    rows = []
    for at, side in ((OLD_AT, old), (NEW_AT, new)):
        for (domain, keyword, country), pos in side.items():
            rows.append((domain, keyword, country, 10, pos, 1, 10, 0.1, None, None, at))
    return spark.createDataFrame(rows, COLS)


def _diff(history, old_day, new_day, **kw):
    return diff_ops.snapshot_diff(check_on(history, old_day), check_on(history, new_day), **kw)


@FAST
@given(old=sides, new=sides)
def test_diff_properties(spark, old, new):
    history = _history(spark, old, new)
    fwd = {(r.domain, r.keyword, r.country): r
           for r in _diff(history, "2025-05-01", "2025-05-05", verbose=True).collect()}
    back = {(r.domain, r.keyword, r.country): r
            for r in _diff(history, "2025-05-05", "2025-05-01", verbose=True).collect()}
    assert set(fwd) == set(old) | set(new)
    swap = {"improved": "declined", "declined": "improved", "new": "gone", "gone": "new",
            "unchanged": "unchanged"}
    for key, row in fwd.items():
        assert back[key].status == swap[row.status]
        if row.change is not None:
            assert back[key].change == -row.change
            expected = round(round(old[key] * 100) - round(new[key] * 100)) / 100
            assert row.change == expected
    default = _diff(history, "2025-05-01", "2025-05-05").collect()
    assert all(r.status != "unchanged" for r in default)
    assert all(r.change is None or abs(r.change) >= 1 for r in default)


@FAST
@given(old=sides)
def test_self_comparison_is_all_unchanged(spark, old):
    history = _history(spark, old, old)
    side = check_on(history, "2025-05-01")
    rows = diff_ops.snapshot_diff(side, side, verbose=True).collect()
    assert len(rows) == len(old) and all(r.status == "unchanged" for r in rows)


text = st.text(alphabet=st.sampled_from(list("abc ,\"'éôǗ-x")), min_size=1, max_size=12)
