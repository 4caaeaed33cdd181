"""Watchlist-driven jobs against a brute-force walk: documents are parsed one by
one in Python, the entries are handed to DuckDB, and plain SQL does the rest."""

import datetime as dt
import os

import pandas as pd
import pytest

from rankscope.functions.watchlist_yaml import WatchlistError, parse_watchlist
from rankscope.plans import collector

from conftest import data_root
from oracle import compare, duck

CURRENT_FACTS = """cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                                 ORDER BY loaded_at DESC, impressions DESC, clicks DESC,
                                          position ASC) AS rn
    FROM search_facts
    WHERE impressions >= 1 AND clicks >= 0 AND clicks <= impressions AND position IS NOT NULL
      AND position >= 1) x
  WHERE rn = 1)"""


def _docs(con):
    return con.execute("SELECT doc_id, account, path, body, updated_at FROM watch_docs").fetchall()


def _entries(docs, as_of=None):
    """Entries of each path's document in effect at ``as_of`` (or the newest)."""
    chosen = {}
    for doc_id, account, path, body, updated_at in docs:
        if as_of is not None and updated_at > as_of:
            continue
        if path not in chosen or (updated_at, doc_id) > chosen[path][:2]:
            chosen[path] = (updated_at, doc_id, account, body)
    rows = []
    for path, (_, doc_id, account, body) in chosen.items():
        try:
            stores = parse_watchlist(body)
        except WatchlistError:
            continue
        for si, s in enumerate(stores):
            for ki, k in enumerate(s["keywords"]):
                rows.append({"account": account, "path": path, "doc_id": doc_id, "si": si,
                             "ki": ki, "domain": s["domain"], "country": s["country"],
                             "keyword": k["keyword"], "volume": k["volume"]})
    return pd.DataFrame(rows, columns=["account", "path", "doc_id", "si", "ki", "domain",
                                       "country", "keyword", "volume"])


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    folder = os.path.join(data_root(), request.param)
    con = duck(folder)
    return folder, con, _docs(con)


def test_collect_run(spark, dataset):
    folder, con, docs = dataset
    at = dt.datetime(2025, 6, 30, 7)
    entries = _entries(docs, at)
    con.register("entries", entries)
    sql = f"""WITH {CURRENT_FACTS},
    t AS (SELECT domain, keyword, country, sum(clicks) AS clicks, sum(impressions) AS impressions,
                 sum(position * impressions) / sum(impressions) AS position
          FROM cur WHERE day BETWEEN DATE '2025-06-20' AND DATE '2025-06-27'
          GROUP BY domain, keyword, country)
    SELECT e.account, e.domain, e.keyword, e.country, e.volume, t.position, t.clicks,
           t.impressions, t.clicks / t.impressions AS ctr, DATE '2025-06-20' AS period_start,
           DATE '2025-06-27' AS period_end, TIMESTAMP '2025-06-30 07:00:00' AS checked_at,
           CASE WHEN t.impressions IS NULL THEN 'no_data' ELSE 'ok' END AS outcome
    FROM entries e LEFT JOIN t USING (domain, keyword, country)"""
    missing, extra = compare(collector.collect_run(spark, folder), con, sql)
    assert not missing and not extra


def test_collect_backfill(spark, dataset):
    folder, con, docs = dataset
    first, last = dt.date(2025, 3, 13), dt.date(2025, 9, 1)
    frames = []
    day = first
    while day <= last:
        if day.weekday() in (0, 3):
            at = dt.datetime.combine(day, dt.time(7))
            e = _entries(docs, at)
            e["run_date"] = day
            frames.append(e)
        day += dt.timedelta(days=1)
    con.register("entries", pd.concat(frames, ignore_index=True))
    sql = f"""WITH {CURRENT_FACTS},
    runs AS (SELECT DISTINCT run_date FROM entries),
    t AS (SELECT r.run_date, f.domain, f.keyword, f.country, sum(f.clicks) AS clicks,
                 sum(f.impressions) AS impressions,
                 sum(f.position * f.impressions) / sum(f.impressions) AS position
          FROM runs r JOIN cur f ON f.day BETWEEN r.run_date - 10 AND r.run_date - 3
          GROUP BY 1, 2, 3, 4)
    SELECT e.run_date, e.account, e.domain, e.keyword, e.country, e.volume, t.position, t.clicks,
           t.impressions, t.clicks / t.impressions AS ctr, e.run_date - 10 AS period_start,
           e.run_date - 3 AS period_end, CAST(e.run_date AS TIMESTAMP) + INTERVAL 7 HOUR AS checked_at,
           CASE WHEN t.impressions IS NULL THEN 'no_data' ELSE 'ok' END AS outcome
    FROM entries e LEFT JOIN t USING (run_date, domain, keyword, country)"""
    missing, extra = compare(collector.collect_backfill(spark, folder), con, sql)
    assert not missing and not extra


JUNE = "day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' AND keyword IS NOT NULL"
