"""Advice on watchlists and the weekly check against plain SQL over documents parsed one by one."""

import datetime as dt
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rankscope.functions.watchlist_yaml import WatchlistError, parse_watchlist
from rankscope.plans import watchlist_advice as advice
from rankscope.plans import weekly

from conftest import data_root
from oracle import compare, duck

CURRENT = """WITH cur AS (
  SELECT * FROM search_facts
  WHERE impressions >= 1 AND clicks BETWEEN 0 AND impressions AND position >= 1 AND NOT isnan(position) AND keyword IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, domain, page, keyword, country, device
                             ORDER BY loaded_at DESC, impressions DESC, clicks DESC, position) = 1)"""


def listed(con, until=dt.datetime.max):
    """Stores and entries of the newest document of every path."""
    newest = {}
    for doc_id, account, path, body, updated_at in con.execute(
            "SELECT doc_id, account, path, body, updated_at FROM watch_docs ORDER BY updated_at, doc_id").fetchall():
        if updated_at <= until:
            newest[path] = (account, body)
    stores, entries = [], []
    for account, body in newest.values():
        try:
            parsed = parse_watchlist(body)
        except WatchlistError:
            continue
        for s in parsed:
            stores.append((account, s["domain"], s["country"]))
            entries += [(account, s["domain"], k["keyword"], s["country"], k["volume"]) for k in s["keywords"]]
    return (pd.DataFrame(stores, columns=["account", "domain", "country"]),
            pd.DataFrame(entries, columns=["account", "domain", "keyword", "country", "volume"]))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request):
    folder = os.path.join(data_root(), request.param)
    con = duck(folder)
    stores, entries = listed(con)
    con.register("stores", stores)
    con.register("entries", entries)
    return folder, con


def check(found, con, sql):
    missing, extra = compare(found, con, sql)
    assert not missing and not extra, (list(missing)[:3], list(extra)[:3])


def test_watchlist_repair(spark, dataset):
    folder, con = dataset
    loose = "trim(regexp_replace(lower(strip_accents({})), '\\s+', ' ', 'g'))"
    check(advice.watchlist_repair(spark, folder), con, f"""{CURRENT},
    per AS (SELECT domain, keyword, country, sum(impressions)::BIGINT AS i FROM cur GROUP BY ALL),
    lone AS (SELECT DISTINCT account, domain, keyword, country FROM entries ANTI JOIN per USING (domain, keyword, country))
    SELECT lone.*, per.keyword AS suggestion, i AS impressions
    FROM lone LEFT JOIN per ON per.domain = lone.domain AND per.country = lone.country
         AND {loose.format('per.keyword')} = {loose.format('lone.keyword')}
    QUALIFY row_number() OVER (PARTITION BY lone.account, lone.domain, lone.keyword, lone.country ORDER BY i DESC, per.keyword) = 1""")


def test_loose_forms():
    assert advice.loose_form("  Drevená  POĽICA\t") == advice.loose_form("dreven\xe1 poľica")
    assert advice.loose_form("łóżko") == "łozko" != advice.loose_form("lozko")


def test_store_overlap(spark, dataset):
    folder, con = dataset
    check(advice.store_overlap(spark, folder), con, f"""{CURRENT},
    per AS (SELECT account, domain, keyword, country, sum(clicks)::BIGINT AS k
            FROM cur JOIN (SELECT DISTINCT account, domain FROM stores) USING (domain)
            WHERE day BETWEEN DATE '2025-06-01' AND DATE '2025-06-30' GROUP BY ALL)
    SELECT a.account, a.country, a.domain AS domain_a, b.domain AS domain_b, count(*) AS shared,
           count(*) FILTER (a.k > b.k) AS a_leads, count(*) FILTER (b.k > a.k) AS b_leads,
           sum(a.k) AS clicks_a, sum(b.k) AS clicks_b
    FROM per a JOIN per b ON a.account = b.account AND a.country = b.country AND a.keyword = b.keyword AND a.domain < b.domain
    GROUP BY ALL""")


def test_one_keyword_shared_by_very_many_stores(spark, scratch_dir):
    names = [f"sc-domain:s{i:03}.example" for i in range(150)]
    body = "stores:\n" + "".join(f"- {{domain: '{n}', country: svk, keywords: []}}\n" for n in names)
    at = dt.datetime(2025, 6, 2)
    spark.createDataFrame([(1, "acc", "p", body, at)], "doc_id long, account string, path string, body string, updated_at timestamp_ntz"
                          ).write.parquet(f"{scratch_dir}/watch_docs.parquet")
    spark.createDataFrame([(at.date(), n, "p", "foam", "svk", "MOBILE", 1000, i, 1.0, at) for i, n in enumerate(names)],
                          "day date, domain string, page string, keyword string, country string, device string, impressions long, "
                          "clicks long, position double, loaded_at timestamp_ntz").write.parquet(f"{scratch_dir}/search_facts.parquet")
    found = advice.store_overlap(spark, scratch_dir).agg(F.count("*"), F.sum("b_leads"), F.sum("a_leads")).first()
    assert tuple(found) == (150 * 149 // 2, 150 * 149 // 2, 0)
