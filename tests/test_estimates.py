"""Approximate and fitted results checked against exact brute-force answers."""

import math
import os

import duckdb
import numpy as np
import pytest

from rankscope.functions.facts import current_facts
from rankscope.operators import clusters, ctr_model
from rankscope.plans import facts_reports
from rankscope.sources.tables import search_facts

from conftest import data_root

def FOLDER():
    return os.path.join(data_root(), "sf0.01")


def test_distinct_queries_within_five_percent(spark):
    got = {(r.domain, r.month): (r.rows, r.queries_approx)
           for r in facts_reports.distinct_queries_approx(spark, FOLDER()).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""SELECT domain, CAST(date_trunc('month', day) AS DATE), count(*),
        count(DISTINCT keyword) FROM '{FOLDER()}/search_facts.parquet'
        WHERE keyword IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(exact) == len(got)
    for domain, month, rows, distinct in exact:
        g_rows, approx = got[(domain, month)]
        assert g_rows == rows
        assert abs(approx - distinct) <= 0.05 * distinct


def test_position_quantiles_rank_error_within_one_percent(spark):
    got = facts_reports.position_quantiles_approx(spark, FOLDER()).collect()
    positions = {}
    rows = (current_facts(search_facts(spark, FOLDER()))
            .where("day between date'2025-06-01' and date'2025-06-30'")
            .select("domain", "position").collect())
    for r in rows:
        positions.setdefault(r.domain, []).append(r.position)
    for r in got:
        values = np.sort(np.array(positions[r.domain]))
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = np.searchsorted(values, v, "left")
            hi = np.searchsorted(values, v, "right")
            target = q * len(values)
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * len(values) + 1


def _brute_fit(pos, imp, clk):
    y = clk / imp
    best = (math.inf, None, None)
    for b in np.linspace(0, 6, 60001):
        x = pos ** (-b)
        sxy, sxx = np.sum(imp * y * x), np.sum(imp * x * x)
        if sxy <= 0:
            continue
        a = sxy / sxx
        err = np.sum(imp * (y - a * x) ** 2)
        if err < best[0]:
            best = (err, a, b)
    return best[1], best[2], best[0] / np.sum(imp)


def test_ctr_curve_fit_matches_dense_search(spark):
    # Made-up rows following ctr = 0.3 * position^-0.8 with noise.
    rng = np.random.default_rng(7)
    pos = rng.uniform(1, 40, 3000)
    imp = rng.integers(1, 500, 3000).astype(float)
    clk = np.minimum(imp, np.round(imp * 0.3 * pos ** -0.8 * rng.uniform(0.6, 1.4, 3000)))
    df = spark.createDataFrame([(float(p), int(i), int(c)) for p, i, c in zip(pos, imp, clk)],
                               "position double, impressions bigint, clicks bigint")
    a, b, wsse = ctr_model.fit_power_law(ctr_model.by_position(df))
    ea, eb, ew = _brute_fit(pos, imp, clk)
    assert a == pytest.approx(ea, rel=5e-3)
    assert b == pytest.approx(eb, rel=5e-3)
    assert wsse == pytest.approx(ew, rel=5e-3)


@pytest.mark.parametrize("reliable", [True, False])
def test_clusters_match_union_find(spark, monkeypatch, reliable):
    if not reliable:
        monkeypatch.setattr(clusters, "has_checkpoint_dir", lambda _spark: False)
    # Made-up keyword/page pairs: a chain k1-k2-k3 through two pages, an
    # isolated keyword, and a second domain reusing a keyword text.
    edges = [("d1", "k1", "p1"), ("d1", "k2", "p1"), ("d1", "k2", "p2"), ("d1", "k3", "p2"),
             ("d1", "k4", "p9"), ("d2", "k1", "p1"), ("d2", "a", "p1"), ("d1", "k3", "p3")]
    df = spark.createDataFrame(edges, "domain string, keyword string, page string")
    got = {(r.domain, r.keyword): (r.cluster, r.cluster_size, r.pages)
           for r in clusters.keyword_page_clusters(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for d, k, p in edges:
        parent[find(("k", d, k))] = find(("p", d, p))
    comps = {}
    for d, k, p in edges:
        comps.setdefault(find(("k", d, k)), set()).add((d, k, p))
    expected = {}
    for members in comps.values():
        kws = {(d, k) for d, k, _ in members}
        pages = {p for _, _, p in members}
        for d, k in kws:
            expected[(d, k)] = (min(x[1] for x in kws), len(kws), len(pages))
    assert got == expected


def test_long_chain_converges_in_few_rounds(spark):
    # A made-up chain of 64 keywords, each sharing one page with the next.
    edges = [("d", f"k{i:03d}", f"p{i}") for i in range(64)] + \
            [("d", f"k{i + 1:03d}", f"p{i}") for i in range(63)]
    df = spark.createDataFrame(edges, "domain string, keyword string, page string")
    rows = clusters.keyword_page_clusters(df).collect()
    assert {r.cluster for r in rows} == {"k000"} and {r.cluster_size for r in rows} == {64}
    assert clusters.rounds_needed(df) <= 12
