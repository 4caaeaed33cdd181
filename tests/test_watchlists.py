"""Watchlist parsing rules and the jobs built on them."""

import os

import duckdb
import pytest

from rankscope.functions.watchlist_yaml import WatchlistError, parse_watchlist

DOC = """stores:\r
  - domain: "sc-domain:shop.example"\r
    country: svk\r
    keywords:\r
      - keyword: "drevená polica"\r
        volume: 1300\r
      - keyword: no\r
        volume:\r
      - keyword: "Trailing "\r
  - domain: "sc-domain:shop.example"\r
    country: aut\r
    keywords: []\r
  - domain: x\r
    country: y\r
"""


def test_parse_keeps_text_and_blank_volume_is_zero():
    stores = parse_watchlist(DOC)
    assert [s["country"] for s in stores] == ["svk", "aut", "y"]
    assert stores[0]["keywords"] == [
        {"keyword": "drevená polica", "volume": 1300},
        {"keyword": "no", "volume": 0},
        {"keyword": "Trailing ", "volume": 0}]
    assert stores[1]["keywords"] == [] and stores[2]["keywords"] == []


@pytest.mark.parametrize("body", [
    "stores:\n\t- domain: a\n",                      # a tab where YAML needs spaces
    "stores:\n  - domain: a\n    country: b\n    keywords:\n      - keyword: \"c",  # cut off
    "stores:\n  - domain: a\n    country: b\n    keywords:\n      - keyword: c\n        volume: 1.5\n",
    "stores:\n  - domain: a\n    country: b\n    keywords:\n      - keyword: c\n        volume: \"10\"\n",
    "stores:\n  - domain: a\n    country: b\n    keywords:\n      - keyword: 2024\n",
    "stores:\n  - just text\n",
    "shops: []\n",
])
def test_unloadable_documents_are_rejected(body):
    with pytest.raises(WatchlistError):
        parse_watchlist(body)


def _brute_entries(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT doc_id, account, path, body, updated_at FROM '{folder}/watch_docs.parquet'"
    ).fetchall()
    current = {}
    for doc_id, account, path, body, updated_at in rows:
        if path not in current or (updated_at, doc_id) > current[path][:2]:
            current[path] = (updated_at, doc_id, account, body)
    out = []
    for path, (_, doc_id, account, body) in current.items():
        try:
            stores = parse_watchlist(body)
        except WatchlistError:
            continue
        for si, s in enumerate(stores):
            for ki, k in enumerate(s["keywords"]):
                out.append((account, path, doc_id, si, ki, s["domain"], s["country"],
                            k["keyword"], k["volume"]))
    return sorted(out)


def test_plain_scalars_follow_the_core_schema():
    # Made-up keywords that YAML 1.1 would read as booleans, numbers or dates.
    body = ("stores:\n  - domain: a\n    country: b\n    keywords:\n"
            "      - keyword: on\n        volume: 017\n"
            "      - keyword: 1:20\n        volume: 0x10\n"
            "      - keyword: 2025-01-01\n        volume: +5\n"
            "      - keyword: 1_000\n")
    entries = parse_watchlist(body)[0]["keywords"]
    assert entries == [{"keyword": "on", "volume": 17}, {"keyword": "1:20", "volume": 16},
                       {"keyword": "2025-01-01", "volume": 5}, {"keyword": "1_000", "volume": 0}]
