"""Compare a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["watch_docs", "search_facts", "check_responses", "snapshot_lines", "rankings",
          "api_usage"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rowset(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(spark_df, con, sql, digits=6):
    """Return (missing_in_spark, extra_in_spark) as Counters of normalised rows."""
    cols = spark_df.columns
    got = rowset([tuple(r) for r in spark_df.collect()], digits)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns differ: spark {cols} sql {names}"
    want = rowset(res.fetchall(), digits)
    return want - got, got - want
