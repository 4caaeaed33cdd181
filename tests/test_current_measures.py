"""Measures of current facts equal those of the whole current rows."""

import datetime as dt

from pyspark.sql import functions as F

from rankscope.functions.facts import current_facts, current_measures

SCHEMA = ("day date, domain string, page string, keyword string, country string, device string, "
          "impressions bigint, clicks bigint, position double, loaded_at timestamp_ntz")


def test_same_rows_as_the_whole_facts_with_nulls_and_revisions(spark):
    day, load = dt.date(2025, 5, 1), dt.datetime(2025, 5, 3)
    keys = [("p", "k", "svk", "MOBILE"), ("p", None, "k", "MOBILE"), ("p", "k", None, "MOBILE"), (None, "p", "k", "MOBILE"),
            ("p", "", "k", "MOBILE"), ("pk", "", "svk", "MOBILE"), ("p", "k", "svk", None)]
    rows = [(day, "d", *key, 10 * (i + 1), version, 1.5, load + dt.timedelta(days=version))
            for i, key in enumerate(keys) for version in (0, 2, 1, 2)]
    rows.append((day, "d", *keys[0], 5, 6, 1.0, load + dt.timedelta(days=9)))  # more clicks than impressions: left out
    facts = spark.createDataFrame(rows, SCHEMA)
    kept = ["domain", "day"]
    measures = ["impressions", "clicks", "position"]
    found = current_measures(facts, kept, kept).select(*kept, *measures)
    whole = current_facts(facts).select(*kept, *measures)
    assert sorted(found.collect()) == sorted(whole.collect())
    assert found.agg(F.count("*"), F.sum("clicks")).first()[:] == (len(keys), 2 * len(keys))
