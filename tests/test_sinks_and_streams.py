"""Writers round-trip their data, and streams survive being run again."""

import datetime as dt
import glob
import os

from rankscope.operators import facts as fact_ops
from rankscope.sinks import tables as sinks
from rankscope.sources.tables import search_facts
from rankscope.streaming import facts as fstream

from conftest import data_root


def test_ordered_csv_is_one_file_in_order(spark, scratch_dir):
    df = spark.createDataFrame(
        [("b", 2, None), ("a, quoted \"x\"", 1, 1.5), ("c", 3, 2.0)] * 50,
        "k string, n int, v double")
    out = os.path.join(scratch_dir, "export")
    sinks.write_ordered_csv(df.repartition(7), out, [("n", False), ("k", True)])
    text = "".join(open(p, encoding="utf-8").read()
                   for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    lines = text.splitlines()
    assert lines[0] == "k,n,v"
    assert len(lines) == 151
    assert lines[1] == "c,3,2.0" and lines[-1] == '"a, quoted ""x""",1,1.5'
    assert lines[51] == "b,2,"


def test_overwrite_partitions_is_idempotent(spark, scratch_dir):
    out = os.path.join(scratch_dir, "t")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "p int, v string")
    sinks.overwrite_partitions(df, out, ["p"])
    sinks.overwrite_partitions(df.where("p = 2"), out, ["p"])
    sinks.overwrite_partitions(spark.createDataFrame([(3, "z")], "p int, v string"), out, ["p"])
    assert sorted(tuple(r) for r in spark.read.parquet(out).select("v", "p").collect()) == [
        ("x", 1), ("y", 2), ("z", 3)]


def test_facts_stream_restart_matches_batch(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    facts = search_facts(spark, folder)
    landing = os.path.join(scratch_dir, "landing")
    for lo, hi in (("2025-01-01", "2025-05-01"), ("2025-05-01", "2025-07-01"),
                   ("2025-07-01", "2026-01-01")):
        facts.where(f"loaded_at >= '{lo}' and loaded_at < '{hi}'").write.mode("append").parquet(
            landing)
    table = os.path.join(scratch_dir, "current")
    ckpt = os.path.join(scratch_dir, "ckpt")
    fstream.start_facts_ingest(spark, landing, table, ckpt).awaitTermination()
    first = sorted((tuple(r) for r in fstream.read_current(spark, table).collect()), key=repr)
    fstream.start_facts_ingest(spark, landing, table, ckpt).awaitTermination()
    again = sorted((tuple(r) for r in fstream.read_current(spark, table).collect()), key=repr)
    batch = sorted((tuple(r) for r in fact_ops.facts_current(facts).collect()), key=repr)
    assert first == again == batch
