"""The history grows load by load: exact, without touching old files, and unharmed by stops."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rankscope.plans import history_loads as loads
from rankscope.plans.snapshot_jobs import history_ingest, history_quarantine
from rankscope.sinks.loads import LoadedTables

from conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_loads_add_up_and_leave_old_files_alone(spark, folder, scratch_dir):
    def files():
        return {p: p.stat().st_mtime_ns for p in Path(scratch_dir, "history").rglob("*.parquet")}

    seen = {}
    for until in ("2025-04-07 12:00:00", "2025-04-07 12:00:00", "2025-06-16 00:00:00", None, None):
        grew = loads.build_history(spark, folder, scratch_dir, until)
        now = files()
        assert seen.items() <= now.items() and grew == (len(now) > len(seen))
        seen = now
    tables = LoadedTables(spark, scratch_dir)
    history, ledger = tables.read("history", loads.HISTORY), tables.read("ledger", loads.LEDGER)
    assert same(history, history_ingest(spark, folder))
    assert same(ledger, loads.history_build(spark, folder))
    assert ledger.agg(F.sum("added")).first()[0] == history.count()
    assert tables.read("quarantine", loads.QUARANTINE).count() == history_quarantine(spark, folder).count()


def test_a_stop_between_two_tables_leaves_one_copy(spark, scratch_dir):
    tables = LoadedTables(spark, scratch_dir)
    one = spark.createDataFrame([(1,)], "n long")
    fails = spark.range(1).select(F.raise_error(F.lit("stopped")).cast("long").alias("n"))
    assert tables.read("a", "n long").isEmpty()
    with pytest.raises(Exception, match="stopped"):
        tables.add("monday", {"a": one, "b": fails})
    assert tables.read("a", "n long").isEmpty()
    assert tables.add("monday", {"a": one, "b": one})
    assert not tables.add("monday", {"a": one, "b": one})
    assert tables.add("thursday", {"a": one, "b": one.limit(0)})
    assert (tables.read("a", "n long").count(), tables.read("b", "n long").count()) == (2, 1)
