"""The ranking history built from the snapshot files load by load, with a ledger of every load's lines.

Loads end at noon and at midnight; a line belongs to the first load that ends after it was written.
A build reads only lines that no earlier load took in, and adds files to the history without touching
older ones. History, ledger and quarantine change together or not at all, so a build that stops is
simply started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.columns import ntz
from rankscope.session import work_path
from rankscope.sinks.loads import LoadedTables
from rankscope.sources import snapshots as snap
from rankscope.sources.tables import snapshot_lines

HISTORY = ("path string, line_no bigint, run_date date, domain string, keyword string, country string, volume bigint, "
           "position double, clicks bigint, impressions bigint, ctr double, period_start date, period_end date, "
           "checked_at timestamp_ntz")
LEDGER = ("load_end timestamp_ntz, path string, run_date date, first_line bigint, last_line bigint, added bigint, "
          "refused bigint")
QUARANTINE = "path string, line_no bigint, reason string, line string"


def load_end(written_at: str) -> Column:
    """When the load that takes in a line ends: the next noon or midnight after it was written."""
    day = F.col(written_at).cast("date").cast("timestamp_ntz")
    return F.when(F.hour(written_at) < 12, day + F.expr("interval 12 hours")).otherwise(day + F.expr("interval 1 day"))


def build_history(spark: SparkSession, data_dir: str, root: str, until: str | None = None) -> bool:
    """Take in all loads that end by ``until`` (all lines by default) and are not in the ledger yet.

    Returns whether there was anything new. The first line of a file, which decides whether the file
    counts, comes no later than its other lines.
    """
    tables = LoadedTables(spark, root)
    ledger = tables.read("ledger", LEDGER)
    last = ledger.agg(F.max("load_end")).first()[0]
    lines = snapshot_lines(spark, data_dir).withColumn("load_end", load_end("written_at"))
    if last is not None:
        lines = lines.where((F.col("written_at") >= ntz(last)))
    if until is not None:
        lines = lines.where(F.col("load_end") <= F.lit(until).cast("timestamp_ntz"))
    newest = lines.agg(F.max("load_end")).first()[0]
    if newest is None:
        return False
    cleaned = snap.clean_lines(lines)
    accepted = snap.snapshot_files(cleaned).select("path").union(ledger.select("path")).distinct()
    data = cleaned.join(accepted, "path", "left_semi").withColumn("data", (F.col("line_no") > 1) & (F.col("text") != ""))
    parsed = snap.parse_records(data).persist()
    good, bad = F.col("data") & F.col("good"), F.col("data") & ~F.col("good")
    of_load = parsed.groupBy("load_end", "path", "run_date").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.count_if(good).alias("added"), F.count_if(bad).alias("refused"))
    known = tables.read("quarantine", QUARANTINE).where("line_no is null")
    rejected = (cleaned.select("path").distinct().join(accepted, "path", "left_anti").join(known, "path", "left_anti")
                .select("path", F.lit(None).cast("long").alias("line_no"), F.lit("no snapshot file").alias("reason"),
                        F.lit(None).cast("string").alias("line")))
    refused = parsed.where(bad).select("path", "line_no", F.lit("malformed line").alias("reason"), "line")
    try:
        return tables.add(str(newest), {"history": parsed.where(good).select(*snap.ROW_COLUMNS), "ledger": of_load,
                                        "quarantine": refused.unionByName(rejected)}, {"history": ["run_date"]})
    finally:
        parsed.unpersist()


def history_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Bring the history below ``root`` up to date and return its ledger: one row a load and file.

    Without ``root`` the history is built in a new folder below the session's checkpoint folder.
    """
    root = root or work_path(spark, "ranking-history")
    build_history(spark, data_dir, root)
    return LoadedTables(spark, root).read("ledger", LEDGER)
