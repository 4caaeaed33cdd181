"""The twice-weekly routine as one job: check all watched keys, store the results, report what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, ntz
from rankscope.functions.history import latest_per_key
from rankscope.plans.collector import collect_run
from rankscope.session import work_path
from rankscope.sinks.loads import LoadedTables
from rankscope.sinks.snapshot_files import append_snapshots
from rankscope.sources.tables import TABLE_COLUMNS, rankings

RANKING = ("domain string, keyword string, country string, volume bigint, position double, clicks bigint, impressions bigint, "
           "ctr double, period_start date, period_end date, checked_at timestamp_ntz")
CHANGES = ("domain string, keyword string, country string, status string, old_position double, new_position double, "
           "change double, clicks bigint, impressions bigint")
COUNTS = "with_data bigint, without_data bigint, total bigint, improved bigint, declined bigint, new bigint, gone bigint"


def changes_since(old: DataFrame, new: DataFrame, min_change: float = 1.0) -> DataFrame:
    """Keys that moved by at least ``min_change`` places between two checks, and keys of one check only."""
    sides = [side.select(*KEY, F.struct("position", "clicks", "impressions").alias(name)) for side, name in ((old, "old"), (new, "new"))]
    change = F.round(F.col("old.position") - F.col("new.position"), 6)
    status = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "gone")
              .when(change >= min_change, "improved").when(change <= -min_change, "declined"))
    last = F.coalesce("new", "old")
    return sides[0].join(sides[1], KEY, "full").select(
        *KEY, status.alias("status"), F.col("old.position").alias("old_position"), F.col("new.position").alias("new_position"),
        change.alias("change"), last["clicks"].alias("clicks"), last["impressions"].alias("impressions")).where("status is not null")


def weekly_check(spark: SparkSession, data_dir: str, root: str | None = None, run_date: str = "2025-09-04",
                 at: str = "07:00:00") -> DataFrame:
    """Run one check and return its changes since the previous check.

    Below ``root`` (by default a new folder below the session's checkpoint folder) the run's rows with
    data are appended to the dated snapshot files and to the table ``history``; ``changes`` and
    ``counts`` (checks with and without data, keys by kind of change) hold its report. The tables
    change together. A run that stops is started again, and a finished run only returns its report.
    The previous check is the latest earlier one in the rankings table or the history.
    """
    root = root or work_path(spark, "weekly-check")
    tables, run = LoadedTables(spark, f"{root}/tables"), f"check of {run_date}"
    if not tables.has(run):
        day = F.lit(run_date).cast("date").alias("run_date")
        results = collect_run(spark, data_dir, run_date, at).persist()
        append_snapshots(results.select("*", day), root, [run], KEY)
        found = results.where("outcome = 'ok'").select(*TABLE_COLUMNS["rankings"])
        known = rankings(spark, data_dir).unionByName(tables.read("history", RANKING)).where(
            F.col("checked_at") < F.lit(run_date).cast("date").cast("timestamp_ntz"))
        latest = known.agg(F.max("checked_at")).first()[0]
        old = known.where(F.col("checked_at") >= ntz(latest.replace(hour=0, minute=0, second=0, microsecond=0))) if latest else known
        order = [F.desc("checked_at"), F.asc("position"), F.desc("clicks"), F.desc("impressions")]
        changes = changes_since(latest_per_key(old, order=order), found.dropDuplicates(KEY)).persist()
        checks = results.agg(F.count_if(F.col("outcome") == "ok").alias("with_data"),
                             F.count_if(F.col("outcome") != "ok").alias("without_data"), F.count("*").alias("total"))
        kinds = changes.agg(*(F.count_if(F.col("status") == k).alias(k) for k in ("improved", "declined", "new", "gone")))
        tables.add(run, {"history": found.distinct().select("*", day), "changes": changes.select("*", day),
                         "counts": checks.join(kinds).select("*", day)}, {name: ["run_date"] for name in ("history", "changes", "counts")})
        changes.unpersist()
        results.unpersist()
    return tables.read("changes", f"{CHANGES}, run_date date").where(F.col("run_date") == F.lit(run_date).cast("date")).drop("run_date")
