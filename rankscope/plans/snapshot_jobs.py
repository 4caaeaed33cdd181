"""Jobs over the dated snapshot files (stored as lines).

``history_ingest`` turns every good line of every snapshot file into a typed
ranking row; ``snapshot_file_audit`` reports per file; the two reports
compare an account's snapshot files of two dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.functions.columns import KEY, exact_change
from rankscope.operators import diff as diff_ops
from rankscope.operators.keyword_compare import keyword_compare_summary
from rankscope.sources import snapshots as snap
from rankscope.sources.tables import snapshot_lines

OLD_DAY = "2025-05-01"
NEW_DAY = "2025-05-05"


def history_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.snapshot_rows(snapshot_lines(spark, data_dir)).select(*snap.ROW_COLUMNS)


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the history ingest refuses: whole files (no line number) and malformed lines."""
    refused = snap.quarantine(snapshot_lines(spark, data_dir))
    kind = F.when(F.col("line_no").isNull(), "file").otherwise("line")
    return refused.select("path", kind.alias("kind"), "line_no", "line")


def lines_of_days(spark: SparkSession, data_dir: str, *days: str) -> DataFrame:
    """Lines of the files named by the given dates; the scan filters on the file name."""
    named = F.lit(False)
    for day in days:
        named = named | F.col("path").endswith(f"rankings_{day}.csv")
    return snapshot_lines(spark, data_dir).where(named)


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return snap.file_audit(snapshot_lines(spark, data_dir))


def account_files(rows: DataFrame, old_day: str, new_day: str) -> tuple[DataFrame, DataFrame]:
    """Rows of each account's old and new snapshot file; accounts need both."""
    rows = rows.withColumn("account", snap.account_of("path"))
    old = rows.where(F.col("run_date") == F.lit(old_day).cast("date"))
    new = rows.where(F.col("run_date") == F.lit(new_day).cast("date"))
    return old, new


def _both_files(lines: DataFrame, old_day: str, new_day: str) -> DataFrame:
    """Accounts that have a readable snapshot file for both dates."""
    cleaned = snap.clean_lines(lines)
    files = (snap.snapshot_files(cleaned)
             .where(F.col("run_date").isin(F.lit(old_day).cast("date"),
                                           F.lit(new_day).cast("date")))
             .withColumn("account", snap.account_of("path")))
    return (files.groupBy("account").agg(F.countDistinct("run_date").alias("n"))
            .where(F.col("n") == 2).select("account"))


def change_report(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                  new_day: str = NEW_DAY, min_change: float = 1.0) -> DataFrame:
    """Per account: the default comparison of its snapshot files of two dates.

    Both files' rows pass through one window (per account, date and key), so
    the two sides of the comparison share a single exchange.
    """
    lines = lines_of_days(spark, data_dir, old_day, new_day)
    accounts = _both_files(lines, old_day, new_day)
    rows = (snap.snapshot_rows(lines).withColumn("account", snap.account_of("path"))
            .where(F.col("run_date").isin(F.lit(old_day).cast("date"),
                                          F.lit(new_day).cast("date")))
            .join(accounts, "account", "left_semi"))
    w = Window.partitionBy("account", "run_date", *KEY).orderBy(F.col("checked_at").desc(),
                                                               F.col("line_no").desc())
    latest = rows.withColumn("_k", F.row_number().over(w)).where(F.col("_k") == 1).drop("_k")
    old = latest.where(F.col("run_date") == F.lit(old_day).cast("date"))
    new = latest.where(F.col("run_date") == F.lit(new_day).cast("date"))
    return diff_ops.snapshot_diff(old, new, min_change=min_change, by=["account"])


def change_report_summary(report: DataFrame) -> DataFrame:
    """Per account: counts of each class and the mean gain and drop."""
    return diff_ops.diff_summary(report, by=["account"])


def keyword_compare_report(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                           new_day: str = NEW_DAY) -> DataFrame:
    """Per account: keyword-alone comparison of two snapshot files.

    One full outer join on (account, keyword) yields every old-new pair of
    a keyword, plus the old rows whose keyword is missing from the new file
    (lost) and the new rows whose keyword is missing from the old one (new).
    """
    lines = lines_of_days(spark, data_dir, old_day, new_day)
    accounts = _both_files(lines, old_day, new_day)
    old, new = account_files(snap.snapshot_rows(lines), old_day, new_day)
    o = (old.join(accounts, "account", "left_semi")
         .select("account", "keyword", F.col("position").alias("old_position")))
    n = (new.join(accounts, "account", "left_semi")
         .select("account", "keyword", F.col("position").alias("new_position")))
    joined = o.join(n, ["account", "keyword"], "full")
    diff = exact_change("old_position", "new_position")
    section = (F.when(F.col("old_position").isNull(), "new")
               .when(F.col("new_position").isNull(), "lost")
               .when(diff > 0, "improved").when(diff < 0, "declined").otherwise("unchanged"))
    return joined.select("account", section.alias("section"), "keyword", "old_position",
                         "new_position", diff.cast("double").alias("diff"))


def _every_account(counts: DataFrame, spark: SparkSession, data_dir: str, old_day: str,
                   new_day: str) -> DataFrame:
    """Counts per account, with zeros for accounts whose two files show no difference."""
    accounts = _both_files(lines_of_days(spark, data_dir, old_day, new_day), old_day, new_day)
    whole = [c for c, kind in counts.dtypes if kind == "bigint"]
    return accounts.join(counts, "account", "left").fillna(0, whole)


def change_report_totals(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                         new_day: str = NEW_DAY, min_change: float = 1.0) -> DataFrame:
    """Per account with both files: counts of each class of key, mean gain and mean drop."""
    report = change_report(spark, data_dir, old_day, new_day, min_change)
    return _every_account(change_report_summary(report), spark, data_dir, old_day, new_day)


def keyword_compare_report_totals(spark: SparkSession, data_dir: str, old_day: str = OLD_DAY,
                                  new_day: str = NEW_DAY) -> DataFrame:
    """Per account with both files: counts of moved and unchanged pairs, new and lost rows.

    The pairs are counted and never formed, so a keyword shared by many stores stays cheap.
    """
    rows = snap.snapshot_rows(lines_of_days(spark, data_dir, old_day, new_day))
    totals = keyword_compare_summary(*account_files(rows, old_day, new_day), by=["account"])
    return _every_account(totals, spark, data_dir, old_day, new_day)
