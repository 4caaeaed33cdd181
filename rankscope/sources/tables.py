"""Readers for the stored tables.

Each table lives as Parquet under a data folder (``<folder>/<name>.parquet``).
Reading through these helpers keeps column pruning and predicate pushdown in
Catalyst's hands: callers select and filter, and the scan only reads what the
plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The tables the jobs read, with the columns each job relies on.
TABLE_COLUMNS = {
    "watch_docs": ["doc_id", "account", "path", "body", "updated_at"],
    "search_facts": ["day", "domain", "page", "keyword", "country", "device",
                     "impressions", "clicks", "position", "loaded_at"],
    "check_responses": ["response_id", "run_id", "account", "domain", "keyword",
                        "country", "volume", "period_start", "period_end",
                        "requested_at", "body", "error"],
    "snapshot_lines": ["path", "line_no", "line", "written_at"],
    "rankings": ["domain", "keyword", "country", "volume", "position", "clicks",
                 "impressions", "ctr", "period_start", "period_end", "checked_at"],
    "api_usage": ["usage_date", "project", "api_calls", "successful_calls",
                  "failed_calls"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, projecting its known columns in a fixed order."""
    df = spark.read.parquet(table_path(data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


def watch_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_docs")


def search_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_facts")


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "check_responses")


def snapshot_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_lines")


def rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rankings")


def api_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_usage")
