"""Keeping the ranking history current from a stream of snapshot lines.

Snapshot lines (path, line_no, line, written_at) land as Parquet files in
write order. Each micro-batch:

1. keeps the lines it has not seen before in a ``lines`` table, partitioned by
   the run date in the file's name, so only files of the batch's dates are read;
2. parses new lines of snapshot files, and lines that waited because they came
   before their file's header, and appends the good ones to ``history``;
3. writes lines of rejected files and malformed lines to ``quarantine``.

A line is identified by (path, line_no), so one delivered again adds nothing.
Every table has partitions by batch: a batch repeated after a failure replaces
its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankscope.sinks.tables import overwrite_partitions, table_exists
from rankscope.sources import snapshots as snap

LINE_SCHEMA = "path string, line_no bigint, line string, written_at timestamp_ntz"
STORED_SCHEMA = ("path string, line_no bigint, text string, written_at timestamp_ntz, "
                 "run_date date, batch_id bigint")


class HistoryStream:
    """Tables and per-batch logic of the streaming history ingest."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.lines = f"{work}/lines"
        self.history = f"{work}/history"
        self.quarantine = f"{work}/quarantine"

    def _stored(self, batch_id: int, run_dates: list) -> DataFrame | None:
        """Lines kept by earlier batches for files of the given run dates."""
        if not table_exists(self.spark, self.lines):
            return None
        # Files without a date in their name have no run date.
        dated = F.when(F.col("run_date").isNull(), F.lit(None in run_dates)).otherwise(
            F.col("run_date").isin([d for d in run_dates if d]))
        return self.spark.read.schema(STORED_SCHEMA).parquet(self.lines).where(
            dated & (F.col("batch_id") < batch_id))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = snap.clean_lines(batch).dropDuplicates(["path", "line_no"]).select(
            "path", "line_no", "text", "written_at", "run_date")
        run_dates = [r[0] for r in cleaned.select("run_date").distinct().collect()]
        stored = self._stored(batch_id, run_dates)
        if stored is not None:
            cleaned = cleaned.join(stored.select("path", "line_no"), ["path", "line_no"], "left_anti")
        fresh = cleaned.persist()
        try:
            overwrite_partitions(fresh.withColumn("batch_id", F.lit(batch_id)), self.lines,
                                 ["run_date", "batch_id"])
            known = lines = fresh
            if stored is not None:
                columns = fresh.columns
                known = fresh.unionByName(stored.where("line_no = 1").select(columns))
                waited = stored.join(fresh.where("line_no = 1").select("path"), "path", "left_semi")
                lines = fresh.unionByName(waited.select(columns))
            kinds = snap.file_kinds(known.where("line_no = 1")).select("path", "kind")
            data = lines.where("line_no > 1").join(kinds, "path")
            parsed = snap.parse_records(
                data.where("kind = 'snapshot'").withColumn("empty", F.col("text") == "")
                .select("path", "line_no", "run_date", "text", "written_at", "empty")).persist()
            good = (parsed.where("good").select(*snap.ROW_COLUMNS)
                    .withColumn("batch_id", F.lit(batch_id)))
            overwrite_partitions(good, self.history, ["run_date", "batch_id"])
            bad = (parsed.where(~F.col("empty") & ~F.col("good"))
                   .select("path", "line_no", F.lit("malformed line").alias("reason"), "text"))
            other = data.where("kind <> 'snapshot'").select(
                "path", "line_no", F.concat(F.lit("line of a rejected file: "), "kind").alias("reason"), "text")
            overwrite_partitions(bad.unionByName(other).withColumn("batch_id", F.lit(batch_id)),
                                 self.quarantine, ["batch_id"])
            parsed.unpersist()
        finally:
            fresh.unpersist()

    def rows(self) -> DataFrame:
        """The ingested history: one row per good data line."""
        return self.spark.read.parquet(self.history).select(*snap.ROW_COLUMNS)


def start_history_stream(spark: SparkSession, landing: str, work: str, checkpoint: str,
                         files_per_batch: int = 1,
                         available_now: bool = True) -> tuple[StreamingQuery, HistoryStream]:
    """Start the stream; returns the running query and its tables."""
    state = HistoryStream(spark, work)
    source = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (source.writeStream.foreachBatch(state.process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), state
