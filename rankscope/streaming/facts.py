"""Incremental ingestion of search-performance deliveries.

Deliveries land as Parquet files in a landing folder, in load order. A
Structured Streaming file source reads them; every micro-batch is merged
into tables below a work folder with ``foreachBatch``:

* ``facts_ingest`` keeps the *current facts* table: one row per natural key,
  the latest load winning (ties: most impressions, most clicks, lowest
  position). The table is partitioned by ``day`` and a batch rewrites only
  the days it touches, whatever their lag.
* ``watermark_daily`` keeps daily totals per property that admit rows loaded
  before midnight starting ``day + 8``; later rows are refused and counted.
  A (domain, day) is emitted once the latest load time seen passes its bound.

Merges take the maximum version per key, which is commutative and
idempotent: replaying a batch after a failure, or a restart from the
checkpoint, yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rankscope.functions.columns import FACT_KEY, ntz, safe_ratio
from rankscope.functions.facts import fact_is_valid, key_hashes, latest_versions
from rankscope.sinks.tables import overwrite_partitions, table_exists

FACT_SCHEMA = ("day date, domain string, page string, keyword string, country string, "
               "device string, impressions bigint, clicks bigint, position double, "
               "loaded_at timestamp_ntz")
# Facts whose natural key is only compared: two hashes stand for it.
HASHED_SCHEMA = ("day date, domain string, _hash0 bigint, _hash1 bigint, impressions bigint, "
                 "clicks bigint, position double, loaded_at timestamp_ntz")
HASHED_KEY = ["day", "domain", "_hash0", "_hash1"]
ADMIT_DAYS = 8
# A task sorts about this many facts, which fits its memory however large a batch is.
FACTS_PER_TASK = 500_000


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(FACT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def current_of_days(spark: SparkSession, table: str, days: list, schema: str = FACT_SCHEMA) -> DataFrame:
    """Current facts of the named days; the scan skips all other partitions."""
    return read_current(spark, table, schema).where(F.col("day").isin(days))


def merged_days(spark: SparkSession, batch: DataFrame, table: str, schema: str = FACT_SCHEMA) -> DataFrame:
    """Current facts of all days in ``batch``, from its valid rows and those stored at ``table``.

    Stored and new rows are dealt out together, once, by day and share of the
    day's pages (or hashed keys); so a day gets a few files and not one from
    every task. The number of tasks follows the number of rows, so no task
    has more to sort than fits its memory.
    """
    key, share_by = (HASHED_KEY, "_hash0") if schema == HASHED_SCHEMA else (FACT_KEY, "page")
    rows = batch.where(fact_is_valid()).select(*StructType.fromDDL(schema).names)
    counts = dict(rows.groupBy("day").count().collect())
    size = sum(counts.values())
    if table_exists(spark, table):
        stored = current_of_days(spark, table, list(counts), schema)
        size += stored.count()
        rows = stored.unionByName(rows)
    usual, needed = int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FACTS_PER_TASK)
    shares = -(-4 * max(usual, needed) // max(1, len(counts)))
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(share_by), F.lit(shares)))
    return latest_versions(dealt, ["day", "_share"], key, needed if needed > usual else None).drop("_share")


def merge_current(spark: SparkSession, batch: DataFrame, table: str, schema: str = FACT_SCHEMA) -> None:
    """Merge valid rows of ``batch`` into the current-facts table at ``table``.

    Only the day partitions present in the batch are read and rewritten.
    Dynamic partition overwrite writes the merged rows to a staging folder
    and swaps the partitions at commit, so the old files stay readable while
    the job (and any retried task) runs.
    """
    overwrite_partitions(merged_days(spark, batch, table, schema), table, ["day"])


def start_facts_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream that keeps ``table`` current; returns the running query."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current(spark, batch, table)

    writer = (read_landing(spark, landing, files_per_batch).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current(spark: SparkSession, table: str, schema: str = FACT_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).parquet(table).select(*StructType.fromDDL(schema).names)


def _admitted(df: DataFrame) -> DataFrame:
    bound = F.date_add("day", ADMIT_DAYS).cast("timestamp_ntz")
    return df.withColumn("_admitted", F.col("loaded_at") < bound)


def daily_totals(current: DataFrame) -> DataFrame:
    return current.groupBy("domain", "day").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        safe_ratio(F.sum(F.col("position") * F.col("impressions")),
                   F.sum("impressions")).alias("position"))


class WatermarkDaily:
    """Tables and per-batch logic of the watermarked daily totals.

    Below ``work``: ``admitted`` (current admitted facts by day, with hashed
    keys, as the totals need only measures), ``refused``
    (refused-row counts by batch), ``progress`` (latest load time by batch)
    and ``daily`` (emitted totals by day).
    """

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.admitted = f"{work}/admitted"
        self.refused = f"{work}/refused"
        self.progress = f"{work}/progress"
        self.daily = f"{work}/daily"

    def _latest_load_before(self, batch_id: int):
        if not table_exists(self.spark, self.progress):
            return None
        row = (self.spark.read.parquet(self.progress).where(F.col("batch_id") < batch_id)
               .agg(F.max("max_loaded_at")).first())
        return row[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Not kept in memory: each pass reads a few columns, and the merge needs the room to sort.
        marked = _admitted(batch)
        refused = (marked.where(~F.col("_admitted")).groupBy("domain", "day")
                   .agg(F.count("*").alias("refused"))
                   .withColumn("batch_id", F.lit(batch_id)))
        overwrite_partitions(refused, self.refused, ["batch_id"])
        admitted = marked.where("_admitted").select(
            "day", "domain", *key_hashes(), "impressions", "clicks", "position", "loaded_at")
        touched = [r[0] for r in admitted.select("day").distinct().collect()]
        merge_current(self.spark, admitted, self.admitted, HASHED_SCHEMA)
        seen = marked.agg(F.max("loaded_at").alias("max_loaded_at")).withColumn(
            "batch_id", F.lit(batch_id))
        overwrite_partitions(seen, self.progress, ["batch_id"])
        before = self._latest_load_before(batch_id)
        now = self._latest_load_before(batch_id + 1)
        if now is not None:
            self.emit(after=before, upto=now, touched=touched)

    def emit(self, after=None, upto=None, touched=()) -> None:
        """Write totals of days whose bound passed in (after, upto].

        Days in ``touched`` (changed by the current batch) are rewritten too
        when their bound has passed; ``upto=None`` emits every remaining day.
        """
        if not table_exists(self.spark, self.admitted):
            return
        current = read_current(self.spark, self.admitted, HASHED_SCHEMA)
        bound = F.date_add("day", ADMIT_DAYS).cast("timestamp_ntz")
        if upto is not None:
            current = current.where(bound <= ntz(upto))
        if after is not None:
            newly = bound > ntz(after)
            if touched:
                newly = newly | F.col("day").isin(list(touched))
            current = current.where(newly)
        overwrite_partitions(daily_totals(current), self.daily, ["day"])

    def latest_load(self):
        """The latest load time seen by any batch so far."""
        return self._latest_load_before(1 << 62)

    def result(self) -> DataFrame:
        """Emitted totals with the refused counts of each (domain, day)."""
        daily = self.spark.read.parquet(self.daily)
        if table_exists(self.spark, self.refused):
            refused = (self.spark.read.parquet(self.refused).groupBy("domain", "day")
                       .agg(F.sum("refused").alias("refused")))
            daily = daily.join(refused, ["domain", "day"], "left")
        else:
            daily = daily.withColumn("refused", F.lit(None).cast("bigint"))
        return daily.select("domain", "day", "impressions", "clicks", "position",
                            F.coalesce(F.col("refused"), F.lit(0)).cast("bigint").alias("refused"))


def start_watermark_daily(spark: SparkSession, landing: str, work: str, checkpoint: str,
                          files_per_batch: int = 1,
                          available_now: bool = True) -> tuple[StreamingQuery, WatermarkDaily]:
    """Start the watermarked daily totals; returns the query and its tables."""
    state = WatermarkDaily(spark, work)
    writer = (read_landing(spark, landing, files_per_batch).writeStream
              .foreachBatch(state.process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(), state

