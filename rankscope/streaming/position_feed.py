"""A feed of position changes: every new observation against the same key's previous one.

Rankings land as Parquet files in order of their check times; rows of one check time arrive together.
Spark keeps the last observation of every key (domain, keyword, country) as keyed state in its state
store. The moves of a batch are appended to a table when the batch ends. State, progress and table
advance together, so a restart neither loses nor repeats a move, and the result does not depend on how
the stream is cut into batches.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from rankscope.functions.columns import KEY

RANKING_SCHEMA = ("domain string, keyword string, country string, volume bigint, position double, clicks bigint, impressions bigint, "
                  "ctr double, period_start date, period_end date, checked_at timestamp_ntz")
MOVE = "domain string, keyword string, country string, checked_at timestamp_ntz, position double, previous_position double, previous_checked_at timestamp_ntz"
FEED = f"{MOVE}, change double, status string"
MOVED = Row(*(field.split()[0] for field in MOVE.split(", ")))
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def in_order(row: Row) -> tuple:
    """What orders a key's observations: time, then worse positions first, then volume (null first) and counts."""
    return row.checked_at, -row.position, row.volume is not None, row.volume or 0, row.clicks, row.impressions


class LastObservation(StatefulProcessor):
    """Pairs each key's rows with the row before, across batches."""

    def __init__(self, last: StructType):
        self.schema = last

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", self.schema)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = self.last.get() if self.last.exists() else (None, None)
        for row in sorted(set(rows), key=in_order):
            yield MOVED(*key, row.checked_at, row.position, *before)
            before = (row.position, row.checked_at)
        self.last.update(before)

    def close(self) -> None:
        pass


def position_moves(observations: DataFrame) -> DataFrame:
    """The move of every distinct observation of a stream, with the columns FEED."""
    spark = observations.sparkSession
    last = spark.createDataFrame([], "previous_position double, previous_checked_at timestamp_ntz").schema
    moves = observations.groupBy(*KEY).transformWithState(
        LastObservation(last), outputStructType=spark.createDataFrame([], MOVE).schema, outputMode="Append", timeMode="None")
    change = F.round(F.col("previous_position") - F.col("position"), 6)
    status = (F.when(change.isNull(), "new").when(change > 0, "improved").when(change < 0, "declined").otherwise("unchanged"))
    return moves.select("*", change.alias("change"), status.alias("status"))


def start_position_feed(spark: SparkSession, landing: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the feed; returns the running query. It needs Spark's RocksDB state store, which is set here."""
    spark.conf.set(STATE_STORE, ROCKS_DB)
    writer = (position_moves(spark.readStream.schema(RANKING_SCHEMA).parquet(landing)).writeStream
              .format("parquet").option("path", table).option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_feed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(FEED).parquet(table)
