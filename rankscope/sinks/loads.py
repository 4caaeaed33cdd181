"""Tables that grow load by load, where a load is added to all of them or to none.

Every attempt to add a load writes files of its own, in partitions of the load's rows, and never
touches older files. A load counts once its attempt stands in the list of commits, which is the last
thing written. Readers skip the files of attempts that stopped before that. Adding a load again does
nothing. One job at a time may add loads below a root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankscope.sinks.tables import table_exists

ATTEMPT = "load_attempt"


class LoadedTables:
    """The tables below ``root``, one folder each, and the folder ``commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> DataFrame:
        """One row (load, attempt) for every load."""
        schema = f"load string, {ATTEMPT} string"
        if not table_exists(self.spark, f"{self.root}/commits"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/commits")

    def has(self, load: str) -> bool:
        return not self.commits().where(F.col("load") == load).isEmpty()

    def add(self, load: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> bool:
        """Add the rows of one load to several tables; returns False if the load is there already."""
        if self.has(load):
            return False
        attempt = uuid.uuid4().hex
        for name, rows in tables.items():
            columns = [*(partition_by or {}).get(name, []), ATTEMPT]
            (rows.withColumn(ATTEMPT, F.lit(attempt)).write.mode("append").partitionBy(*columns).parquet(f"{self.root}/{name}"))
        (self.spark.createDataFrame([(load, attempt)], f"load string, {ATTEMPT} string").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/commits"))
        return True

    def read(self, name: str, schema: str) -> DataFrame:
        """All rows of a table that belong to added loads; a table without loads is empty."""
        if self.commits().isEmpty():
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, {ATTEMPT} string").parquet(f"{self.root}/{name}")
        return rows.join(F.broadcast(self.commits()), ATTEMPT, "left_semi").select(*StructType.fromDDL(schema).names)
