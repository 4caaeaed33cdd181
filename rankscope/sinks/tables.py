"""Writers with restart-safe semantics.

* ``overwrite_partitions`` replaces exactly the partitions present in the
  data (dynamic partition overwrite), so rerunning a job for one run date or
  one batch replaces only what it produced and never duplicates rows.
* ``write_ordered_csv`` writes one logical CSV file (a header line, then the
  rows in a stated order) as a folder of range-ordered part files whose
  concatenation in name order is the file. No single task or the driver
  ever holds the whole export.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         fmt: str = "parquet") -> None:
    """Write ``df`` replacing only the partitions it contains.

    Tables that are rewritten batch by batch are packed with Zstandard, as they are written often.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*partition_by).format(fmt).save(path))


def replace_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` as the whole table; partitions that it lacks go."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def replace_partitions(df: DataFrame, path: str, column: str, values: list) -> None:
    """Replace the partitions of ``values``; those without rows in ``df`` are left empty.

    Every value then has a partition folder, which marks it as done.
    """
    overwrite_partitions(df, path, [column])
    written = {str(r[0]) for r in df.sparkSession.read.parquet(path).where(
        F.col(column).isin(values)).join(df.select(column).distinct(), column, "left_semi")
        .select(column).distinct().collect()}
    empty = df.drop(column).where(F.lit(False))
    for value in values:
        if str(value) not in written:
            empty.write.mode("overwrite").parquet(f"{path}/{column}={value}")


def table_exists(spark: SparkSession, path: str) -> bool:
    """A Parquet table has been written at ``path``; any other read error is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def existing_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of one partition column that have a folder with files under ``path``.

    Takes them from the file listing, so empty partitions count and no data is read.
    """
    if not table_exists(spark, path):
        return []
    found = (re.search(rf"/{re.escape(column)}=([^/]+)/", f) for f in spark.read.parquet(path).inputFiles())
    return sorted({unquote(m[1]) for m in found if m})


def csv_line(cols: list[str | Column]) -> Column:
    """One CSV record per row with standard quoting; NULL values are empty."""
    return F.to_csv(F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols]),
                    {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd"})


def write_ordered_csv(df: DataFrame, path: str, order: list[tuple[str, bool]]) -> None:
    """Write ``df`` as one header line plus rows in ``order``, replacing ``path``.

    ``order`` lists (column, ascending) pairs. Rows become CSV text JVM-side;
    a global sort range-partitions them and the header row sorts before
    every data row, so the part files read in name order form the file.
    """
    spark = df.sparkSession
    keys = [F.col(c).alias(f"_k{i}") for i, (c, _) in enumerate(order)]
    data = df.select(F.lit(1).alias("_part"), *keys, csv_line(df.columns).alias("value"))
    head = spark.createDataFrame([(0, ",".join(df.columns))], "_part int, value string")
    for i, _ in enumerate(order):
        head = head.withColumn(f"_k{i}", F.lit(None).cast(data.schema[f"_k{i}"].dataType))
    lines = head.select(*data.columns).unionByName(data)
    sort = [F.col(f"_k{i}").asc() if asc else F.col(f"_k{i}").desc()
            for i, (_, asc) in enumerate(order)]
    lines.orderBy(F.col("_part"), *sort).select("value").write.mode("overwrite").text(path)

