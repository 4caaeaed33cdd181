"""Spark session settings and shared-storage locations."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job benefits from: adaptive execution re-plans joins and
# partition counts from measured shuffle sizes and splits skewed partitions;
# zoneless timestamps keep check times exactly as recorded.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rankscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Jobs that cut lineage or keep streaming progress write below this folder,
    which must be on storage every executor can reach. Only a session that runs
    in one process gets a folder of its own where none is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*)?", spark.sparkContext.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that keep state or write work tables")
        root = tempfile.mkdtemp(prefix="rankscope-work-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder below the checkpoint root for one job's work tables.

    With ``fresh`` the folder name carries a random suffix so that concurrent
    or repeated runs never share (or clobber) each other's files.
    """
    suffix = f"-{uuid.uuid4().hex[:12]}" if fresh else ""
    return f"{checkpoint_root(spark)}/{name}{suffix}"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether RDD checkpoints have a folder, taking it from the session setting.

    A ``spark.checkpoint.dir`` set on the session after the context started is
    applied to the context here, so ``DataFrame.checkpoint()`` can use it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return True
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
        return True
    return False
