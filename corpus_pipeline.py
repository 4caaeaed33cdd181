"""Training-corpus pipeline: from raw documents to shuffled shards of a clean, weighted mix.

Each stage takes (spark, docs, data_dir) and returns a frame that is written as Parquet and read
again as the next stage's documents. A run that is given a folder keeps its stages there, and a later run
with the same folder goes on after the last finished one. Documents may have further columns of any name and
type; every stage returns them unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm import decontamination, sharding, simhash, source_mixing, toxicity
from rankscope.session import work_path
from rankscope.sinks.tables import table_exists


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is under 0.5, learnt from the ``labels`` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    others = F.struct(*(f"`{c}`" for c in docs.columns if c not in ("doc_id", "text"))).alias("others")
    scored = toxicity.with_toxicity(docs.select("doc_id", "text", others), labels)
    return scored.where("score < 0.5").select(*(
        F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id; rows without an id come last."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return decontamination.find_benchmark_passages(docs, items).where(F.size("hits") == 0).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; the last of a run may be cut short."""
    return source_mixing.mixed_documents(source_mixing.mix_sources(docs)).withColumn(
        "n_chars", F.length("text").cast("long"))


def shuffle_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard (0 to 23) and slot in it; earlier columns of these names are replaced."""
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c.lower() not in ("shard", "slot")]
    return sharding.shuffle_into_shards(docs).select(*kept, "shard", "slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", shuffle_shards),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's rows.

    The stages' tables go to ``folder``, or else to a new one below the shared checkpoint folder.
    Finished stages are listed there in ``finished`` and not run again.
    """
    folder = folder or work_path(spark, "corpus-pipeline")
    listed = f"{folder}/finished"
    finished = {r.stage: r.path for r in spark.read.parquet(listed).collect()} if table_exists(spark, listed) else {}
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        if name not in finished:
            finished[name] = f"{folder}/{name}-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, data_dir).write.parquet(finished[name])
            spark.createDataFrame([(name, finished[name])], "stage string, path string").coalesce(1).write.mode("append").parquet(listed)
        docs = spark.read.parquet(finished[name])
    return docs
