"""Corpus jobs over a folder of tables: each returns one row for every document or vector."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankscope.llm import (decontamination, embedding_dedup, fill_in_middle, quality, repetition, secret_scan,
                           sharding, simhash, source_mixing, suffix_dedup, token_counts, toxicity)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    return toxicity.score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens.

    The vocabulary defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(table(spark, data_dir, "documents"), path, keep=["doc_id"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes from every document, with sources weighted 1, 2, 3 in turn."""
    return source_mixing.taken_words(source_mixing.mix_sources(table(spark, data_dir, "documents")))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A random shard and slot for every document, with 24 shards of equal row counts."""
    return sharding.shard_sizes_and_slots(table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols and repetition in every document, and whether the rules keep it."""
    return repetition.with_quality_rules(table(spark, data_dir, "documents"), keep=["doc_id"])


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, by known forms and by randomness."""
    return secret_scan.secret_spans(table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages of ten words, and from which items."""
    return decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return suffix_dedup.removed_bytes(table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document, learnt from three quarters of the labelled ones."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of the ``embeddings`` table that links at a cosine of 0.9 or more connect."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, as digests, with a check that it can be undone."""
    return fill_in_middle.digests(fill_in_middle.fill_in_middle(table(spark, data_dir, "documents")))
