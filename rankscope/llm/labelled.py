"""Labelled texts for training: who is held out, and a bounded sample of the others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``folds`` (null ids: null)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    size: int) -> DataFrame:
    """About ``size`` rows (text, label) from the labelled documents outside fold ``held_out``.

    A hash of the id chooses them, so reruns agree. Rows without an id, a text or a label are
    left out. The chosen ids number about ``size`` at any scale, so they are broadcast.
    """
    usable = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label")).where(
        (fold("doc_id", folds) != held_out) & F.col(label).isNotNull())
    share = min(1.0, size / max(1, usable.count()))
    chosen = usable.where(F.shiftrightunsigned(F.xxhash64("id", F.lit(label)), 11) < int(share * 2**53))
    return (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "label"))
