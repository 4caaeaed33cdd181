"""Keyword families: keywords connected through shared landing pages.

Per property, keywords and pages form a bipartite graph with an edge for
every (keyword, page) pair that has traffic. Connected components are found
by label propagation on DataFrames: every keyword starts with itself as label,
a page takes the smallest label of its keywords, a keyword the smallest label
of its pages, until nothing changes. The final label is the smallest keyword
of the component.

Each round is two aggregations over the edge list (whose size is the number
of distinct keyword-page pairs, never pairs of keywords), so a page shared by
many keywords costs one row per keyword, not a quadratic blow-up. After the
propagation step every keyword also takes its label's own label (pointer
jumping, one equi-join on the label table), which halves the remaining
distance along a chain each round instead of shortening it by one. Lineage is
cut with ``checkpoint()`` into the session's checkpoint folder; without one
configured, each round is persisted instead (a lost executor then recomputes
from the edges rather than from the last checkpoint).
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.session import has_checkpoint_dir


def connected_keywords(edges: DataFrame, checkpoint_every: int = 1,
                       report_rounds: bool = False):
    """Component label per (domain, keyword) for ``edges`` (domain, keyword, page).

    Returns (domain, keyword, cluster) where cluster is the smallest keyword
    (by code point) reachable through shared pages.
    """
    edges = edges.select("domain", "keyword", "page").distinct()
    labels = edges.select("domain", "keyword", F.col("keyword").alias("label")).distinct()
    reliable = has_checkpoint_dir(edges.sparkSession)
    for round_no in count(1):
        page_label = (edges.join(labels, ["domain", "keyword"])
                      .groupBy("domain", "page").agg(F.min("label").alias("label")))
        new_labels = _jump(edges.join(page_label, ["domain", "page"])
                           .groupBy("domain", "keyword").agg(F.min("label").alias("label")))
        if reliable and round_no % checkpoint_every == 0:
            new_labels = new_labels.checkpoint()
        elif not reliable:
            new_labels = new_labels.persist(StorageLevel.MEMORY_AND_DISK)
        changed = (new_labels.alias("n").join(labels.alias("o"), ["domain", "keyword"])
                   .where(F.col("n.label") != F.col("o.label")).count())
        if not reliable and round_no > 1:
            labels.unpersist()
        labels = new_labels
        if changed == 0:
            break
    if report_rounds:
        return round_no
    return labels.withColumnRenamed("label", "cluster")


def _jump(labels: DataFrame) -> DataFrame:
    """Each keyword takes the smaller of its label and its label's label.

    A label is always a keyword of the same domain and component, so this
    never merges components; it only shortens the way to the minimum.
    """
    hop = labels.select("domain", F.col("keyword").alias("label"),
                        F.col("label").alias("label_of_label"))
    return (labels.join(hop, ["domain", "label"], "left")
            .select("domain", "keyword",
                    F.least("label", F.coalesce("label_of_label", "label")).alias("label")))


def rounds_needed(edges: DataFrame) -> int:
    """Rounds label propagation takes on ``edges`` (for sizing and tests)."""
    return connected_keywords(edges, report_rounds=True)


def keyword_page_clusters(edges: DataFrame) -> DataFrame:
    """(domain, keyword, cluster, cluster_size, pages) for every keyword."""
    edges = edges.select("domain", "keyword", "page").distinct()
    labels = connected_keywords(edges)
    sizes = labels.groupBy("domain", "cluster").agg(F.count("*").alias("cluster_size"))
    pages = (edges.join(labels, ["domain", "keyword"])
             .groupBy("domain", "cluster").agg(F.countDistinct("page").alias("pages")))
    per_cluster = sizes.join(pages, ["domain", "cluster"])
    return (labels.join(per_cluster, ["domain", "cluster"])
            .select("domain", "keyword", "cluster", "cluster_size", "pages"))
