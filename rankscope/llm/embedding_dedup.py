"""Near-duplicate embeddings: signs of random hyperplanes choose what to compare, exact cosines decide.

Vectors at a small angle lie on the same side of most hyperplanes. Each of several tables cuts the
space by hyperplanes of its own; vectors that share a cell in any table are compared. The number of
tables follows from the wanted recall at the threshold, so closer pairs are found even more surely.
"""

from __future__ import annotations

from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.llm.shared import linked_groups, settled, small_side, with_least

SLAB = 512


def comparable(vector: Column) -> Column:
    """The vector has finite components only, and not all of them are zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def table_plan(n: int, threshold: float, recall: float, cell: int) -> tuple[int, int]:
    """Hyperplanes a table and number of tables for ``n`` vectors, with about ``cell`` of them in a cell."""
    bits = min(62, max(1, round(log2(max(2.0, n / cell)))))
    return bits, max(1, ceil(log(1 - recall) / log(1 - (1 - acos(threshold) / pi) ** bits)))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def with_cells(vectors: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """Add ``cells``: the number of each vector's cell in every table.

    Whole numbers stand for components and planes, so their sums are exact and every executor
    puts a vector into the same cells.
    """
    schema = vectors.withColumn("cells", F.lit(None).cast("array<bigint>")).schema

    def run(batches):
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("embedding"))
            sizes = np.diff(column.offsets.to_numpy())
            for size in np.unique(sizes):
                rows = batch.take(pa.array(np.flatnonzero(sizes == size)))
                x = matrix(rows.column(rows.schema.get_field_index("embedding")))
                x = np.rint(x / np.abs(x).max(1, keepdims=True) * 2**20)
                planes = np.rint(np.random.default_rng([seed, size]).normal(size=(size, tables * bits)) * 2**8)
                sides = (x @ planes > 0).reshape(len(x), tables, bits)
                cells = (sides << np.arange(bits)).sum(2)
                lists = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, tables, np.int32), cells.ravel())
                yield pa.RecordBatch.from_arrays([*rows.columns, lists], [*rows.schema.names, "cells"])

    return vectors.mapInArrow(run, schema)


def compared(threshold: float):
    """A function for one cell: each vector's new links, and one vector of its linked group there.

    Two vectors count in the first table whose cell they share, so no link counts twice. Links are
    counted and walked along, never listed, so a dense group yields a row a vector.
    """
    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        table, across = key[1].as_py(), key[3].as_py() != key[4].as_py()
        rows = rows.combine_chunks()
        column = {name: rows.column(name).combine_chunks() for name in ("vec", "copies", "part", "cells", "embedding")}
        vec, copies, part = (column[c].to_numpy() for c in ("vec", "copies", "part"))
        cells = column["cells"].flatten().to_numpy().reshape(len(vec), -1)
        x = matrix(column["embedding"])
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.sqrt((x * x).sum(1, keepdims=True))
        near = np.zeros((len(x), len(x)), bool)
        for at in range(0, len(x), SLAB):
            slab = np.arange(at, min(at + SLAB, len(x)))
            hit = x[slab] @ x.T >= threshold
            hit &= part[slab, None] != part if across else slab[:, None] != np.arange(len(x))
            some, to = np.flatnonzero(hit.any(1)), np.flatnonzero(hit.any(0))
            fresh = hit[np.ix_(some, to)]
            for earlier in range(table):
                fresh &= cells[slab[some], earlier][:, None] != cells[to, earlier]
            near[np.ix_(slab[some], to)] = fresh
        linked = np.flatnonzero(near.any(1))
        links, group, left = near[linked] @ copies, np.full(len(x), -1), near.any(1)
        for first in linked:
            queue = [first] if left[first] else []
            left[first] = False
            while queue:
                group[at := queue.pop()] = first
                found = np.flatnonzero(near[at] & left)
                left[found] = False
                queue += found.tolist()
        return pa.table({"vec": vec[linked], "links": links, "other": vec[group[linked]]})

    return compare


def near_vectors(cells: DataFrame, threshold: float, block: int) -> DataFrame:
    """Rows (vec, links, other): parts of each vector's number of links, and what connects its group.

    A cell with over ``block`` vectors is cut into parts, and every two parts are compared in a
    group of their own, so memory is bounded by two parts and the work is spread.
    """
    keyed = cells.select("*", F.size("embedding").alias("size"), F.posexplode("cells").alias("table", "cell"))
    cell = ["size", "table", "cell"]
    large = settled(keyed.groupBy(*cell).agg(F.ceil(F.count("*") / block).cast("int").alias("parts")).where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    cut = (keyed.join(small_side(large), cell, "left").withColumn("part", F.pmod(F.xxhash64("vec"), parts).cast("int"))
           .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
           .withColumns({"low": F.least("part", "with"), "high": F.greatest("part", "with")}))
    return cut.groupBy(*cell, "low", "high").applyInArrow(compared(threshold), "vec long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.999, cell: int = 1000,
                           block: int = 2048, seed: int = 7) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) for every row (vec_id, embedding).

    ``n_links`` counts the other rows at a cosine of ``threshold`` or more, ``component_id`` is the
    smallest vec_id that links reach, and ``kept`` marks the row that bears it. A pair right at the
    threshold is found with probability ``recall``, a closer one more surely; no other pair is
    linked. Null, empty and zero vectors and those with null or non-finite components have no links,
    nor do vectors of different lengths. Equal vectors are merged first, so copies cost nothing.
    Rows without an id take part but name no component.
    """
    rows = vectors.select("vec_id", "embedding")
    bits, tables = table_plan(rows.count(), threshold, recall, cell)
    distinct = (rows.where(comparable(F.col("embedding"))).groupBy("embedding")
                .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
                .withColumn("vec", F.monotonically_increasing_id()))
    cells = settled(with_cells(distinct, bits, tables, seed))  # fixes the numbers of the vectors
    found = settled(near_vectors(cells.drop("least"), threshold, block))
    groups = linked_groups(found.select(F.col("vec").alias("a"), F.col("other").alias("b"))).withColumnRenamed("member", "vec")
    named = with_least(groups.join(cells.select("vec", "least"), "vec"), "root", "least", "reached").select("vec", "reached")
    result = (cells.select("vec", "embedding", "copies", "least").join(found.groupBy("vec").agg(F.sum("links").alias("links")), "vec", "left")
              .join(named, "vec", "left")
              .select("embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("reached", "least").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(result, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
