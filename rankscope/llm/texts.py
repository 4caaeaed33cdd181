"""Whole texts as NumPy byte buffers inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def utf8_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each row starts (nulls: empty)."""
    column = column.fill_null("").cast(pa.large_string())
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text (a longer text stands alone).

    Yields the rows with their byte buffer and row starts, so a task's working memory follows
    its longest text and not the number of rows in a batch.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        data, starts = utf8_buffer(batch.column(batch.schema.get_field_index(text)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row), data[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
            row = end


def measure_texts(docs: DataFrame, start: Callable[[], Callable], fields: str,
                  keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add columns computed from each whole text in Arrow batches; no shuffle.

    ``start()`` runs once per task and returns ``measure(data, starts)``, which gets a byte
    buffer with its row starts and returns one array per column of ``fields`` (a DDL string).
    ``keep`` names the input columns to return (all by default). Input columns named like a
    new column are replaced by it.
    """
    added = StructType.fromDDL(fields)
    kept = [f for f in docs.schema if (keep is None or f.name in keep) and f.name not in added.names]
    names = [f.name for f in kept]
    source = docs.select(*dict.fromkeys([*(f"`{n}`" for n in names), f"`{text}`"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for rows, data, starts in slices(batches, text):
            columns = [rows.column(rows.schema.get_field_index(n)) for n in names]
            columns += [c if isinstance(c, pa.Array) else pa.array(c) for c in measure(data, starts)]
            yield pa.RecordBatch.from_arrays(columns, names + added.names)

    return source.mapInArrow(run, StructType([*kept, *added]))
