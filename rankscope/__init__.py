"""Search-ranking analytics on Spark.

The package turns search-performance exports, stored collector responses,
watchlist documents and dated ranking snapshots into ranking histories,
run-over-run comparisons and reports. Every job is a function from
DataFrames (or a data folder) to a lazy DataFrame, so Catalyst plans the
work and the same code runs on a laptop or a large cluster.

Layout:

* ``functions`` - column expressions shared by many jobs (validity rules,
  latest-version selection, exact decimal change, pattern matching).
* ``sources`` - readers that turn raw inputs (tables, YAML documents, CSV
  lines, JSON responses) into typed DataFrames.
* ``operators`` - the relational building blocks (diffs, rollups, reports).
* ``plans`` - ready-made jobs over a data folder, one per report or task.
* ``sinks`` - writers with idempotent, restart-safe semantics.
* ``streaming`` - Structured Streaming jobs for incremental ingestion.
"""

__version__ = "0.1.0"
