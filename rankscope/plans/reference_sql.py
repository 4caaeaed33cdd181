"""Reference SQL for the jobs, written for DuckDB over the stored tables.

Each ``<job>.sql`` file beside the job modules states in plain SQL what the
job of the same name returns, with the tables registered as views under their
own names. The tests run both and compare the row sets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
