"""Column expressions shared by the ranking jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A tracked series is identified by property, query and country; text is
# compared exactly (case, spaces and Unicode form all matter).
KEY = ["domain", "keyword", "country"]

# Natural key of one delivered search-performance row.
FACT_KEY = ["day", "domain", "page", "keyword", "country", "device"]

# Properties are written as "sc-domain:<host>"; the report label drops the
# first ten characters whatever they are.
STORE_PREFIX_LENGTH = 10


def store_label(domain: str | Column = "domain") -> Column:
    """The domain from its 11th character on, as the reports show a store."""
    col = F.col(domain) if isinstance(domain, str) else domain
    return F.substring(col, STORE_PREFIX_LENGTH + 1, 1 << 30)


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def ntz(value: dt.datetime) -> Column:
    """A zoneless timestamp literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def on_day(ts: str | Column, day: str | dt.date) -> Column:
    """``ts`` falls on the calendar day ``day``.

    Written as a half-open timestamp range rather than ``to_date(ts) = day``
    so that the predicate reaches the Parquet scan as a pushed filter.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    start = dt.datetime.combine(as_date(day), dt.time())
    return (col >= ntz(start)) & (col < ntz(start + dt.timedelta(days=1)))


def between_days(day: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive calendar range on a DATE column."""
    col = F.col(day) if isinstance(day, str) else day
    return col.between(F.lit(as_date(start)), F.lit(as_date(end)))


def cents(position: str | Column) -> Column:
    """A 2-decimal position as an exact decimal, so differences are exact."""
    col = F.col(position) if isinstance(position, str) else position
    return col.cast("decimal(12,2)")


def exact_change(old: str | Column, new: str | Column) -> Column:
    """``old - new`` computed on the 2-decimal values (positive = improved)."""
    return cents(old) - cents(new)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def weighted_position(position: str = "position", weight: str = "impressions") -> Column:
    """Impression-weighted mean position, as an aggregate expression."""
    return safe_ratio(F.sum(F.col(position) * F.col(weight)), F.sum(weight))


_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_fold(col: Column) -> Column:
    """Lower-case A-Z only; accented and other letters stay as they are."""
    return F.translate(col, _ASCII_UPPER, _ASCII_LOWER)


def contains_pattern(col: str | Column, pattern: str) -> Column:
    """``col`` contains ``pattern`` where ``%`` and ``_`` are wildcards and
    only ASCII letters match case-insensitively.

    The pattern is a literal value, never pasted into SQL text; a backslash is
    doubled so that it matches itself instead of escaping the next character.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = pattern.translate(str.maketrans(_ASCII_UPPER, _ASCII_LOWER))
    like = "%" + folded.replace("\\", "\\\\") + "%"
    return ascii_fold(c).like(like)
