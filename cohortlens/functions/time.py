"""Calendar expressions: day offsets, whole hours, ISO weeks and months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end`` (times ignored)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero (-30 min gives 0)."""
    return F.timestamp_diff("HOUR", _col(start), _col(end)).cast("long")


def iso_year_week(d: Column | str) -> Column:
    """ISO week-numbering year x 100 + ISO week, as text ('202501' for 2024-12-30)."""
    c = _col(d)
    return (F.extract(F.lit("YEAROFWEEK"), c) * 100 + F.weekofyear(c)).cast("string")


def month_start(d: Column | str) -> Column:
    """First day of the month of ``d``."""
    return F.trunc(_col(d), "month")


def no_date() -> Column:
    """The source system's "no date" sentinel, 0001-01-01, as a DATE literal."""
    return F.lit("0001-01-01").cast("date")
