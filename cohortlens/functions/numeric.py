"""Rates, rounding and page arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_one(x: Column | str) -> Column:
    """Round a double to one decimal the way Python's ``round(x, 1)`` does.

    The rounding is decided on the exact binary value, so exact ties go to the even digit
    (6.25 -> 6.2) and 0.15, which is stored just below 0.15, gives 0.1. ``format_number`` with
    a pattern does exactly that; Spark's ``round`` and ``bround`` do not. Adding 0.0 turns a
    negative zero into 0.0. NULL stays NULL.
    """
    text = F.call_function("format_number", _col(x).cast("double"), F.lit("0.0"))
    return text.cast("double") + F.lit(0.0)


def safe_rate(n: Column | str, d: Column | str) -> Column:
    """Percentage ``n / d * 100`` rounded to one decimal; 0.0 when ``d`` is 0 or NULL."""
    return F.coalesce(round_one(F.try_divide(_col(n).cast("double"), _col(d)) * 100),
                      F.lit(0.0))


def relative_change(cur: Column | str, prev: Column | str) -> Column:
    """Percentage change from ``prev`` to ``cur``, one decimal; NULL when ``prev`` is 0."""
    c, p = _col(cur), _col(prev)
    return round_one(F.try_divide((c - p).cast("double"), p) * 100)


def page_count(total: Column | str, size: int) -> Column:
    """Number of pages of ``size`` rows, at least one."""
    return F.greatest(F.lit(1).cast("long"), F.ceil(_col(total) / F.lit(size)).cast("long"))
