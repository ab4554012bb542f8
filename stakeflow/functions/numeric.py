"""Null-safe arithmetic.

Market data carries NaN, zero divisors and NULLs. Spark's ANSI mode raises on
division by zero, and ``NaN > 0`` is true in Spark, so every derived value goes
through these helpers: NaN becomes NULL and a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x: Column | str) -> Column:
    """``x`` with NaN replaced by NULL."""
    return F.nanvl(_c(x), F.lit(None).cast("double"))


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b``, NULL when either is NULL or ``b`` is 0."""
    return F.try_divide(_c(a), _c(b))


def usable_positive(x: Column | str) -> Column:
    """True when ``x`` is a number above 0 (NULL and NaN are not)."""
    c = _c(x)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)
