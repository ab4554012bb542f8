"""Calendar helpers: period ends and a quarter index that can be subtracted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str) -> Column:
    """A date literal; constant-folded, so filters on it reach the Parquet scan."""
    return F.lit(value).cast("date")


def month_end(d: Column | str) -> Column:
    """Last day of the calendar month of ``d``."""
    return F.last_day(F.col(d) if isinstance(d, str) else d)


def quarter_end(d: Column | str) -> Column:
    """Last day of the calendar quarter of ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.last_day(F.add_months(F.trunc(c, "quarter"), 2))


def quarter_index(d: Column | str) -> Column:
    """``year * 4 + quarter``: consecutive quarters differ by exactly 1."""
    c = F.col(d) if isinstance(d, str) else d
    return F.year(c) * 4 + F.quarter(c)


def previous_quarter_end(d: Column | str) -> Column:
    """Last day of the calendar quarter before the quarter of ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_sub(F.trunc(c, "quarter"), 1)


def next_quarter_end(d: Column | str) -> Column:
    """Last day of the calendar quarter after the quarter of ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.last_day(F.add_months(F.trunc(c, "quarter"), 5))
