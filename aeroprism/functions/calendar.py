"""Calendar helpers for flights that carry a month and a day but no year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_YEAR = 2020


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def flight_date(month, day, year=DEFAULT_YEAR) -> Column:
    """The date (year, month, day); an impossible date fails the query (ANSI)."""
    y = F.lit(year) if isinstance(year, int) else _c(year)
    return F.make_date(y, _c(month), _c(day))


def day_of_week(date) -> Column:
    """Monday 0 ... Sunday 6."""
    return F.weekday(_c(date)).cast("int")


def season(month) -> Column:
    """December-February 1, March-May 2, June-August 3, September-November 4."""
    return ((_c(month) % 12 + 3) / 3).cast("int")


def is_weekend(weekday) -> Column:
    return _c(weekday).isin(5, 6).cast("int")


def month_name(month) -> Column:
    """Full English month name ('January' ... 'December')."""
    return F.date_format(F.make_date(F.lit(DEFAULT_YEAR), _c(month), F.lit(1)), "MMMM")
