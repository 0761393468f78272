"""Date expressions for the encoded dates found in the raw tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: Column | str) -> Column:
    """``20170301`` (int or text) to a date; an impossible date gives null."""
    return F.try_to_date(F.lpad(_c(c).cast("string"), 8, "0"), "yyyyMMdd")


def yyyymmdd_year_range(c: Column | str, year: int) -> Column:
    """Predicate ``c`` lies in ``year``, written on the raw integer so that it
    reaches the Parquet scan as a pushed range filter."""
    return _c(c).between(year * 10000 + 101, year * 10000 + 1231)


def day_of_year(c: Column | str, calendar: str = "real") -> Column:
    """Day number of a ``yyyyMMdd`` value.

    ``calendar='real'`` counts real month lengths and leap days (1 January is
    1).  ``calendar='30day'`` is the simplified count ``(month - 1) * 30 + day``.
    """
    raw = _c(c).cast("int")
    if calendar == "30day":
        return ((F.floor(raw / 100) % 100) - 1) * 30 + raw % 100
    if calendar != "real":
        raise ValueError(f"unknown calendar {calendar!r}")
    return F.dayofyear(yyyymmdd_to_date(raw))


def epoch_seconds_to_date(c: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds count."""
    return F.to_date(F.timestamp_seconds(_c(c)))
