"""Date-partition filters and key lookups.

The filters compare the bare partition column with typed literals, so Spark pushes
them into the Parquet scan and prunes partitions of partitioned tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from martworks.session import date_lit

DateLike = str | dt.date | dt.datetime


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def filter_date_range(c: str | Column, start: DateLike, end: DateLike) -> Column:
    """``start <= c < end``: the end date is excluded."""
    return (_col(c) >= date_lit(start)) & (_col(c) < date_lit(end))


def filter_since(c: str | Column, start: DateLike) -> Column:
    """``c >= start`` with no upper bound."""
    return _col(c) >= date_lit(start)


def filter_trailing_days(c: str | Column, today: DateLike, days: int = 7) -> Column:
    """``today - days <= c < today + 1``: ``days + 1`` dates, ending with today."""
    t = _day(today)
    return filter_date_range(c, t - dt.timedelta(days=days), t + dt.timedelta(days=1))


def filter_lookback(c: str | Column, today: DateLike, days: int = 7) -> Column:
    """``c >= today - days``; dates after today are kept."""
    return filter_since(c, _day(today) - dt.timedelta(days=days))


def filter_keys(c: str | Column, values: Iterable) -> Column:
    """Equality lookup on a list of keys; NULL never matches."""
    return _col(c).isin(list(values))
