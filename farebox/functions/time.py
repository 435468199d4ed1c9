"""Calendar and duration expressions. All calendar parts are UTC.

The session time zone is pinned to UTC (see ``farebox.session``), so
``to_date``, ``hour`` and friends give UTC parts. Durations are computed
from epoch microseconds, so they measure absolute time and never see a
daylight-saving shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(moment: dt.datetime | int) -> int:
    """Microseconds since 1970 in UTC. A datetime without a zone is UTC, whatever
    the machine's own zone is; a number is taken as it is."""
    if isinstance(moment, int):
        return moment
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def utc_instant(moment: dt.datetime | int | str | Column) -> Column:
    """``moment`` as a timestamp column, read as by ``epoch_micros``; text and columns are cast."""
    if isinstance(moment, Column):
        return moment.cast("timestamp")
    if isinstance(moment, str):
        return F.lit(moment).cast("timestamp")
    return F.timestamp_micros(F.lit(epoch_micros(moment)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional seconds; NULL if either is NULL."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional minutes."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed, truncated toward zero, as ``bigint``.

    Exact for spans below about 285 years (2^53 microseconds).
    """
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return (diff / F.lit(60_000_000)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC."""
    return F.to_date(_col(ts))


def date_key(d: Column | str) -> Column:
    """``YYYYMMDD`` as ``bigint`` for a date or an instant."""
    day = F.to_date(_col(d))
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def month_key(d: Column | str) -> Column:
    """``YYYYMM`` as ``bigint`` for a date or an instant."""
    day = F.to_date(_col(d))
    return (F.year(day) * 100 + F.month(day)).cast("long")


def month_index(d: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month``), for month arithmetic."""
    day = F.to_date(_col(d))
    return (F.year(day) * 12 + F.month(day)).cast("long")


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 in UTC."""
    return F.hour(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_col(ts))
