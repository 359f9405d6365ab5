"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(interval // MICROSECOND)))


def shift_time(
    timestamp: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Shift a timestamp by ``periods * interval`` of elapsed time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp)
        + F.lit(interval // MICROSECOND).cast("bigint") * periods
    )


def is_on_day(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp is on a UTC day, using a range for Parquet predicate pushdown."""
    midnight = datetime.combine(day, time(), timezone.utc)
    return (timestamp >= F.lit(midnight)) & (timestamp < F.lit(midnight + DAY))


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the epoch, treating naive datetimes as UTC."""
    return (moment.replace(tzinfo=moment.tzinfo or timezone.utc) - EPOCH) // MICROSECOND
