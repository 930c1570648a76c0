"""Timestamp arithmetic in UTC.

All calculations use epoch microseconds. Spark's calendar functions depend on the session time
zone, which shifts day boundaries and loses an hour when daylight saving time ends.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Supported timestamp range (years 1 to 9999), in epoch microseconds.
_MIN_EPOCH_MICROS = (datetime.min.replace(tzinfo=UTC) - EPOCH) // MICROSECOND
_MAX_EPOCH_MICROS = (datetime.max.replace(tzinfo=UTC) - EPOCH) // MICROSECOND

# Values with 15+ digits are treated as microseconds; as milliseconds they would fall in the year 5138 or later.
_EPOCH_MILLIS_PATTERN = r"\A-?0*[0-9]{1,14}\z"
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_ISO_INSTANT_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z"
)


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    """Build a timezone-aware UTC datetime."""
    return datetime(year, month, day, hour, minute, tzinfo=UTC)


def micros_to_datetime(micros: int | None) -> datetime | None:
    """Convert collected ``unix_micros`` to a UTC datetime. Collecting a timestamp directly would give local time."""
    return None if micros is None else EPOCH + micros * MICROSECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full 64-bit range."""
    quotient = F.call_function("div", value, F.lit(divisor))
    return F.when(value % divisor < 0, quotient - 1).otherwise(quotient)


def period_number(time: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``time``."""
    return floor_div(F.unix_micros(time), period // MICROSECOND)


def period_start(time: Column | str, period: timedelta) -> Column:
    """Truncate ``time`` to the start of its UTC second, hour, day or other fixed period."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(period // MICROSECOND)))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def add_duration(time: Column | str, delta: timedelta) -> Column:
    """Add an exact duration to ``time``."""
    return F.timestamp_micros(F.unix_micros(time) + delta // MICROSECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_millis(
        F.when(
            millis.between(_MIN_EPOCH_MICROS // 1000, _MAX_EPOCH_MICROS // 1000), millis
        )
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; null outside the years 1 to 9999."""
    return F.timestamp_micros(
        F.when(micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS), micros)
    )


def parse_instant(text: Column) -> Column:
    """Parse a timestamp from epoch milliseconds, epoch microseconds or an ISO 8601 UTC string; null otherwise."""
    return from_epoch_micros(
        F.when(text.rlike(_EPOCH_MILLIS_PATTERN), text.try_cast("bigint") * 1000)
        .when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(
            text.rlike(_ISO_INSTANT_PATTERN),
            F.unix_micros(text.try_cast("timestamp_ltz")),
        )
    )
