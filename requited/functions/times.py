"""UTC time arithmetic on epoch microseconds, so that no result depends on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Epoch values in this range are plausible as milliseconds: from 2001 up to 2286.
FIRST_PLAUSIBLE_MS = 10**12
END_OF_PLAUSIBLE_MS = 10**13


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return F.timestamp_micros(F.lit(to_micros(to_utc(dt) - EPOCH)))


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(time: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and ``time``."""
    return floor_div(F.unix_micros(time), to_micros(period))


def period_start(time: Column | str, period: timedelta) -> Column:
    """Truncate ``time`` to the start of its UTC second, minute, hour, day or any other period."""
    return F.timestamp_micros(
        F.unix_micros(time) - F.pmod(F.unix_micros(time), F.lit(to_micros(period)))
    )


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(period_index(time, DAY).cast("int"))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def is_plausible_ms(value: Column) -> Column:
    """Check whether a client timestamp looks like epoch milliseconds rather than seconds, nanoseconds or a default."""
    return (value >= FIRST_PLAUSIBLE_MS) & (value < END_OF_PLAUSIBLE_MS)


def format_time_of_day(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as ``HH:mm:ss`` in UTC. Accepts any 64-bit value."""
    seconds = floor_div(F.pmod(epoch_ms, F.lit(86_400_000)), 1000)
    return F.format_string(
        "%02d:%02d:%02d",
        floor_div(seconds, 3600),
        floor_div(seconds, 60) % 60,
        seconds % 60,
    )


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"
