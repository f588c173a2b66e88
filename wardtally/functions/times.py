"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    make_dt_interval,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from wardtally.functions.numbers import floor_divide

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_utc_date(dt: datetime) -> date:
    """Return the UTC date of a datetime."""
    return to_utc(dt).date()


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(to_utc(dt) - EPOCH)))


def interval_index(time: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals from the epoch to ``time``."""
    return floor_divide(unix_micros(time), to_micros(interval))


def interval_start(index: Column, interval: timedelta) -> Column:
    """Return the start timestamp of the interval with the given index."""
    return timestamp_micros(index.cast("long") * to_micros(interval))


def hour_start(time: Column | str) -> Column:
    """Truncate ``time`` to the start of the hour."""
    return interval_start(interval_index(time, HOUR), HOUR)


def hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour, from 0 to 23."""
    return pmod(interval_index(time, HOUR), lit(24)).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(interval_index(time, DAY).cast("int"))


def weekday(time: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(time)) + 1


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return date_sub(day, F.weekday(day))


def parse_clock_text(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp; return null if invalid."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def clock_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    seconds = pmod(unix_seconds(time), lit(86400))
    since_midnight = make_dt_interval(secs=seconds.cast("decimal(5, 0)"))
    return (utc_date(time).cast("timestamp_ntz") + since_midnight).cast("string")
