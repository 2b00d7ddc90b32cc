"""UTC date and time arithmetic on epoch microseconds."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def micros_of(dt: datetime) -> int:
    return (dt - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def floor_to(micros: Column, unit: int) -> Column:
    return micros - pmod(micros, lit(unit))


def truncate_timestamp(timestamp: Column, unit: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or day."""
    return timestamp_micros(floor_to(unix_micros(timestamp), unit))


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        (floor_to(unix_micros(timestamp), DAY) / DAY).cast("int")
    )


def minute_of_hour(timestamp: Column) -> Column:
    return floor(pmod(unix_micros(timestamp), lit(HOUR)) / MINUTE)


def hour_of_day(timestamp: Column) -> Column:
    return floor(pmod(unix_micros(timestamp), lit(DAY)) / HOUR)


def weekday(timestamp: Column) -> Column:
    """Return the UTC day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(timestamp))


def parse_utc(text: Column) -> Column:
    """Parse a datetime string with no offset as UTC, returning null if it is invalid."""
    return concat(text, lit("Z")).try_cast("timestamp")


def in_time_range(
    timestamp: Column, start: datetime | None, end: datetime | None
) -> Column:
    """Check whether a timestamp is in `[start, end)`. Pass None to leave either side unbounded."""
    start_condition = lit(True) if start is None else timestamp >= lit(start)
    return start_condition if end is None else start_condition & (timestamp < lit(end))
