"""Arithmetic on TIMESTAMP_NTZ columns. All results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    hour,
    lit,
    make_dt_interval,
    regexp_replace,
    when,
)

_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Create an interval literal of the given number of seconds."""
    return lit(str(seconds)).cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def whole_hours(start: Column, end: Column) -> Column:
    """Return the number of hours from `start` to `end`, truncated toward zero."""
    return (end - start).cast("interval hour").cast("long")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour days from `start` to `end`, truncated toward zero."""
    return (end - start).cast("interval day").cast("long")


def time_bucket(time: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains `time`."""
    return floor(
        seconds_between(timestamp_ntz_literal(datetime.min), time)
        / bucket_size.total_seconds()
    )


def hour_start(time: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return time.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def parse_since(text: Column) -> Column:
    """Parse a month/day/year date with optional zero padding. Return null for other formats and invalid dates."""
    iso_date = when(
        text.rlike(_MONTH_DAY_YEAR), regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    )
    return iso_date.try_cast("date")
