"""Time arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for comparison with `unix_micros`."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return a timestamp's bucket index. `width` must be a whole number of seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
