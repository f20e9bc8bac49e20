"""UTC date and hour expressions, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS


def utc_day(timestamp_col: str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / DAY_SECONDS).cast("int")
    )


def day_start(day: date) -> Column:
    """Return midnight UTC of `day` as a constant that supports Parquet predicate pushdown."""
    return timestamp_seconds(lit((day - date(1970, 1, 1)).days * DAY_SECONDS))


def epoch_hour(timestamp_col: str) -> Column:
    """Return whole hours since the Unix epoch, so consecutive hours differ by one."""
    return floor(unix_seconds(timestamp_col) / HOUR_SECONDS)


def hour_start(hours_since_epoch: Column) -> Column:
    return timestamp_seconds(hours_since_epoch * HOUR_SECONDS)


def is_late(served_at_col: str = "ts", logged_at_col: str = "logged_at") -> Column:
    """Return true for rows logged more than an hour after they were served."""
    return (
        unix_micros(logged_at_col) - unix_micros(served_at_col)
        > HOUR_SECONDS * 1_000_000
    )
