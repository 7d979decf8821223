"""Time arithmetic on UTC timestamps stored as ``timestamp_ntz``, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    pmod,
    second,
    timestamp_add,
    unix_date,
    unix_seconds,
)

FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400


def epoch_seconds(time: Column) -> Column:
    """Convert a UTC timestamp to whole seconds since the Unix epoch."""
    epoch_days = unix_date(time.cast("date")).cast("bigint")
    return epoch_days * DAY + hour(time) * HOUR + minute(time) * 60 + second(time)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a UTC timestamp."""
    midnight = date_from_unix_date(floor(seconds / DAY).cast("int")).cast(
        "timestamp_ntz"
    )
    return timestamp_add("SECOND", pmod(seconds, lit(DAY)), midnight)


def utc_now() -> Column:
    """Return the UTC timestamp at query execution."""
    return from_epoch_seconds(unix_seconds(current_timestamp()))


def period_number(time: Column, period_seconds: Column | int) -> Column:
    """Return the index of the period containing ``time``. Consecutive periods have consecutive indices."""
    return floor(epoch_seconds(time) / period_seconds)


def period_start(time: Column, period_seconds: int) -> Column:
    """Truncate ``time`` to the start of its period."""
    validate_period(period_seconds)
    return from_epoch_seconds(period_number(time, period_seconds) * period_seconds)


def in_date_range(
    date_col: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Return whether a date is within an inclusive range. A bound of ``None`` leaves that side unbounded."""
    return (date_col >= start_date if start_date else lit(True)) & (
        date_col <= end_date if end_date else lit(True)
    )


def validate_period(period_seconds: int) -> None:
    """Raise ``ValueError`` unless the period is positive and divides a day evenly, aligning with UTC midnight."""
    if period_seconds <= 0 or DAY % period_seconds:
        raise ValueError(
            f"a period must divide the day evenly, which {period_seconds} seconds do not"
        )
