"""Business calendar helpers. Weeks start on Sunday, and weekend days map to the nearest working day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_format,
    date_sub,
    datediff,
    dayofweek,
    from_utc_timestamp,
    get,
    greatest,
    least,
    lit,
    month,
    quarter,
    sequence,
    timestamp_add,
    transform,
    trunc,
    unix_micros,
    when,
    year,
)

WORKING_DAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")


def week_start(day: Column | str) -> Column:
    """Return the Sunday on or before `day`. Spark's built-in week truncation would return a Monday."""
    return date_sub(day, dayofweek(day) - 1)


def working_day(day: Column | str) -> Column:
    """Return 1 to 5 for Monday to Friday. Sunday maps to Monday and Saturday to Friday."""
    return least(greatest(dayofweek(day) - 1, lit(1)), lit(5)).cast("long")


def working_day_name(day_number: Column) -> Column:
    return get(lit(list(WORKING_DAYS)), day_number.cast("int") - 1)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM")


def quarter_label(day: Column | str) -> Column:
    return concat(year(day).cast("string"), lit("-Q"), quarter(day).cast("string"))


def month_diff(earlier: Column | str, later: Column | str) -> Column:
    """Return the number of calendar months from `earlier` to `later`, ignoring the day of the month."""
    return ((year(later) - year(earlier)) * 12 + month(later) - month(earlier)).cast(
        "long"
    )


def day_diff(earlier: Column | str, later: Column | str) -> Column:
    return datediff(later, earlier).cast("long")


def month_sequence(start: Column, end: Column) -> Column:
    """Return the first day of each month from `start` through `end`, or null if `end` is in an earlier month."""
    month_span = month_diff(start, end).cast("int")
    offsets = when(month_span >= 0, sequence(lit(0), month_span))
    return transform(offsets, lambda offset: add_months(month_start(start), offset))


def to_local_timestamp(timestamp: Column | str, timezone: str) -> Column:
    """Convert a timestamp to local time in `timezone`, as a timestamp_ntz.

    A cast would use the session time zone, so the result is built by adding microseconds to the epoch.
    """
    micros = unix_micros(from_utc_timestamp(timestamp, timezone))
    return timestamp_add("MICROSECOND", micros, lit("1970-01-01").cast("timestamp_ntz"))


def to_local_date(timestamp: Column | str, timezone: str) -> Column:
    return to_local_timestamp(timestamp, timezone).cast("date")
