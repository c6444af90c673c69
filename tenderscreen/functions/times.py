"""Timestamps, durations and validity periods. Results are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    unix_micros,
    unix_seconds,
    year,
)

from tenderscreen.functions.columns import ColumnOrName, as_column, is_true

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def seconds_to_micros(seconds: float) -> int:
    """Convert seconds to whole microseconds, the unit used to compare all time differences."""
    return round(seconds * MICROS_PER_SECOND)


def floor_div(dividend: ColumnOrName, divisor: int) -> Column:
    """Divide integers and round down. Exact for all 64-bit values."""
    dividend = as_column(dividend)
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def time_window(instant: ColumnOrName, seconds: float) -> Column:
    """Return the index of the timestamp's epoch-aligned tumbling window of length ``seconds``."""
    return floor_div(unix_micros(instant), seconds_to_micros(seconds))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_window(instant, SECONDS_PER_DAY).cast("int"))


def utc_year(instant: ColumnOrName) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return year(utc_date(instant))


def utc_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    second_of_day = pmod(unix_seconds(instant), lit(SECONDS_PER_DAY))
    hours = floor_div(second_of_day, 3600)
    minutes = floor_div(second_of_day, 60) % 60
    micros = pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
    time_part = format_string(
        " %02d:%02d:%02d.%06d", hours, minutes, second_of_day % 60, micros
    )
    return concat(utc_date(instant).cast("string"), time_part)


def is_valid_on(date: ColumnOrName) -> Column:
    """Check ``valid_from <= date < valid_to``. Null bounds are open-ended; a null date is false."""
    date = as_column(date)
    return (
        date.isNotNull()
        & ~is_true(col("valid_from") > date)
        & ~is_true(col("valid_to") <= date)
    )
