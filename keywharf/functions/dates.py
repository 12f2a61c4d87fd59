"""Helpers for date and ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``timestampdiff`` and ``unix_timestamp`` convert ``TIMESTAMP_NTZ`` values using the session time
zone, which shifts times that fall in a daylight-saving gap. The functions here avoid that conversion.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    lit,
    minute,
    nullif,
    pmod,
    regexp_extract,
    rpad,
    timestamp_add,
    trunc,
    when,
)

# Timestamps are stored as 64-bit microseconds, which limits the range of epoch seconds.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_microseconds(duration: dt.timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // dt.timedelta(microseconds=1)


def interval_literal(duration: dt.timedelta) -> Column:
    """Build an interval literal that can be compared with the difference of two timestamps."""
    return expr(f"INTERVAL {to_microseconds(duration)} MICROSECONDS")


def timestamp_ntz_literal(moment: dt.date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from a datetime, or from a date at midnight.

    Passing a datetime directly to ``F.lit`` would interpret it in the system time zone.
    """
    return lit(moment.isoformat()).cast("timestamp_ntz")


def to_day(moment: Column) -> Column:
    """Cast a timestamp to a date."""
    return moment.cast("date")


def truncate_date(moment: Column, unit: str) -> Column:
    """Truncate a date or timestamp to the start date of its ``"day"``, ``"week"`` or ``"month"``."""
    return to_day(moment) if unit == "day" else trunc(to_day(moment), unit)


def month_bounds(month: dt.date) -> tuple[dt.date, dt.date]:
    """Return the first day of the given date's month and the first day of the next month."""
    start = month.replace(day=1)
    return start, (start + dt.timedelta(days=31)).replace(day=1)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC, or null if out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return when(in_range, timestamp_add("SECOND", seconds, _epoch()))


def epoch_micros(moment: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to microseconds since the Unix epoch."""
    return ((moment - _epoch()).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def window_start(moment: Column, duration: dt.timedelta) -> Column:
    """Return the start of the tumbling window containing a timestamp.

    ``duration`` must be a whole number of minutes that evenly divides a day.
    """
    minutes, remainder = divmod(duration, dt.timedelta(minutes=1))
    if remainder or minutes <= 0 or 1440 % minutes:
        raise ValueError(
            f"a window must be a whole number of minutes that divides a day, not {duration}"
        )
    minute_of_day = hour(moment) * 60 + minute(moment)
    midnight = to_day(moment).cast("timestamp_ntz")
    return timestamp_add("MINUTE", minute_of_day - minute_of_day % minutes, midnight)


def normalize_partial_date(text: Column) -> Column:
    """Trim Unicode whitespace from ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``. Other formats yield an empty string."""
    return regexp_extract(text, r"(?U)\A\s*([0-9]{4}(?:-[0-9]{2}){0,2})\s*\z", 1)


def complete_partial_date(text: Column) -> Column:
    """Pad a partial date string to ``YYYY-MM-DD``, defaulting month and day to 01. Other formats yield null."""
    return rpad(nullif(normalize_partial_date(text), lit("")), 10, "-01")


def parse_date_or_null(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a Gregorian date in the years 0001 to 9999, or return null if invalid."""
    return regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )
