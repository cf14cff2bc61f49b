"""Exact arithmetic, parsing and formatting for ``TIMESTAMP_NTZ`` columns in UTC.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. This module uses intervals and plain casts
instead, so results are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    instr,
    lit,
    regexp_extract,
    rpad,
    substring_index,
    timestamp_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to naive UTC; a naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def format_path_timestamp(dt: datetime) -> str:
    """Format ``dt`` as a path-safe string that sorts chronologically."""
    return f"{as_utc(dt):%Y%m%dT%H%M%S.%f}"


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat(' ')}'")


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add a possibly fractional or negative number of hours; null if either input is null."""
    return timestamp + lit(HOUR) * hours


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in microseconds."""
    return call_function("div", end - start, lit(MICROSECOND))


def as_zoned(timestamp: Column) -> Column:
    """Return the same instant as a ``TIMESTAMP``, the type that watermarks require."""
    return timestamp_micros(
        micros_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)
    )


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Return ``end - start`` in ``unit``, including the fractional part."""
    return micros_between(start, end) / (unit / MICROSECOND)


def whole_periods(start: Column, end: Column, hours: Column) -> Column:
    """Count complete periods of ``hours`` from ``start`` to ``end``; null unless ``hours > 0``."""
    return when(hours > 0, call_function("div", end - start, lit(HOUR) * hours))


def period_number(timestamp: Column, duration: timedelta) -> Column:
    """Return the fixed-length period's index, counted from year 1 so it is never negative."""
    return call_function(
        "div", timestamp - timestamp_literal(datetime.min), lit(duration)
    )


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its fixed-length period."""
    return timestamp_literal(datetime.min) + lit(duration) * period_number(
        timestamp, duration
    )


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD hh:mm:ss``, with six fractional digits unless all are zero."""
    text = timestamp.cast("string")
    dot_position = instr(text, ".")
    return when(dot_position > 0, rpad(text, dot_position + 6, "0")).otherwise(text)


def format_timestamp_seconds(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD hh:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_extract_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss.fZ`` with one to six fractional digits; null otherwise."""
    return _parse_timestamp(text, rf"\A({_DATE}T{_TIME}\.[0-9]{{1,6}})Z\z")


def parse_timestamp_seconds(text: Column) -> Column:
    """Parse exactly ``YYYY-MM-DD hh:mm:ss``; null otherwise."""
    return _parse_timestamp(text, rf"\A({_DATE} {_TIME})\z")


def _parse_timestamp(text: Column, pattern: str) -> Column:
    """Validate the format with ``pattern``, then cast, which rejects invalid dates and times."""
    return regexp_extract(text, pattern, 1).try_cast("timestamp_ntz")
