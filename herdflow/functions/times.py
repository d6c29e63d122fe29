"""Arithmetic and formatting for UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc`` and ``date_format`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    substring_index,
    timestamp_add,
    translate,
    unix_timestamp,
    when,
    window,
)

from herdflow.schemas import TIME

SECONDS_PER_HOUR = 3600
# Epoch seconds at the start of years 1 and 10000.
YEAR_1 = -62_135_596_800
YEAR_10000 = 253_402_300_800

_WIRE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(value: date | datetime) -> Column:
    """Create a timestamp literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast(TIME)


def _epoch() -> Column:
    return time_literal(date(1970, 1, 1))


def day_of(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return col(timestamp_col).cast("date")


def hour_of(timestamp: str | Column) -> Column:
    """Truncate a timestamp to the hour.

    Uses a tumbling window, which is plain integer arithmetic and many times faster than calendar
    truncation. Like any time window, it drops rows with a null timestamp. The ``coalesce``
    fallback never applies; it marks the result non-nullable so the optimiser adds no null filter
    to joins on the hour, which would make otherwise identical plan branches differ.
    """
    return coalesce(window(timestamp, "1 hour").start, _epoch())


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds without loss of precision."""
    return ((timestamp - _epoch()).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_add("MICROSECOND", micros, _epoch())


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole epoch seconds to a timestamp."""
    return _epoch() + seconds.cast("bigint").cast("interval second")


def event_time(seconds: Column) -> Column:
    """Round epoch seconds half away from zero to a timestamp; null outside years 1 to 9999."""
    in_range = (seconds > YEAR_1 - 0.5) & (seconds < YEAR_10000 - 0.5)
    # As exact as ``round``, which is several times slower because it converts to decimal.
    truncated = seconds.cast("bigint")
    rounded = truncated + ((seconds - truncated) * 2).cast("bigint")
    return when(in_range, from_epoch_seconds(rounded))


def six_hour_window(hour_col: str) -> Column:
    """Truncate an hour to a six-hour boundary, rounding toward the epoch."""
    seconds = unix_timestamp(hour_col)
    return from_epoch_seconds(seconds - seconds % (6 * SECONDS_PER_HOUR))


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of hours between two hour-aligned timestamps."""
    return ((unix_timestamp(end) - unix_timestamp(start)) / SECONDS_PER_HOUR).cast(
        "bigint"
    )


def parse_wire_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``YYYY-MM-DD HH:MM:SS``; null otherwise."""
    return when(text.rlike(_WIRE_TIME_PATTERN), text.try_cast(TIME))


def format_wire_hour(timestamp: Column) -> Column:
    """Format a timestamp's hour in the producers' wire format, ``YYYY-MM-DD HH:00:00``."""
    return concat(substring_index(timestamp.cast("string"), ":", 1), lit(":00:00"))


def format_iso_time(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SSZ``, truncating fractional seconds."""
    whole_seconds = substring_index(timestamp.cast("string"), ".", 1)
    return concat(translate(whole_seconds, " ", "T"), lit("Z"))
