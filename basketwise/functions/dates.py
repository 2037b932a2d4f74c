"""Helpers for timezone-naive timestamps. All expressions are independent of the session time zone."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwise.schemas import TIMESTAMP_NTZ

DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DEFAULT_TIMESTAMP_FORMATS = (DEFAULT_TIMESTAMP_FORMAT,)
# Matches the default format exactly. A cast alone would also accept padded or partial strings, and year 0.
DEFAULT_TIMESTAMP_REGEX = r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a TIMESTAMP_NTZ literal. ``lit`` would interpret a ``datetime`` in the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast(TIMESTAMP_NTZ)


def parse_timestamp(text: Column, pattern: str = DEFAULT_TIMESTAMP_FORMAT) -> Column:
    """Parse a string with a Spark datetime ``pattern``, returning null unless the entire string matches."""
    if pattern == DEFAULT_TIMESTAMP_FORMAT:
        return F.when(text.rlike(DEFAULT_TIMESTAMP_REGEX), text.try_cast(TIMESTAMP_NTZ))
    # Only the timezone-aware parser can return null on failure. Pin it to UTC to avoid daylight saving shifts.
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    ntz_timestamp = timestamp_ntz_literal(EPOCH) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(utc_timestamp)
    return F.when(F.year(ntz_timestamp).between(1, 9999), ntz_timestamp)


def parse_timestamp_with_formats(
    text: Column, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS
) -> Column:
    """Parse a string with the first matching format, returning null if none match."""
    return F.coalesce(*(parse_timestamp(text, pattern) for pattern in formats))


def is_invalid_timestamp(
    text: Column, formats: Sequence[str] = DEFAULT_TIMESTAMP_FORMATS
) -> Column:
    """Return true if the string cannot be parsed with any of the formats. Nulls are not considered invalid."""
    return text.isNotNull() & parse_timestamp_with_formats(text, formats).isNull()


def descending_time_key(timestamp: Column) -> Column:
    """Return a sort key that orders the latest timestamp first, for use in struct comparisons."""
    return timestamp_ntz_literal(EPOCH) - timestamp


def month_start(timestamp: Column) -> Column:
    """Truncate to the first day of the month. Grouping by a date is cheaper than grouping by a formatted string."""
    return F.trunc(timestamp.cast("date"), "month")


def format_month(month: Column) -> Column:
    """Format a month as ``yyyy-MM``."""
    return F.date_format(month, "yyyy-MM")
