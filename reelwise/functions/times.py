"""Timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    unix_timestamp,
    when,
)

from reelwise.functions.parsing import matches_fully

# Default as-of time for batch jobs. Ages and expiry never depend on the system clock, so reruns
# produce the same rows.
DEFAULT_AS_OF = datetime(2024, 2, 1, tzinfo=UTC)

TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are interpreted as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid."""
    # timestamp_ntz converts to epoch seconds as if in UTC and is the fastest type to parse.
    seconds = unix_timestamp(text.try_cast("timestamp_ntz"))
    return when(matches_fully(text, TIME_PATTERN), timestamp_seconds(seconds))


def parse_time_or_epoch(text: Column) -> Column:
    """Parse a timestamp, falling back to the Unix epoch.

    The fallback keeps play events with invalid timestamps but gives them little weight.
    """
    return coalesce(parse_time(text), timestamp_seconds(lit(0)))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as a string. This is the inverse of :func:`parse_time`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def age_in_days(timestamp: Column, as_of: datetime) -> Column:
    """Count the 24-hour periods from ``timestamp`` to ``as_of``, truncating toward zero."""
    seconds = unix_seconds(timestamp_literal(as_of)) - unix_seconds(timestamp)
    return (seconds / SECONDS_PER_DAY).cast("bigint")


def truncate_to_hour(timestamp: Column) -> Column:
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))
