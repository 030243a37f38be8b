"""Timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

# Sentinel in epoch microseconds: beyond any real timestamp, with headroom to avoid overflow.
_UNBOUNDED_MICROS = 2**62


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for triggers, watermarks and windows."""
    return f"{duration.days} days {duration.seconds} seconds {duration.microseconds} microseconds"


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return timestamp_micros(lit(to_micros(dt - EPOCH)))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def time_to_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned, half-open bucket that contains ``timestamp``."""
    if bucket_size <= timedelta(0):
        raise ValueError(f"a window must be longer than zero, not {bucket_size}")
    return floor_div(unix_micros(timestamp), to_micros(bucket_size))


def bucket_to_time(bucket_idx: Column, bucket_size: timedelta) -> Column:
    """Convert a bucket index to its start time; the inverse of :func:`time_to_bucket`."""
    return timestamp_micros(bucket_idx.cast("bigint") * to_micros(bucket_size))


def bucket_start(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned bucket."""
    return bucket_to_time(time_to_bucket(timestamp, bucket_size), bucket_size)


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add ``duration`` to ``timestamp`` as elapsed time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_to_millis(micros: Column) -> Column:
    """Convert microseconds to milliseconds, rounding towards negative infinity."""
    return floor_div(micros, to_micros(MILLISECOND))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return whole milliseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return micros_to_millis(unix_micros(end) - unix_micros(start))


def coalesce_min_time(start: Column | str) -> Column:
    """Replace a null start time with a sentinel earlier than any real timestamp."""
    return coalesce(start, timestamp_micros(lit(-_UNBOUNDED_MICROS)))


def coalesce_max_time(end: Column | str) -> Column:
    """Replace a null end time with a sentinel later than any real timestamp."""
    return coalesce(end, timestamp_micros(lit(_UNBOUNDED_MICROS)))


def utc_hour_label(epoch_hour: Column) -> Column:
    """Hours since the epoch as text such as ``2024-03-01 00``."""
    day = date_from_unix_date(floor_div(epoch_hour, 24).cast("int"))
    return format_string("%s %02d", day.cast("string"), pmod(epoch_hour, 24))
