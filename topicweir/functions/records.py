"""Column expressions for Kafka log records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    try_element_at,
    when,
    zeroifnull,
)

from topicweir.functions.time import MINUTE, millis_between, add_duration

SOURCE_COLUMNS = ("topic", "partition_no")
RECORD_ID_COLUMNS = (*SOURCE_COLUMNS, "record_offset")

# Sentinel values for unset offset bounds.
MIN_OFFSET = -(2**63)
MAX_OFFSET = 2**63 - 1

# Kafka's timestamp type for producer-assigned timestamps.
CREATE_TIME = 0

# Log message format for a group count. Takes the group key and the element count.
LOG_LINE_FORMAT = "Entry with key %s has %s elements."

# Status of a row that passes validation.
OK = "ok"

# Maximum producer clock skew ahead of the broker before timestamps are considered unreliable.
CLOCK_TOLERANCE = MINUTE


def source_key() -> Column:
    """Build the ``<topic>_<partition>`` key used to group records."""
    partition = col("partition_no").cast("string")
    return concat("topic", lit("_"), partition).alias("source_key")


def is_committed() -> Column:
    return col("txn_state") == "committed"


def is_open() -> Column:
    return col("txn_state") == "open"


def has_create_time() -> Column:
    return (col("timestamp_type") == CREATE_TIME) & col("record_ts").isNotNull()


def is_countable() -> Column:
    """Check whether a record is committed and can be assigned to an event-time window."""
    return is_committed() & has_create_time()


def is_future_dated(tolerance: timedelta = CLOCK_TOLERANCE) -> Column:
    """Check whether a record's timestamp is more than ``tolerance`` after its append time."""
    return col("record_ts") > add_duration("appended_at", tolerance)


def create_time_verdict() -> Column:
    """Return the create time's validation status: ``ok``, ``wrong_type`` or ``no_time``."""
    return (
        when(col("timestamp_type") != CREATE_TIME, "wrong_type")
        .when(col("record_ts").isNull(), "no_time")
        .otherwise(OK)
    )


def delay_ms() -> Column:
    """Return the delay in milliseconds from a record's create time to its append time."""
    return millis_between("record_ts", "appended_at").alias("delay_ms")


def payload_bytes() -> Column:
    """Return the combined key and value size in bytes, treating null as empty."""
    key_size, value_size = (
        zeroifnull(octet_length(c)) for c in ("record_key", "record_value")
    )
    return (key_size.cast("bigint") + value_size).alias("n_bytes")


def decode_utf8(col_name: str) -> Column:
    """Decode UTF-8, replacing each maximal invalid sequence with U+FFFD. Nulls are preserved."""
    return make_valid_utf8(col(col_name).cast("string"))


def has_invalid_utf8(col_name: str) -> Column:
    """Check whether the value is non-null and contains invalid UTF-8."""
    return col(col_name).isNotNull() & ~is_valid_utf8(col(col_name).cast("string"))


def key_text() -> Column:
    return decode_utf8("record_key").alias("key_text")


def value_text() -> Column:
    return decode_utf8("record_value").alias("value_text")


def key_hex() -> Column:
    return F.hex("record_key").alias("key_hex")


def last_header(key: str) -> Column:
    """Return the value of the record's last header matching ``key``, or null if there is none."""
    matching = F.filter("headers", lambda header: header["header_key"] == key)
    return try_element_at(matching, lit(-1))["header_value"]


def log_message() -> Column:
    """Format the log message for a group count."""
    return format_string(LOG_LINE_FORMAT, "source_key", "n_elements").alias("message")
