"""Determine which records are delivered to a reader of the discovered sources.

A source is read from ``start_offset`` (inclusive) to ``stop_offset`` (exclusive; null means
unbounded). Unless its descriptor specifies an offset or a timestamp, reading starts at the log end
offset as of discovery. It never advances past the first open transaction, and only committed
records are delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from topicweir.functions.bitmaps import mask_below
from topicweir.functions.measures import (
    Measure,
    to_agg_columns,
    max_measure,
    min_measure,
)
from topicweir.functions.records import (
    MAX_OFFSET,
    SOURCE_COLUMNS,
    is_committed,
    is_open,
)
from topicweir.operators.joins import lookup_join

# Columns from discovery that specify how to read a source.
READ_SPEC_COLUMNS = (
    "discovered_at",
    "start_offset",
    "start_time",
    "stop_offset",
    "stop_time",
)


def log_position_measures() -> dict[str, Measure]:
    """Return the log position measures for a source's rows joined to its ``READ_SPEC_COLUMNS``.

    ``log_end`` is one past the highest offset appended before discovery, and ``open_offset`` is
    the lowest offset of an open transaction. The other two are the first offsets with a timestamp
    at or after the descriptor's start and stop times.
    """
    offset = col("record_offset")
    record_ts = col("record_ts")
    before_discovery = isnull("discovered_at") | (
        col("appended_at") < col("discovered_at")
    )
    return {
        "log_end": max_measure(when(before_discovery, offset + 1)),
        "open_offset": min_measure(when(is_open(), offset)),
        "start_time_offset": min_measure(when(record_ts >= col("start_time"), offset)),
        "stop_time_offset": min_measure(when(record_ts >= col("stop_time"), offset)),
    }


def resolve_offset_bounds(positions: DataFrame) -> DataFrame:
    """Resolve each source's offset range from its descriptor and :func:`log_position_measures`."""
    start_time_fallback = when(isnotnull("start_time"), MAX_OFFSET)
    start = coalesce(
        "start_offset", "start_time_offset", start_time_fallback, "log_end", lit(0)
    )
    stop = least(coalesce("stop_offset", "stop_time_offset"), "open_offset")
    return positions.select(
        *SOURCE_COLUMNS, start.alias("start_offset"), stop.alias("stop_offset")
    )


def compute_read_bounds(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute ``start_offset`` and ``stop_offset`` for every discovered source that has records."""
    positions = (
        lookup_join(
            records, sources.select(*SOURCE_COLUMNS, *READ_SPEC_COLUMNS), SOURCE_COLUMNS
        )
        .groupBy(*SOURCE_COLUMNS, *READ_SPEC_COLUMNS)
        .agg(*to_agg_columns(log_position_measures()))
    )
    return resolve_offset_bounds(positions)


def is_before_start() -> Column:
    return col("record_offset") < col("start_offset")


def is_past_stop() -> Column:
    return isnotnull("stop_offset") & (col("record_offset") >= col("stop_offset"))


def is_within_bounds() -> Column:
    """Check whether a record, left-joined to the bounds, is within its source's read range."""
    return isnotnull("start_offset") & ~is_before_start() & ~is_past_stop()


def filter_within_bounds(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the rows within their source's bounds, regardless of transaction state."""
    return (
        lookup_join(records, bounds, SOURCE_COLUMNS)
        .filter(is_within_bounds())
        .select(*records.columns)
    )


def admit(records: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the committed rows within their source's bounds, without deduplicating."""
    return filter_within_bounds(records.filter(is_committed()), bounds)


def clip_bitmaps_to_bounds(bitmaps: DataFrame, bounds: DataFrame) -> DataFrame:
    """Restrict offset bitmaps to the offsets within their source's bounds."""
    below_start, below_stop = (
        mask_below(col("word_no"), coalesce(bound, lit(MAX_OFFSET)))
        for bound in ("start_offset", "stop_offset")
    )
    clipped_bits = (
        col("bits").bitwiseAND(below_stop).bitwiseAND(bitwise_not(below_start))
    )
    # An outer join reads its input even if the bounds are empty, which stateful streams rely on.
    bounded = lookup_join(bitmaps, bounds, SOURCE_COLUMNS, "left").withColumn(
        "bits", clipped_bits
    )
    return bounded.filter(col("bits") != 0).select(*bitmaps.columns)


def filter_read_committed(records: DataFrame) -> DataFrame:
    """Return each source's committed rows that precede its first open transaction."""
    first_open_offset = F.min("record_offset").alias("stop_offset")
    stop_offsets = (
        records.filter(is_open()).groupBy(*SOURCE_COLUMNS).agg(first_open_offset)
    )
    bounded = lookup_join(
        records.filter(is_committed()), stop_offsets, SOURCE_COLUMNS, "left"
    )
    return bounded.filter(~is_past_stop()).select(*records.columns)
