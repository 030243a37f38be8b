"""Tumbling event-time windows per source."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    length,
    size,
    sort_array,
    struct,
    transform,
)

from topicweir.functions.measures import array_sum
from topicweir.functions.records import SOURCE_COLUMNS, key_text, source_key, value_text
from topicweir.functions.time import SECOND, bucket_start, floor_div, add_duration
from topicweir.operators.counting import count_bits, count_records

DEFAULT_WINDOW = SECOND
SOURCE_WINDOW_KEY = (*SOURCE_COLUMNS, "window_start")

WINDOW_BITMAPS_SCHEMA = "topic string, partition_no int, window_start timestamp, word_no bigint, bits bigint"


def with_window(
    records: DataFrame, window_size: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Add ``window_start`` for the epoch-aligned, half-open window containing ``record_ts``."""
    return records.withColumn("window_start", bucket_start("record_ts", window_size))


def window_columns(window_size: timedelta) -> list[Column]:
    """Return the output key columns: ``source_key``, ``window_start`` and ``window_end``."""
    return [
        source_key(),
        col("window_start"),
        add_duration("window_start", window_size).alias("window_end"),
    ]


def count_windows(
    records: DataFrame, window_size: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Count distinct records per source and non-empty window as ``n_elements``."""
    counts = count_records(
        with_window(records, window_size), SOURCE_WINDOW_KEY, "n_elements"
    )
    return counts.select(*window_columns(window_size), "n_elements")


def count_bitmaps(bitmaps: DataFrame, output_col: str = "n_elements") -> DataFrame:
    """Count the offsets in ``bitmaps`` per ``source_key`` and ``window_start``."""
    return count_bits(bitmaps, SOURCE_WINDOW_KEY, output_col).select(
        source_key(), "window_start", output_col
    )


def group_windows(
    records: DataFrame,
    window_size: timedelta = DEFAULT_WINDOW,
    part_offsets: int | None = None,
) -> DataFrame:
    """Collect deduplicated, decoded ``records`` in offset order, one row per source and window.

    Spark fails on rows over 2 GB. If a group may be that large, set ``part_offsets`` to split
    every group into one row per range of that many offsets, numbered by ``part_no``.
    """
    windowed = with_window(records, window_size)
    part_cols = []
    if part_offsets:
        windowed = windowed.withColumn(
            "part_no", floor_div(col("record_offset"), part_offsets)
        )
        part_cols = ["part_no"]
    group_cols = [*SOURCE_WINDOW_KEY, *part_cols]
    record = struct("record_offset", "record_ts", key_text(), value_text(), "headers")
    # Repartition by the group key so deduplication and aggregation share a single shuffle.
    return (
        windowed.repartition(*group_cols)
        .dropDuplicates([*group_cols, "record_offset"])
        .groupBy(*group_cols)
        .agg(sort_array(collect_list(record)).alias("records"))
        .select(*window_columns(window_size), *part_cols, "records")
    )


def summarise_groups(groups: DataFrame) -> DataFrame:
    """Return the record count, offsets and total value length for each row of ``groups``."""
    return groups.select(
        *groups.drop("window_end", "records").columns,
        size("records.record_offset").cast("bigint").alias("n_elements"),
        array_join(col("records.record_offset").cast("array<string>"), ",").alias(
            "offsets"
        ),
        array_sum(transform("records.value_text", length)).alias("value_chars"),
    )
