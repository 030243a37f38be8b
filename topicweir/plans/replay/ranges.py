"""Archived offset ranges, gap detection and backfill range planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    shiftleft,
    when,
)

from topicweir.functions.bitmaps import mask_below, bitmap_max, bitmap_to_array
from topicweir.functions.measures import Measure, max_measure, min_measure, total
from topicweir.functions.records import SOURCE_COLUMNS, payload_bytes
from topicweir.functions.time import floor_div
from topicweir.operators.counting import (
    count_records,
    select_distinct_values,
    build_offset_bitmaps,
)
from topicweir.operators.ordered import with_running_aggregates
from topicweir.sources.archive import Archive

RECORDS_PER_RANGE = 500


def describe_partitions(partitions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the offset range and record count of every source in the catalog or the log."""
    offset_stats = count_records(
        records,
        SOURCE_COLUMNS,
        first_offset=min_measure("record_offset"),
        end_offset=max_measure(col("record_offset") + 1),
    )
    return (
        partitions.join(offset_stats, list(SOURCE_COLUMNS), "full")
        .select(
            *SOURCE_COLUMNS, "created_at", "first_offset", "end_offset", "n_records"
        )
        .fillna({"n_records": 0})
    )


def find_gaps(records: DataFrame) -> DataFrame:
    """Return the offset ranges missing between each source's first and last record.

    ``after_txn`` is true if the record before the gap is transactional, in which case the gap may
    be just the transaction's end marker. The search uses offset bitmaps, so only the first
    offset of each contiguous run is exploded into its own row.
    """
    word_no = col("word_no")
    stop_offset = col("stop_offset")
    txn_bits = Measure(bit_or, when(isnotnull("txn_id"), col("bits")))
    bitmaps = with_running_aggregates(
        build_offset_bitmaps(records, txn_bits=txn_bits),
        SOURCE_COLUMNS,
        ["word_no"],
        inclusive=False,
        earlier=max_measure(bitmap_max(word_no, col("bits"))),
        earlier_txn=max_measure(bitmap_max(word_no, col("txn_bits"))),
    )

    def max_offset_before_stop(bits_column: str, fallback_column: str) -> Column:
        lower_bits = col(bits_column).bitwiseAND(mask_below(word_no, stop_offset))
        return coalesce(bitmap_max(word_no, lower_bits), fallback_column)

    run_start_bits = col("bits").bitwiseAND(bitwise_not(shiftleft("bits", 1)))
    previous_offset = col("previous")
    return (
        bitmaps.withColumn(
            "stop_offset", explode(bitmap_to_array(word_no, run_start_bits))
        )
        .withColumn("previous", max_offset_before_stop("bits", "earlier"))
        .filter(stop_offset - previous_offset > 1)
        .select(
            *SOURCE_COLUMNS,
            (previous_offset + 1).alias("start_offset"),
            stop_offset,
            (stop_offset - previous_offset - 1).alias("n_missing"),
            previous_offset.eqNullSafe(
                max_offset_before_stop("txn_bits", "earlier_txn")
            ).alias("after_txn"),
        )
    )


def plan_ranges(records: DataFrame, size: int = RECORDS_PER_RANGE) -> DataFrame:
    """Split each source into contiguous offset ranges of ``size`` records; the last may have fewer."""
    record_sizes = select_distinct_values(records, "n_bytes", payload_bytes())
    numbered = with_running_aggregates(
        record_sizes, SOURCE_COLUMNS, ["record_offset"], place=total(lit(1))
    )
    index = col("place") - 1
    offset = col("record_offset")
    range_index = floor_div(index, size)
    # Also assign each range's first record to the previous range, to supply its stop offset.
    is_boundary = (index % size == 0) & (index > 0)
    range_indices = when(is_boundary, array(range_index, range_index - 1)).otherwise(
        array(range_index)
    )
    is_in_range = col("range_no") == range_index
    return (
        numbered.withColumn("range_no", explode(range_indices))
        .groupBy(*SOURCE_COLUMNS, "range_no")
        .agg(
            F.min(offset).alias("start_offset"),
            F.max(when(is_in_range, offset + 1).otherwise(offset)).alias("stop_offset"),
            count_if(is_in_range).alias("n_records"),
            F.sum(when(is_in_range, col("n_bytes"))).alias("n_bytes"),
        )
    )


def partition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every topic's partitions with their offset range, from the catalog and the log."""
    archive = Archive(spark, data_dir)
    return describe_partitions(archive.partitions(), archive.records())


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from each source's archive so they can be refetched."""
    return find_gaps(Archive(spark, data_dir).records())


def backfill_range_plan(
    spark: SparkSession, data_dir: str, size: int = RECORDS_PER_RANGE
) -> DataFrame:
    """Split each source into ranges of equal record count for a parallel backfill."""
    return plan_ranges(Archive(spark, data_dir).records(), size)
