"""Count the offset ranges that contain each record, without a range join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    get,
    ifnull,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    stack,
    struct,
)

from topicweir.functions.arrays import count_below
from topicweir.functions.measures import total
from topicweir.functions.records import MAX_OFFSET, MIN_OFFSET, SOURCE_COLUMNS
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_running_aggregates

# Each block of 1,024 offsets maps to one row of the lookup table.
_OFFSET_BLOCK_BITS = 10


def join_covering_ranges(
    records: DataFrame, ranges: DataFrame, output_col: str
) -> DataFrame:
    """Return rows within any of their source's ``ranges``, with the match count as ``output_col``.

    A range is ``[start_offset, stop_offset)``, where null means unbounded. It contributes +1 at
    its start and -1 at its stop, so a record's range count is the running total at its offset.
    The totals are computed from ids alone, then attached to the records with a lookup join.
    """
    start = ifnull("start_offset", lit(MIN_OFFSET))
    stop = ifnull("stop_offset", lit(MAX_OFFSET))
    endpoints = ranges.filter(start < stop).select(
        *SOURCE_COLUMNS,
        stack(lit(2), start, lit(1), stop, lit(-1)).alias("record_offset", "step"),
    )
    block_start = shiftleft(
        shiftright("record_offset", _OFFSET_BLOCK_BITS), _OFFSET_BLOCK_BITS
    )
    offset_in_block = col("record_offset") - block_start
    deltas = (
        endpoints.union(records.select(*SOURCE_COLUMNS, block_start, lit(0)))
        .groupBy(*SOURCE_COLUMNS, "record_offset")
        .agg(F.sum("step").alias("step"))
    )
    coverage_entry = struct(offset_in_block.alias("since"), "cover")
    block_coverage = (
        with_running_aggregates(
            deltas, SOURCE_COLUMNS, ["record_offset"], cover=total("step")
        )
        .groupBy(*SOURCE_COLUMNS, block_start.alias("_stretch"))
        .agg(sort_array(collect_list(coverage_entry)).alias("_levels"))
        .filter(array_max("_levels.cover") > 0)
    )
    joined = lookup_join(
        records.withColumn("_stretch", block_start),
        block_coverage,
        [*SOURCE_COLUMNS, "_stretch"],
    )
    n_ranges = get("_levels", count_below("_levels.since", offset_in_block + 1) - 1)[
        "cover"
    ]
    return joined.select(*records.columns, n_ranges.alias(output_col)).filter(
        col(output_col) > 0
    )
