"""Running aggregates and as-of lookups that avoid processing a whole group in one task.

A window partitioned by source would sort a high-volume source on one core. Instead, each group is
split into blocks of adjacent positions. Blocks are scanned in parallel, each seeded with the
aggregate of the preceding blocks, so the group-wide window processes only one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from topicweir.functions.measures import Measure, to_agg_columns, to_merge_measures
from topicweir.functions.time import add_duration
from topicweir.operators.joins import lookup_join
from topicweir.storage import checkpoint

# A block spans 16,384 integers, or about 67 seconds.
INTEGER_BLOCK_BITS = 14
TIME_BLOCK_BITS = 26


def block_id(df: DataFrame, position_col: str) -> Column:
    """Return the block ID for each value of an integer or timestamp column."""
    if isinstance(df.schema[position_col].dataType, TimestampType):
        return shiftright(unix_micros(position_col), TIME_BLOCK_BITS)
    return shiftright(position_col, INTEGER_BLOCK_BITS)


def with_position(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a unique ``position`` that increases with ``order_by``, which must also be unique.

    Ordering :func:`with_running_aggregates` by it bounds block size, even when timestamps tie.
    """
    sorted_df = df.orderBy(*order_by)
    return checkpoint(sorted_df.withColumn("position", monotonically_increasing_id()))


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    inclusive: bool = True,
    descending: bool = False,
    **measures: Measure,
) -> DataFrame:
    """Add a running aggregate of each measure over the group's rows up to the current row.

    ``order_by`` must be unique within a group. Its first column, an integer or a timestamp,
    determines the block; use :func:`with_position` if that column may have many ties. If
    ``inclusive`` is false, the current row is excluded and each group's first row gets nulls.
    """
    direction = desc if descending else asc

    def build_running_columns(window: WindowSpec, frame_end: int) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: measure.fold(name).over(frame) for name, measure in measures.items()
        }

    values = {name: measure.value for name, measure in measures.items()}
    with_blocks = df.withColumns({**values, "_block": block_id(df, order_by[0])})
    across_blocks = Window.partitionBy(*by).orderBy(direction("_block"))
    block_seeds = (
        with_blocks.groupBy(*by, "_block")
        .agg(*to_agg_columns(to_merge_measures(measures)))
        .withColumns(build_running_columns(across_blocks, -1))
    )
    within_block = Window.partitionBy(*by, "_block").orderBy(
        "_is_row", *map(direction, order_by)
    )
    return (
        with_blocks.withColumn("_is_row", lit(True))
        .unionByName(
            block_seeds.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumns(build_running_columns(within_block, 0 if inclusive else -1))
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def aggregate_as_of(
    df: DataFrame,
    as_of_col: str,
    events: DataFrame,
    event_position_col: str,
    by: Sequence[str],
    *,
    inclusive: bool = True,
    descending: bool = False,
    **measures: Measure,
) -> DataFrame:
    """For each group and ``as_of_col`` value in ``df``, aggregate its events up to that position.

    If ``descending`` is true, events from that position onwards are aggregated instead. If
    ``inclusive`` is false, events exactly at it are excluded. Measures are null if no events match.
    Rows and events are sorted together, which avoids the cost of a pairwise range join.
    """
    grouped_events = events.filter(isnotnull(event_position_col)).groupBy(
        *by, col(event_position_col).alias(as_of_col)
    )
    event_aggs = grouped_events.agg(*to_agg_columns(measures)).withColumn(
        "_side", lit(0)
    )
    # A probe row includes the events at its own position only if it sorts after them.
    probe_tiebreaker = 1 if inclusive != descending else -1
    probes = (
        df.select(*by, as_of_col)
        .dropna()
        .distinct()
        .withColumn("_side", lit(probe_tiebreaker))
    )
    combined = event_aggs.unionByName(probes, allowMissingColumns=True)
    running_aggs = with_running_aggregates(
        combined,
        by,
        [as_of_col, "_side"],
        descending=descending,
        **to_merge_measures(measures),
    )
    return running_aggs.filter(col("_side") == probe_tiebreaker).drop("_side")


def aggregate_as_of_sparse(
    df: DataFrame,
    as_of_col: str,
    events: DataFrame,
    event_time_col: str,
    by: Sequence[str],
    **options: Measure | bool,
) -> DataFrame:
    """Run :func:`aggregate_as_of`, optimised for few as-of timestamps and many events.

    Events in groups absent from ``df`` are not shuffled. Events before a group's earliest as-of
    timestamp are equivalent, as are those after its latest, so each set is first reduced to a row.
    """
    epsilon = timedelta(microseconds=1)
    bound_cols = add_duration(F.min(as_of_col), -epsilon).alias(
        "_before"
    ), add_duration(F.max(as_of_col), epsilon).alias("_after")
    time_bounds = df.dropna(subset=as_of_col).groupBy(*by).agg(*bound_cols)
    matched_events = lookup_join(events.dropna(subset=event_time_col), time_bounds, by)
    clamped = matched_events.withColumn(
        event_time_col, least(greatest(event_time_col, "_before"), "_after")
    )
    return aggregate_as_of(df, as_of_col, clamped, event_time_col, by, **options)


def with_as_of_aggregates(
    df: DataFrame,
    as_of_col: str,
    events: DataFrame,
    event_position_col: str,
    by: Sequence[str],
    **options: Measure | bool,
) -> DataFrame:
    """Add the :func:`aggregate_as_of` measures to every row, or nulls if ``as_of_col`` is null."""
    aggregates = aggregate_as_of(
        df, as_of_col, events, event_position_col, by, **options
    )
    return lookup_join(df, aggregates, [*by, as_of_col], "left")
