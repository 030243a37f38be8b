"""Operations on half-open intervals that avoid pairwise self-joins within a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, lit, sequence, when

from topicweir.functions.bitmaps import shift_right
from topicweir.functions.measures import (
    Measure,
    to_agg_columns,
    max_measure,
    to_merge_measures,
    total,
)
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.operators.ordered import with_running_aggregates
from topicweir.storage import checkpoint


def merge_intervals(
    intervals: DataFrame, by: Sequence[str], start: str, stop: str, **measures: Measure
) -> DataFrame:
    """Merge each group's overlapping or adjacent non-empty intervals, aggregating the measures."""
    measures = {stop: max_measure(stop), **measures}
    by_start = intervals.groupBy(*by, start).agg(*to_agg_columns(measures))
    with_max_stop = checkpoint(
        with_running_aggregates(
            by_start, by, [start], inclusive=False, _reach=max_measure(stop)
        )
    )
    is_run_start = col("_reach").isNull() | (col("_reach") < col(start))
    return (
        with_running_aggregates(
            with_max_stop,
            by,
            [start],
            _run_start=max_measure(when(is_run_start, col(start))),
        )
        .groupBy(*by, col("_run_start").alias(start))
        .agg(*to_agg_columns(to_merge_measures(measures)))
    )


def flatten_intervals_by_max(
    intervals: DataFrame, by: Sequence[str], start: str, stop: str, value: str
) -> DataFrame:
    """Flatten overlapping intervals into disjoint segments with the maximum covering ``value``.

    Returns one row per group and endpoint, with the endpoint as ``start``. Its value applies until
    the group's next endpoint, and is null if no interval covers the segment.

    The segments are numbered and treated as the leaves of a segment tree. Each interval assigns
    its value to the few nodes that make up its range, and each leaf takes the maximum on its path
    to the root, so n intervals cost O(n log n) rows even if all of them overlap.
    """
    endpoints = intervals.select(
        *by, explode(array(start, stop)).alias("_point")
    ).distinct()
    numbered = with_running_aggregates(endpoints, by, ["_point"], _leaf=total(lit(1)))
    leaves = LookupTable(numbered, [*by, "_point"])

    def with_leaf_index(df: DataFrame, endpoint_col: str, output_col: str) -> DataFrame:
        joined = leaves.join(df.withColumnRenamed(endpoint_col, "_point"))
        return joined.withColumnRenamed("_leaf", output_col).drop("_point")

    leaf_ranges = with_leaf_index(
        with_leaf_index(intervals, start, "_first"), stop, "_end"
    )
    level = col("_level")
    first_node = -shift_right(-col("_first"), level)
    last_node = shift_right(col("_end"), level) - 1
    node_values = LookupTable(
        leaf_ranges.withColumn(
            "_level", explode(_tree_levels(col("_end") - col("_first")))
        )
        .filter(first_node <= last_node)
        .withColumn("_node", explode(array(first_node, last_node)))
        .groupBy(*by, "_level", "_node")
        .agg(F.max(value).alias(value)),
        [*by, "_level", "_node"],
    )
    leaf_counts = leaves.table.groupBy(*by).agg(F.max("_leaf").alias("_n_leaves"))
    paths = (
        lookup_join(leaves.table, leaf_counts, by)
        .withColumn("_level", explode(_tree_levels(col("_n_leaves"))))
        .withColumn("_node", shift_right(col("_leaf"), level))
    )
    by_segment = node_values.join(paths, "left").groupBy(
        *by, col("_point").alias(start)
    )
    return by_segment.agg(F.max(value).alias(value))


def _tree_levels(n_leaves: Column) -> Column:
    """Return the tree levels whose nodes span at most ``n_leaves`` leaves."""
    return sequence(lit(0), length(F.bin(n_leaves)) - 1)
