"""Exact quantiles of integer values, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from topicweir.functions.time import floor_div
from topicweir.operators.ordered import block_id


def exact_quantile(
    histogram: DataFrame,
    by: Sequence[str],
    value_col: str,
    count_col: str,
    quantile: Fraction,
) -> DataFrame:
    """Return the value at ascending rank ``ceil(quantile * n)`` among each group's n values.

    ``histogram`` has one row per group and value, with its frequency in ``count_col``. Per-block
    counts identify the block containing the target rank, and only that block is sorted.
    """

    def contains_rank(cumulative_count: Column) -> Column:
        return (cumulative_count - col(count_col) < col("_rank")) & (
            col("_rank") <= cumulative_count
        )

    with_blocks = histogram.select(
        *by, value_col, count_col, block_id(histogram, value_col).alias("_block")
    )
    group_window = Window.partitionBy(*by)
    rank = -floor_div(
        -F.sum(count_col).over(group_window) * quantile.numerator, quantile.denominator
    )
    target_blocks = (
        with_blocks.groupBy(*by, "_block")
        .agg(F.sum(count_col).alias(count_col))
        .withColumns(
            {
                "_rank": rank,
                "_so_far": F.sum(count_col).over(group_window.orderBy("_block")),
            }
        )
        .filter(contains_rank(col("_so_far")))
        .select(
            *by,
            "_block",
            (col("_rank") - col("_so_far") + col(count_col)).alias("_rank"),
        )
    )
    within_block = Window.partitionBy(*by, "_block").orderBy(value_col)
    return (
        with_blocks.join(target_blocks, [*by, "_block"])
        .withColumn("_so_far", F.sum(count_col).over(within_block))
        .filter(contains_rank(col("_so_far")))
        .select(*by, value_col)
    )
