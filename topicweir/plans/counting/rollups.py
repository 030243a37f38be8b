"""Windowed aggregations over the full archive, independent of the registry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod

from topicweir.functions.records import SOURCE_COLUMNS, is_countable, source_key
from topicweir.functions.time import SECOND, time_to_bucket, bucket_to_time
from topicweir.operators.admission import filter_read_committed
from topicweir.operators.counting import count_with_bytes
from topicweir.operators.windows import DEFAULT_WINDOW, count_windows
from topicweir.sources.archive import Archive

# One second, one minute, one hour and one day.
WINDOW_SECONDS = (1, 60, 3600, 86400)


def roll_up(
    records: DataFrame, window_seconds: Sequence[int] = WINDOW_SECONDS
) -> DataFrame:
    """Count records and bytes per source in epoch-aligned tumbling windows of each size."""
    second = col("second")
    window_size = col("window_seconds")
    bucketed = records.withColumn("second", time_to_bucket("record_ts", SECOND))
    return (
        count_with_bytes(bucketed, [*SOURCE_COLUMNS, "second"])
        .withColumn("window_seconds", explode(lit(sorted(set(window_seconds)))))
        .groupBy(
            window_size,
            *SOURCE_COLUMNS,
            (second - pmod(second, window_size)).alias("second"),
        )
        .agg(F.sum("n_records").alias("n_elements"), F.sum("n_bytes").alias("n_bytes"))
        .select(
            window_size,
            source_key(),
            bucket_to_time(second, SECOND).alias("window_start"),
            bucket_to_time(second + window_size, SECOND).alias("window_end"),
            "n_elements",
            "n_bytes",
        )
    )


def fixed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's records and bytes by second, minute, hour and day of create time."""
    return roll_up(Archive(spark, data_dir).records().filter(is_countable()))


def group_count(
    spark: SparkSession, data_dir: str, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Count records per source and window for all sources, using read-committed isolation."""
    committed_records = filter_read_committed(Archive(spark, data_dir).records())
    return count_windows(committed_records.filter(is_countable()), window)
