"""Track event-time progress, identify lagging sources and measure data loss per watermark delay."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from topicweir.functions.measures import min_measure
from topicweir.functions.records import SOURCE_COLUMNS, is_countable, is_future_dated
from topicweir.functions.time import SECOND, bucket_start, to_micros, millis_between
from topicweir.operators.counting import build_offset_bitmaps
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_as_of_aggregates
from topicweir.operators.watermarks import DEFAULT_IDLE_TIMEOUT, compute_poll_watermarks
from topicweir.operators.windows import DEFAULT_WINDOW, with_window
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint

CANDIDATE_DELAY_SECONDS = (0, 1, 5, 30, 60, 300, 3600)


def measure_source_progress(records: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each source's latest event time and lag behind the last poll, plus the job watermark."""
    progress = records.groupBy(*SOURCE_COLUMNS).agg(
        F.max("record_ts").alias("progress_ts")
    )
    global_aggregates = {
        "slowest_ts": progress.agg(F.min("progress_ts")).scalar(),
        "last_poll_ts": polls.agg(F.max("poll_ts")).scalar(),
    }
    return progress.withColumns(global_aggregates).select(
        *SOURCE_COLUMNS,
        "progress_ts",
        millis_between("progress_ts", "last_poll_ts").alias("lag_ms"),
        least("slowest_ts", "last_poll_ts").alias("job_watermark"),
        (col("progress_ts") == col("slowest_ts")).alias("is_slowest"),
    )


def sweep_delays(
    records: DataFrame,
    delay_seconds: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    window: timedelta = DEFAULT_WINDOW,
) -> DataFrame:
    """Count the records a global watermark would drop, per topic and candidate delay.

    A record is late if another record arrived strictly earlier with an event time at or after its
    window end plus the delay. Each window therefore has one close time per delay: the arrival time
    of the first such record. Close times depend only on the first arrival per second of event time.
    """
    delays = sorted(set(delay_seconds))
    windowed = with_window(records, window)
    exceeded_delays = [
        when(col("appended_at") > col(f"due_{d}"), d) for d in reversed(delays)
    ]
    records_with_close_times = lookup_join(
        windowed,
        _compute_window_close_times(windowed, delays, window),
        ["window_start"],
    )
    n_records = bit_count("bits")
    n_late = when(col("delay_seconds") <= col("longest_missed"), n_records).otherwise(0)
    return (
        build_offset_bitmaps(
            records_with_close_times.withColumn(
                "longest_missed", coalesce(*exceeded_delays)
            ),
            ["longest_missed"],
        )
        .withColumn("delay_seconds", explode(lit(delays)))
        .groupBy("topic", "delay_seconds")
        .agg(F.sum(n_records).alias("n_records"), F.sum(n_late).alias("n_late"))
    )


def _compute_window_close_times(
    windowed: DataFrame, delays: list[int], window: timedelta
) -> DataFrame:
    """Compute the close time of each ``window_start`` for every delay.

    ``due_<delay>`` is the arrival time of the record that closed the window, or null if none did.
    """
    bucket_size = timedelta(microseconds=math.gcd(to_micros(window), to_micros(SECOND)))
    buckets = windowed.groupBy(
        "window_start", bucket_start("record_ts", bucket_size).alias("reached")
    )
    first_arrivals = checkpoint(buckets.agg(F.min("appended_at").alias("due")))
    delay = col("delay").cast("bigint")
    closes_at = (
        unix_micros("window_start") + to_micros(window) + delay * to_micros(SECOND)
    )
    close_thresholds = first_arrivals.select(
        "window_start", explode(lit(delays)).alias("delay")
    )
    close_thresholds = close_thresholds.withColumn(
        "closes_at", timestamp_micros(closes_at)
    )
    return (
        with_as_of_aggregates(
            close_thresholds,
            "closes_at",
            first_arrivals,
            "reached",
            [],
            descending=True,
            due=min_measure("due"),
        )
        .groupBy("window_start")
        .agg(*(F.min(when(delay == d, col("due"))).alias(f"due_{d}") for d in delays))
    )


def source_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's event-time progress and the watermark set by the slowest source."""
    archive = Archive(spark, data_dir)
    return measure_source_progress(
        archive.records().filter(is_countable()), archive.polls()
    )


def watermark_timeline(
    spark: SparkSession, data_dir: str, idle_after: timedelta = DEFAULT_IDLE_TIMEOUT
) -> DataFrame:
    """Report the watermark at each poll and the source holding it back."""
    archive = Archive(spark, data_dir)
    return compute_poll_watermarks(
        archive.records().filter(is_countable()), archive.polls(), idle_after
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late records each candidate watermark delay would drop per topic."""
    records = Archive(spark, data_dir).records()
    return sweep_delays(records.filter(is_countable() & ~is_future_dated()))
