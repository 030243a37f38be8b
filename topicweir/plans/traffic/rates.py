"""Per-topic record volume by arrival time: gap-filled time series, forecasts and anomalies."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from topicweir.functions.records import is_committed
from topicweir.functions.time import (
    EPOCH,
    MINUTE,
    time_to_bucket,
    bucket_to_time,
    timestamp_literal,
)
from topicweir.operators.counting import count_records
from topicweir.sources.archive import Archive

MOVING_MEAN_MINUTES = 5

FORECAST_FROM = datetime(2024, 3, 1, 0, 30, tzinfo=timezone.utc)
FORECAST_BUCKET = timedelta(minutes=10)
FORECAST_BUCKETS = 3
# Topics are bursty, so the latest bucket adds little predictive value over the long-run mean.
AUTOREGRESSION_COEFFICIENT = 0.2

ANOMALIES_FROM = datetime(2024, 3, 1, tzinfo=timezone.utc)
ANOMALY_BUCKET = timedelta(minutes=5)
ANOMALY_BUCKETS = 12
MIN_DEVIATION = 5
ANOMALY_THRESHOLD_DEVIATIONS = 4


def count_by_bucket(records: DataFrame, bucket_size: timedelta) -> DataFrame:
    """Return ``n_records`` per topic and arrival-time ``bucket`` index, omitting empty buckets."""
    bucketed = records.withColumn("bucket", time_to_bucket("appended_at", bucket_size))
    return count_records(bucketed, ["topic", "bucket"])


def fill_missing_minutes(records: DataFrame) -> DataFrame:
    """Return zero-filled per-minute counts from each topic's first record to the end of the log.

    Each row also has the five-minute moving average and the number of consecutive idle minutes.
    """
    bucket = col("bucket")
    idle_minutes = col("silent_minutes")
    topic_window = Window.partitionBy("topic").orderBy("bucket")
    stop_bucket = records.agg(time_to_bucket(F.max("appended_at"), MINUTE) + 1).scalar()
    minute_counts = (
        count_by_bucket(records, MINUTE)
        .withColumn("next_bucket", lead(bucket).over(topic_window))
        .withColumn("n_silent", coalesce("next_bucket", stop_bucket) - bucket - 1)
        .withColumn("silent_minutes", explode(sequence(lit(0), "n_silent")))
        .withColumn("bucket", bucket + idle_minutes)
        .withColumn("n_records", when(idle_minutes == 0, col("n_records")).otherwise(0))
    )
    rolling_window = topic_window.rowsBetween(
        1 - MOVING_MEAN_MINUTES, Window.currentRow
    )
    return minute_counts.select(
        "topic",
        bucket_to_time(bucket, MINUTE).alias("minute_start"),
        "n_records",
        avg("n_records").over(rolling_window).alias("mean_5"),
        idle_minutes,
    )


def forecast_rates(
    records: DataFrame,
    start: datetime,
    bucket_size: timedelta = FORECAST_BUCKET,
    n_buckets: int = FORECAST_BUCKETS,
) -> DataFrame:
    """Return forecast and actual counts for the buckets from ``start``, trained on earlier buckets.

    The model is a first-order autoregression: a topic reverts to its mean since its first record,
    with the last deviation multiplied by ``AUTOREGRESSION_COEFFICIENT`` for each bucket ahead. The
    deviation is clipped to Poisson noise, ``sqrt(mean)``, so spikes and outages do not carry over.
    """
    relative_bucket = col("bucket") - _first_bucket(start, bucket_size)
    n_records = col("n_records")
    records_in_range = records.filter(
        col("appended_at") < timestamp_literal(start + n_buckets * bucket_size)
    )
    topic_stats = (
        count_by_bucket(records_in_range, bucket_size)
        .groupBy("topic")
        .agg(
            try_divide(
                F.sum(when(relative_bucket < 0, n_records)), -F.min(relative_bucket)
            ).alias("mean"),
            _count_at(relative_bucket, -1).alias("newest"),
            array(
                *(_count_at(relative_bucket, index) for index in range(n_buckets))
            ).alias("actual"),
        )
        .dropna(subset="mean")
    )
    forecast_step = col("ahead")
    mean = col("mean")
    clipped_deviation = greatest(-sqrt(mean), least(col("newest") - mean, sqrt(mean)))
    return topic_stats.select(
        "*", posexplode("actual").alias("ahead", "n_actual")
    ).select(
        "topic",
        bucket_to_time(
            forecast_step + _first_bucket(start, bucket_size), bucket_size
        ).alias("bucket_start"),
        "n_actual",
        (
            mean
            + F.pow(AUTOREGRESSION_COEFFICIENT, forecast_step + 1) * clipped_deviation
        ).alias("n_forecast"),
    )


def find_anomalies(
    records: DataFrame,
    start: datetime,
    bucket_size: timedelta = ANOMALY_BUCKET,
    n_buckets: int = ANOMALY_BUCKETS,
) -> DataFrame:
    """Detect spikes and drops in the ``n_buckets`` from ``start`` against the prior ``n_buckets``.

    ``n_usual`` is the median of the baseline counts and ``n_spread`` their median absolute
    deviation, so that a burst in the baseline period does not mask a later one.
    """
    relative_bucket = col("bucket") - _first_bucket(start, bucket_size)
    arrival_time = col("appended_at")
    duration = n_buckets * bucket_size
    records_in_range = records.filter(
        (arrival_time >= timestamp_literal(start - duration))
        & (arrival_time < timestamp_literal(start + duration))
    )
    baseline = col("n_usual")
    absolute_deviations = transform("earlier", lambda count: F.abs(count - baseline))
    residual = col("n_records") - baseline
    return (
        count_by_bucket(records_in_range, bucket_size)
        .groupBy("topic")
        .agg(
            array(
                *(_count_at(relative_bucket, index) for index in range(-n_buckets, 0))
            ).alias("earlier"),
            array(
                *(_count_at(relative_bucket, index) for index in range(n_buckets))
            ).alias("later"),
        )
        .filter(array_max("earlier") > 0)
        .withColumn("n_usual", _lower_median(col("earlier"), n_buckets))
        .withColumn(
            "n_spread",
            greatest(_lower_median(absolute_deviations, n_buckets), lit(MIN_DEVIATION)),
        )
        .select("*", posexplode("later").alias("ahead", "n_records"))
        .filter(F.abs(residual) > ANOMALY_THRESHOLD_DEVIATIONS * col("n_spread"))
        .select(
            "topic",
            bucket_to_time(
                col("ahead") + _first_bucket(start, bucket_size), bucket_size
            ).alias("bucket_start"),
            "n_records",
            "n_usual",
            "n_spread",
            when(residual > 0, "flood").otherwise("stall").alias("anomaly"),
        )
    )


def _first_bucket(start: datetime, bucket_size: timedelta) -> int:
    bucket_index, remainder = divmod(start - EPOCH, bucket_size)
    if remainder:
        raise ValueError(f"{start} is not the start of a bucket of {bucket_size}")
    return bucket_index


def _count_at(relative_bucket: Column, index: int) -> Column:
    return F.sum(when(relative_bucket == index, col("n_records")).otherwise(0))


def _lower_median(values: Column, length: int) -> Column:
    return sort_array(values)[(length - 1) // 2]


def dense_topic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a zero-filled per-minute time series of committed record counts for each topic."""
    return fill_missing_minutes(
        Archive(spark, data_dir).records().filter(is_committed())
    )


def topic_rate_forecast(
    spark: SparkSession, data_dir: str, start: datetime = FORECAST_FROM
) -> DataFrame:
    """Forecast each topic's record volume for the half hour from ``start``."""
    return forecast_rates(Archive(spark, data_dir).records(), start)


def topic_rate_anomalies(
    spark: SparkSession, data_dir: str, start: datetime = ANOMALIES_FROM
) -> DataFrame:
    """Compute each topic's baseline volume over one hour, then flag spikes and drops in the next."""
    return find_anomalies(
        Archive(spark, data_dir).records().filter(is_committed()), start
    )
