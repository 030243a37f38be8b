"""Measure arrival delays and out-of-order records, and fit an allowed delay per topic."""

from __future__ import annotations

from datetime import datetime, timezone
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    percentile_approx,
    struct,
    unix_micros,
    when,
)

from topicweir.functions.measures import max_measure
from topicweir.functions.records import (
    SOURCE_COLUMNS,
    delay_ms,
    has_create_time,
    is_countable,
)
from topicweir.functions.time import timestamp_literal, micros_to_millis
from topicweir.operators.counting import select_distinct_values, distinct_records
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_running_aggregates
from topicweir.operators.quantiles import exact_quantile
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint, resolve_output_folder

DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

TRAIN_UNTIL = datetime(2024, 3, 1, tzinfo=timezone.utc)
ON_TIME_SHARE = Fraction(95, 100)
MIN_TRAINING_RECORDS = 50


def measure_out_of_order_records(records: DataFrame) -> DataFrame:
    """Count out-of-order records per source and report the maximum event-time lag and its offset.

    A record is out of order if its timestamp is earlier than that of a record at a lower offset.
    """
    records_with_max_ts = with_running_aggregates(
        distinct_records(records, "record_ts"),
        SOURCE_COLUMNS,
        ["record_offset"],
        front=max_measure("record_ts"),
    )
    lag_micros = unix_micros("front") - unix_micros("record_ts")
    max_lag_record = F.min(when(lag_micros > 0, struct(-lag_micros, "record_offset")))
    return records_with_max_ts.groupBy(*SOURCE_COLUMNS).agg(
        count("*").alias("n_records"),
        count_if(lag_micros > 0).alias("n_out_of_order"),
        micros_to_millis(F.max(lag_micros)).alias("max_behind_ms"),
        max_lag_record["record_offset"].alias("worst_offset"),
    )


def delay_histogram(records: DataFrame, *group_columns: str) -> DataFrame:
    """Count records per group and ``delay_ms`` as ``n_records``."""
    delays = select_distinct_values(records, "delay_ms", delay_ms(), group_columns)
    return delays.groupBy(*group_columns, "delay_ms").agg(count("*").alias("n_records"))


def summarise_producer_delays(records: DataFrame) -> DataFrame:
    """Return each producer's min, exact median and max delay, and its count of negative delays."""
    histogram = checkpoint(
        delay_histogram(records.dropna(subset="producer_id"), "producer_id")
    )
    medians = exact_quantile(
        histogram, ["producer_id"], "delay_ms", "n_records", Fraction(1, 2)
    )
    n_ahead = when(col("delay_ms") < 0, col("n_records")).otherwise(0)
    delay_stats = histogram.groupBy("producer_id").agg(
        F.sum("n_records").alias("n_records"),
        F.min("delay_ms").alias("min_delay_ms"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.sum(n_ahead).alias("n_ahead"),
    )
    median = col("delay_ms").alias("median_delay_ms")
    return delay_stats.join(medians, "producer_id").select(
        "producer_id", "n_records", "min_delay_ms", median, "max_delay_ms", "n_ahead"
    )


def estimate_delay_quantiles(records: DataFrame) -> DataFrame:
    """Estimate each topic's median and tail delays using bounded-size quantile sketches."""
    quantiles = percentile_approx(
        "delay_ms", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        select_distinct_values(records, "delay_ms", delay_ms())
        .groupBy("topic")
        .agg(
            count("*").alias("n_records"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def fit_allowed_delays(histogram: DataFrame) -> DataFrame:
    """Fit each topic's allowed ``delay_ms`` as the 95th percentile of its training delays.

    ``histogram`` is a :func:`delay_histogram` by ``topic`` and ``is_training``. A topic with too
    few training records falls back to the percentile across all topics (``basis`` is ``pooled``).
    """
    training = histogram.filter("is_training")
    topic_delays = exact_quantile(
        training, ["topic"], "delay_ms", "n_records", ON_TIME_SHARE
    )
    pooled_histogram = training.groupBy("delay_ms").agg(
        F.sum("n_records").alias("n_records")
    )
    pooled_delay = exact_quantile(
        pooled_histogram, [], "delay_ms", "n_records", ON_TIME_SHARE
    ).scalar()
    n_train = when(col("is_training"), col("n_records")).otherwise(0)
    has_enough_samples = col("n_train") >= MIN_TRAINING_RECORDS
    fitted_delay = when(has_enough_samples, col("delay_ms")).otherwise(pooled_delay)
    return (
        histogram.groupBy("topic")
        .agg(F.sum(n_train).alias("n_train"))
        .join(topic_delays, "topic", "left")
        .select(
            "topic",
            when(has_enough_samples, "own").otherwise("pooled").alias("basis"),
            greatest(fitted_delay, lit(0)).alias("delay_ms"),
            "n_train",
        )
    )


def evaluate_allowed_delays(
    allowed_delays: DataFrame, histogram: DataFrame
) -> DataFrame:
    """Add per-topic counts of held-out records and of those exceeding the allowed delay."""
    observed_delays = histogram.withColumnRenamed("delay_ms", "observed_ms")
    n_test = when(~col("is_training"), col("n_records")).otherwise(0)
    n_late = when(col("observed_ms") > col("delay_ms"), n_test).otherwise(0)
    return (
        lookup_join(observed_delays, allowed_delays, ["topic"])
        .groupBy(*allowed_delays.columns)
        .agg(F.sum(n_test).alias("n_test"), F.sum(n_late).alias("n_test_late"))
    )


def source_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far create times are out of order within each partition."""
    return measure_out_of_order_records(
        Archive(spark, data_dir).records().filter(is_countable())
    )


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report producer delays to detect clock skew or buffering that affects window assignment."""
    return summarise_producer_delays(
        Archive(spark, data_dir).records().filter(has_create_time())
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each topic's median and tail delay from create time to arrival."""
    return estimate_delay_quantiles(
        Archive(spark, data_dir).records().filter(is_countable())
    )


def learned_watermark_delay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
) -> DataFrame:
    """Fit, store and evaluate an allowed delay per topic using a time-based train/test split."""
    records = Archive(spark, data_dir).records().filter(is_countable())
    records = records.withColumn(
        "is_training", col("appended_at") < timestamp_literal(train_until)
    )
    histogram = checkpoint(delay_histogram(records, "topic", "is_training"))
    table = SnapshotTable(resolve_output_folder(spark, output_dir) / "allowed_delays")
    return evaluate_allowed_delays(
        table.replace(fit_allowed_delays(histogram)), histogram
    )
