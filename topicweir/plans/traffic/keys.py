"""Message key analysis: cardinality, hot keys and partition changes."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from topicweir.functions.records import SOURCE_COLUMNS, is_committed, key_hex
from topicweir.functions.time import HOUR, time_to_bucket, utc_hour_label
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import block_id
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint

TOPIC_KEY = ("topic", "record_key")

# 2^14 registers give a standard error below 1% in at most 16 KB.
SKETCH_BITS = 14

HOT_KEY_THRESHOLD = Fraction(5, 100)
HOT_KEY_TOLERANCE = Fraction(1, 100)

# Hot key candidates are selected within blocks of 1,024 offsets.
_OFFSET_BLOCK_BITS = 10


def estimate_distinct_keys(records: DataFrame) -> DataFrame:
    """Estimate each topic's distinct keys (``n_keys``) per arrival hour and overall (``all``).

    The hourly HyperLogLog sketches are merged for the overall estimate, so the log is scanned once.
    """
    # Hash the keys first, because the sketch would otherwise ignore the empty key.
    sketch = hll_sketch_agg(xxhash64("record_key"), SKETCH_BITS)
    periods = array(utc_hour_label(col("hour_no")), lit("all"))
    return (
        records.groupBy("topic", time_to_bucket("appended_at", HOUR).alias("hour_no"))
        .agg(sketch.alias("sketch"))
        .withColumn("period", explode(periods))
        .groupBy("topic", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_keys"))
    )


def find_hot_keys(
    records: DataFrame,
    threshold: Fraction = HOT_KEY_THRESHOLD,
    tolerance: Fraction = HOT_KEY_TOLERANCE,
) -> DataFrame:
    """Find every key that accounts for at least ``threshold`` of its topic's records.

    Keys below ``threshold - tolerance`` are never returned. The log is scanned once. Each offset
    block is deduplicated, and keys with less than ``tolerance`` of its records are pruned from it.
    As a result, few keys reach the per-key aggregation, and ``n_estimate`` undercounts by less
    than ``tolerance`` times the exact ``n_topic``.
    """

    def has_min_share(
        count_column: str, total_column: str, min_share: Fraction
    ) -> Column:
        return (
            col(count_column) * min_share.denominator
            >= col(total_column) * min_share.numerator
        )

    offset_block = shiftright("record_offset", _OFFSET_BLOCK_BITS).alias("stretch")
    candidate_key = when(
        has_min_share("count", "n_stretch", tolerance), col("record_key")
    )
    key_counts = checkpoint(
        records.groupBy(*SOURCE_COLUMNS, offset_block)
        .agg(
            collect_set(struct("record_offset", "record_key"))["record_key"].alias(
                "keys"
            )
        )
        .withColumn("n_stretch", size("keys"))
        .select(
            *SOURCE_COLUMNS, "stretch", "n_stretch", explode("keys").alias("record_key")
        )
        .groupBy(*SOURCE_COLUMNS, "stretch", "n_stretch", "record_key")
        .count()
        .groupBy("topic", candidate_key.alias("record_key"))
        .agg(F.sum("count").alias("n_estimate"))
    )
    topic_totals = key_counts.groupBy("topic").agg(F.sum("n_estimate").alias("n_topic"))
    candidates = lookup_join(
        key_counts.dropna(subset="record_key"), topic_totals, ["topic"]
    )
    hot_keys = candidates.filter(
        has_min_share("n_estimate", "n_topic", threshold - tolerance)
    )
    return hot_keys.select("topic", key_hex(), "n_topic", "n_estimate")


def find_key_partition_changes(records: DataFrame) -> DataFrame:
    """Return keys that changed partition between consecutive records, with the first change time.

    Each key's history is pre-aggregated in short time blocks and the partial results are then
    merged, so a hot key's full history is never sorted at once.
    """
    occurrences = records.select(*TOPIC_KEY, "appended_at", "partition_no").distinct()
    occurrence = struct("appended_at", "partition_no")
    segments = occurrences.select(
        *TOPIC_KEY,
        block_id(occurrences, "appended_at").alias("block"),
        occurrence.alias("first"),
        occurrence.alias("last"),
        lit(0).alias("n_moves"),
        lit(None).cast("timestamp").alias("first_move_at"),
    )
    key_histories = _merge_key_segments(
        _merge_key_segments(segments, *TOPIC_KEY, "block"), *TOPIC_KEY
    )
    return key_histories.filter(col("n_moves") > 0).select(
        "topic",
        key_hex(),
        col("first.partition_no").alias("first_partition"),
        col("last.partition_no").alias("last_partition"),
        "n_moves",
        "first_move_at",
    )


def _merge_key_segments(segments: DataFrame, *group_columns: str) -> DataFrame:
    """Merge each group's consecutive segments, counting partition changes at their boundaries."""
    previous_partition = lag("last.partition_no").over(
        Window.partitionBy(*group_columns).orderBy("first")
    )
    partition_changed = col("moved")
    changed_at = when(partition_changed, col("first.appended_at")).otherwise(
        col("first_move_at")
    )
    return (
        segments.withColumn("moved", previous_partition != col("first.partition_no"))
        .groupBy(*group_columns)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            (F.sum("n_moves") + count_if(partition_changed)).alias("n_moves"),
            F.min(changed_at).alias("first_move_at"),
        )
    )


def _read_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Archive(spark, data_dir)
        .records()
        .filter(is_committed() & isnotnull("record_key"))
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct message keys in each topic, per hour and overall."""
    return estimate_distinct_keys(_read_keyed_records(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot message keys that dominate a topic and overload one of its partitions."""
    return find_hot_keys(_read_keyed_records(spark, data_dir))


def partition_key_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys that changed partition, which breaks their ordering guarantee."""
    return find_key_partition_changes(_read_keyed_records(spark, data_dir))
