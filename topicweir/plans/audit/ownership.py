"""Attribute traffic to the topic's registered owner at arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, struct, when

from topicweir.functions.measures import max_measure
from topicweir.functions.records import is_committed
from topicweir.functions.time import HOUR, bucket_start
from topicweir.operators.counting import count_with_bytes
from topicweir.operators.discovery import get_listing_intervals
from topicweir.operators.intervals import flatten_intervals_by_max
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_running_aggregates
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint


def get_owner_changes(registry: DataFrame) -> DataFrame:
    """Return each topic's ownership ``claim`` effective from ``since``; null while unregistered.

    When registry entries overlap, the latest takes precedence, with ties broken by highest ID.
    """
    ownership_intervals = get_listing_intervals(registry).select(
        "topic",
        col("added_at").alias("since"),
        "listed_until",
        struct("added_at", "entry_id", "owner_team").alias("claim"),
    )
    return flatten_intervals_by_max(
        ownership_intervals, ["topic"], "since", "listed_until", "claim"
    )


def aggregate_usage_by_owner(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Count topics, records and bytes per ``owner_team`` and arrival hour."""
    owner_changes = checkpoint(get_owner_changes(registry))
    traffic = _aggregate_by_ownership_interval(records, owner_changes)
    combined = traffic.unionByName(owner_changes, allowMissingColumns=True)
    combined = combined.withColumn("is_traffic", isnotnull("n_records"))
    last_change = max_measure(when(~col("is_traffic"), struct("since", "claim")))
    return (
        with_running_aggregates(
            checkpoint(combined), ["topic"], ["since", "is_traffic"], held=last_change
        )
        .filter(col("is_traffic") & isnotnull("held.claim"))
        .groupBy(
            "held.claim.owner_team", bucket_start("since", HOUR).alias("hour_start")
        )
        .agg(
            count_distinct("topic").alias("n_topics"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )


def _aggregate_by_ownership_interval(
    records: DataFrame, owner_changes: DataFrame
) -> DataFrame:
    """Aggregate records by topic and ``since``, a timestamp that preserves their hour and owner.

    Each hour's records reduce to one row before its first ownership change and one after its last.
    Only records between two changes in the same hour keep their original timestamp.
    """
    hourly_change_bounds = owner_changes.groupBy(
        "topic", bucket_start("since", HOUR).alias("hour_start")
    ).agg(F.min("since").alias("first_change"), F.max("since").alias("last_change"))
    appended_at = col("appended_at")
    attribution_ts = (
        when(appended_at >= col("last_change"), col("last_change"))
        .when(appended_at >= col("first_change"), appended_at)
        .otherwise(col("hour_start"))
    )
    with_hour = records.withColumn("hour_start", bucket_start(appended_at, HOUR))
    with_bounds = lookup_join(
        with_hour, hourly_change_bounds, ["topic", "hour_start"], "left"
    )
    return count_with_bytes(
        with_bounds.withColumn("since", attribution_ts), ["topic", "since"]
    )


def owner_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each hour's committed records and bytes to the team that owned the topic."""
    archive = Archive(spark, data_dir)
    return aggregate_usage_by_owner(
        archive.records().filter(is_committed()), archive.registry()
    )
