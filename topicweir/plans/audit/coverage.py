"""Ingestion coverage: records that were read, missed, or read after their topic was removed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    when,
)

from topicweir.functions.measures import max_measure, min_measure, total
from topicweir.functions.records import (
    SOURCE_COLUMNS,
    has_create_time,
    is_committed,
    payload_bytes,
)
from topicweir.functions.time import millis_between
from topicweir.operators.admission import (
    admit,
    is_before_start,
    is_past_stop,
    compute_read_bounds,
)
from topicweir.operators.counting import (
    count_records,
    count_with_bytes,
    distinct_records,
)
from topicweir.operators.discovery import discover_sources, get_listing_intervals
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.operators.ordered import with_as_of_aggregates
from topicweir.operators.timeline import Timeline
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint


def reconcile(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Count records and duplicates per topic and outcome. Each row has exactly one ``fate``."""
    outcome = (
        when(isnull("start_offset"), "undiscovered")
        .when(is_before_start(), "before_start")
        .when(~is_committed(), "uncommitted")
        .when(is_past_stop(), "blocked")
        .when(~has_create_time(), "no_create_time")
        .otherwise("counted")
    )
    with_bounds = lookup_join(
        records, compute_read_bounds(records, sources), SOURCE_COLUMNS, "left"
    )
    counts = count_records(
        with_bounds.withColumn("fate", outcome), ["topic", "fate"], n_rows=total(lit(1))
    )
    return counts.withColumn("n_copies", col("n_rows") - col("n_records")).drop(
        "n_rows"
    )


def measure_discovery_losses(
    records: DataFrame, registry: DataFrame, sources: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the discovery delay and lost record count for each source found after the first poll.

    The delay starts once both the source and its oldest registry entry active at discovery exist.
    """
    first_poll_ts = polls.agg(F.min("poll_ts")).scalar()
    late_sources = checkpoint(sources.filter(col("discovered_at") > first_poll_ts))
    # The topic has an active entry at discovery, so its oldest entry not yet removed is active too.
    with_listed_at = with_as_of_aggregates(
        late_sources,
        "discovered_at",
        get_listing_intervals(registry),
        "listed_until",
        ["topic"],
        inclusive=False,
        descending=True,
        listed_at=min_measure("added_at"),
    )
    eligible_at = greatest("created_at", "listed_at").alias("wanted_at")
    discovery_gaps = LookupTable(
        with_listed_at.select(*SOURCE_COLUMNS, "discovered_at", eligible_at),
        SOURCE_COLUMNS,
    )
    appended_at = col("appended_at")
    is_lost = (
        is_committed()
        & (appended_at >= col("wanted_at"))
        & (appended_at < col("discovered_at"))
    )
    lost_counts = count_records(
        discovery_gaps.join(records).filter(is_lost), SOURCE_COLUMNS, "n_lost"
    )
    return (
        discovery_gaps.table.withColumn(
            "wait_ms", millis_between("wanted_at", "discovered_at")
        )
        .join(lost_counts, list(SOURCE_COLUMNS), "left")
        .fillna({"n_lost": 0})
    )


def measure_unlisted_traffic(
    records: DataFrame, registry: DataFrame, polls: DataFrame
) -> DataFrame:
    """Aggregate traffic of topics no poll saw; ``in_registry`` flags those listed between polls."""
    with_next_poll = Timeline(polls, "poll_ts").first_from(
        get_listing_intervals(registry), "added_at", "poll_ts"
    )
    polled_topics = (
        with_next_poll.filter(col("poll_ts") < col("listed_until"))
        .select("topic")
        .distinct()
    )
    unlisted_records = lookup_join(records, polled_topics, ["topic"], "left_anti")
    registered_topics = registry.select(
        col("topic_name").alias("topic"), lit(True).alias("in_registry")
    )
    return (
        distinct_records(unlisted_records, "appended_at", payload_bytes())
        .groupBy("topic")
        .agg(
            count_distinct("partition_no").alias("n_partitions"),
            count("*").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            F.max("appended_at").alias("last_appended_at"),
        )
        .join(registered_topics.distinct(), "topic", "left")
        .fillna({"in_registry": False})
    )


def measure_delisted_traffic(
    records: DataFrame, registry: DataFrame, sources: DataFrame
) -> DataFrame:
    """Aggregate, per source, ingested records whose topic was not registered when they arrived."""
    listing_intervals = get_listing_intervals(registry)
    admitted = admit(
        records.filter(has_create_time()), compute_read_bounds(records, sources)
    )
    # Ingestion starts while the topic is registered, so skip records before its first removal.
    first_removals = (
        listing_intervals.groupBy("topic")
        .agg(F.min("removed_at").alias("removed_at"))
        .dropna()
    )
    candidates = lookup_join(admitted, first_removals, ["topic"])
    candidates = candidates.filter(col("appended_at") >= col("removed_at"))
    traffic = checkpoint(count_with_bytes(candidates, [*SOURCE_COLUMNS, "appended_at"]))
    return (
        with_as_of_aggregates(
            traffic,
            "appended_at",
            listing_intervals,
            "added_at",
            ["topic"],
            until=max_measure("listed_until"),
        )
        .filter(col("until") <= col("appended_at"))
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            F.min("appended_at").alias("first_appended_at"),
            F.max("appended_at").alias("last_appended_at"),
        )
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every archived row as counted by the end-to-end job or excluded with a reason."""
    archive = Archive(spark, data_dir)
    sources = discover_sources(
        archive.registry(), archive.partitions(), archive.polls()
    )
    return reconcile(archive.records(), sources)


def discovery_race_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each new source's discovery delay and the records lost during it."""
    archive = Archive(spark, data_dir)
    registry = archive.registry()
    polls = archive.polls()
    sources = discover_sources(registry, archive.partitions(), polls)
    return measure_discovery_losses(archive.records(), registry, sources, polls)


def unregistered_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find topics that have records but never appeared in a registry poll."""
    archive = Archive(spark, data_dir)
    return measure_unlisted_traffic(
        archive.records(), archive.registry(), archive.polls()
    )


def removed_topic_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic still ingested from topics that were removed from the registry."""
    archive = Archive(spark, data_dir)
    registry = archive.registry()
    sources = discover_sources(registry, archive.partitions(), archive.polls())
    return measure_delisted_traffic(archive.records(), registry, sources)
