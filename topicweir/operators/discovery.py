"""Determine which sources are discovered by polling a registry, and when.

Expanding the registry at every poll would cost O(polls * sources). Instead, each registry row and
each partition is assigned to the first poll that can observe it, and a topic is evaluated only at
the polls where its state changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc,
    expr,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from topicweir.functions.records import SOURCE_COLUMNS
from topicweir.functions.time import coalesce_min_time, coalesce_max_time
from topicweir.operators.joins import lookup_join
from topicweir.operators.timeline import Timeline
from topicweir.sources.schemas import DESCRIPTORS, REGISTRY, RESOLVED_PARTITIONS

TopicProvider = Callable[[], DataFrame]
"""Reloads the requested topics: ``topic_name``, and optionally ``added_at``, ``removed_at``."""

PartitionResolver = Callable[[DataFrame], DataFrame]
"""Maps a table with a ``topic`` column to descriptors: ``topic``, ``partition_no``, any bounds."""


def make_catalog_resolver(load_catalog: Callable[[], DataFrame]) -> PartitionResolver:
    """Create a resolver that returns all partitions of a topic, reloading the catalog per call."""
    return lambda topics: topics.join(load_catalog(), "topic")


def first_partition_resolver(topics: DataFrame) -> DataFrame:
    """Resolve every topic to partition 0 without a catalog lookup."""
    return topics.withColumn("partition_no", lit(0))


def get_current_entries(registry: DataFrame) -> DataFrame:
    """Return the registry rows that have not been removed."""
    return REGISTRY.conform(registry).filter(col("removed_at").isNull())


def get_listing_intervals(registry: DataFrame) -> DataFrame:
    """Return the registry rows with a ``topic`` and a non-empty ``[added_at, listed_until)``."""
    return (
        REGISTRY.conform(registry)
        .withColumnRenamed("topic_name", "topic")
        .withColumns(
            {
                "added_at": coalesce_min_time("added_at"),
                "listed_until": coalesce_max_time("removed_at"),
            }
        )
        .filter(isnotnull("topic") & (col("added_at") < col("listed_until")))
    )


def get_listed_topics(registry: DataFrame) -> DataFrame:
    """Return every distinct ``topic`` that the registry has ever listed."""
    return get_listing_intervals(registry).select("topic").distinct()


def resolve_topics(entries: DataFrame, resolver: PartitionResolver) -> DataFrame:
    """Resolve each registry row to its descriptors. A topic listed twice yields duplicates."""
    topics = entries.select(col("topic_name").alias("topic"))
    return DESCRIPTORS.conform(resolver(topics))


def with_bootstrap_servers_string(descriptors: DataFrame) -> DataFrame:
    """Convert ``bootstrap_servers`` to the comma-separated string that Kafka clients expect."""
    return descriptors.withColumn(
        "bootstrap_servers", array_join("bootstrap_servers", ",")
    )


def with_first_poll(partitions: DataFrame, polls: Timeline) -> DataFrame:
    """Add ``poll_ts``, the first poll at which the partition exists; drop partitions with none."""
    conformed = RESOLVED_PARTITIONS.conform(partitions)
    conformed = conformed.withColumn("created_at", coalesce_min_time("created_at"))
    return polls.first_from(conformed, "created_at", "poll_ts").dropna(
        subset=["poll_ts", *SOURCE_COLUMNS]
    )


def compute_topic_deltas(
    registry: DataFrame, polls: Timeline, partitions: DataFrame | None = None
) -> DataFrame:
    """Return a row per topic and poll at which it gains or loses a listing, or gains a partition.

    ``partitions`` comes from :func:`with_first_poll`. Each row holds the deltas at its ``poll_ts``
    (``new_listings``, ``new_partitions``), the running totals (``n_listings``, ``n_partitions``),
    and ``next_listed_at``: the first poll at or after this one that lists the topic. A topic has
    at most one row per poll, no matter how many input rows reference it.
    """
    listings = get_listing_intervals(registry)
    added = struct(col("added_at").alias("at"), lit(1).alias("new_listings"))
    removed = struct(col("removed_at").alias("at"), lit(-1).alias("new_listings"))
    changes = listings.select("topic", inline(array(added, removed))).dropna(
        subset="at"
    )
    changes = polls.first_from(changes, "at", "poll_ts").select(
        "topic", "poll_ts", "new_listings", lit(0).alias("new_partitions")
    )
    if partitions is not None:
        changes = changes.union(partitions.select("topic", "poll_ts", lit(0), lit(1)))

    asc_window = Window.partitionBy("topic").orderBy("poll_ts")
    desc_window = Window.partitionBy("topic").orderBy(desc("poll_ts"))
    listed_at = when(col("n_listings") > 0, col("poll_ts"))
    return (
        changes.dropna(subset="poll_ts")
        .groupBy("topic", "poll_ts")
        .agg(
            F.sum("new_listings").alias("new_listings"),
            F.sum("new_partitions").alias("new_partitions"),
        )
        .withColumn("n_listings", F.sum("new_listings").over(asc_window))
        .withColumn("n_partitions", F.sum("new_partitions").over(asc_window))
        .withColumn("next_listed_at", F.min(listed_at).over(desc_window))
    )


def discover_sources(
    registry: DataFrame, partitions: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return the ``partitions`` discovered by a poll, with that poll's time as ``discovered_at``.

    A partition is discovered by the first poll at which it exists and the registry lists its topic.
    It remains discovered after the topic is removed. ``registry`` may come from any provider and
    ``partitions`` from any resolver; descriptor bounds are passed through.
    """
    timeline = Timeline(polls, "poll_ts")
    polled_partitions = with_first_poll(partitions, timeline)
    deltas = compute_topic_deltas(registry, timeline, polled_partitions).filter(
        col("new_partitions") > 0
    )
    discoveries = deltas.select(
        "topic", "poll_ts", col("next_listed_at").alias("discovered_at")
    )
    return polled_partitions.join(discoveries.dropna(), ["topic", "poll_ts"]).drop(
        "poll_ts"
    )


def discover_with_resolver(
    registry: DataFrame, resolver: PartitionResolver, polls: DataFrame
) -> DataFrame:
    """Run :func:`discover_sources`, resolving each topic that was ever listed exactly once."""
    return discover_sources(registry, resolver(get_listed_topics(registry)), polls)


def poll_once(
    registry: DataFrame, resolver: PartitionResolver, poll_ts: Column
) -> DataFrame:
    """Compute :func:`discover_with_resolver` for a single poll, with a much smaller query plan."""
    is_listed = (col("added_at") <= poll_ts) & (poll_ts < col("listed_until"))
    topics = (
        get_listing_intervals(registry).filter(is_listed).select("topic").distinct()
    )
    partitions = RESOLVED_PARTITIONS.conform(resolver(topics)).dropna(
        subset=list(SOURCE_COLUMNS)
    )
    return partitions.filter(coalesce_min_time("created_at") <= poll_ts).withColumn(
        "discovered_at", poll_ts
    )


def summarise_source_presence(
    registry: DataFrame, partitions: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return ``first_seen_at``, ``last_seen_at`` and ``n_polls`` for each source seen by a poll."""
    timeline = Timeline(polls, "poll_ts")
    polled_partitions = with_first_poll(partitions, timeline)
    desc_window = Window.partitionBy("topic").orderBy(desc("poll_ts"))
    deltas = compute_topic_deltas(registry, timeline, polled_partitions)
    deltas = deltas.withColumn(
        "until", coalesce_max_time(lag("poll_ts").over(desc_window))
    )
    deltas = timeline.count_before(deltas, "poll_ts", "first_no")
    deltas = timeline.count_before(deltas, "until", "end_no")
    deltas = timeline.last_before(deltas, "until", "last_poll_ts")
    is_listed = col("n_listings") > 0
    last_seen_at = F.max(when(is_listed, col("last_poll_ts"))).over(desc_window)
    n_polls = F.sum(when(is_listed, col("end_no") - col("first_no"))).over(desc_window)
    presence_stats = deltas.select(
        "topic",
        "poll_ts",
        col("next_listed_at").alias("first_seen_at"),
        last_seen_at.alias("last_seen_at"),
        n_polls.alias("n_polls"),
    )
    sources = polled_partitions.groupBy(*SOURCE_COLUMNS).agg(
        F.min("poll_ts").alias("poll_ts")
    )
    return sources.join(presence_stats.dropna(), ["topic", "poll_ts"]).drop("poll_ts")


def get_source_presence_intervals(
    registry: DataFrame, partitions: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return ``[found_at, gone_at)`` for each run of consecutive polls that see a source.

    ``gone_at`` is null if the source is still present at the last poll.
    """
    timeline = Timeline(polls, "poll_ts")
    is_listed = expr("n_listings > 0")
    was_listed = expr("n_listings > new_listings")
    asc_window = Window.partitionBy("topic").orderBy("poll_ts")
    listed_intervals = (
        compute_topic_deltas(registry, timeline)
        .filter(is_listed != was_listed)
        .withColumn("gone_at", lead("poll_ts").over(asc_window))
        .filter(is_listed)
    )
    by_source = with_first_poll(partitions, timeline).groupBy(*SOURCE_COLUMNS)
    return (
        by_source.agg(F.min("poll_ts").alias("exists_at"))
        .join(listed_intervals, "topic")
        .select(
            *SOURCE_COLUMNS,
            greatest("exists_at", "poll_ts").alias("found_at"),
            "gone_at",
        )
        .filter(col("found_at") < coalesce_max_time("gone_at"))
    )


def with_poll_id(df: DataFrame, polls: DataFrame) -> DataFrame:
    """Add the ``poll_id`` for each row's ``poll_ts``, using the lowest id to break ties."""
    poll_ids = polls.groupBy("poll_ts").agg(F.min("poll_id").alias("poll_id"))
    return lookup_join(df, poll_ids, ["poll_ts"])
