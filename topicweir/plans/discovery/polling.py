"""Replay poll history to reconstruct each poll's snapshot and newly discovered sources."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, zeroifnull

from topicweir.functions.measures import total
from topicweir.functions.records import SOURCE_COLUMNS
from topicweir.functions.time import timestamp_literal
from topicweir.operators.discovery import (
    discover_sources,
    compute_topic_deltas,
    with_first_poll,
    with_poll_id,
)
from topicweir.operators.ordered import with_running_aggregates
from topicweir.operators.timeline import Timeline
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.storage import Folder, resolve_output_folder


class PollHistory:
    """Per-poll descriptor snapshots, stored as deltas between polls.

    Consecutive snapshots are nearly identical, so storing them in full would duplicate the catalog
    for every poll.
    """

    def __init__(self, folder: Folder):
        self._partitions = SnapshotTable(folder / "partitions")
        self._steps = SnapshotTable(folder / "topic_steps")

    def write(
        self, registry: DataFrame, partitions: DataFrame, polls: DataFrame
    ) -> None:
        timeline = Timeline(polls, "poll_ts")
        polled_partitions = self._partitions.replace(
            with_first_poll(partitions, timeline)
        )
        self._steps.replace(compute_topic_deltas(registry, timeline, polled_partitions))

    def snapshot(self, poll_ts: datetime) -> DataFrame:
        """Return the sources visible to the poll at ``poll_ts``, once per matching registry entry."""
        is_at_or_before_poll = col("poll_ts") <= timestamp_literal(poll_ts)
        registered_topics = (
            self._steps.read()
            .filter(is_at_or_before_poll)
            .groupBy("topic")
            .agg(F.sum("new_listings").alias("n_listings"))
            .filter(col("n_listings") > 0)
        )
        sources = (
            self._partitions.read()
            .filter(is_at_or_before_poll)
            .join(registered_topics, "topic")
        )
        return sources.select(
            *SOURCE_COLUMNS, explode(sequence(lit(1), "n_listings"))
        ).drop("col")

    def sizes(self, polls: DataFrame) -> DataFrame:
        """Return ``n_names``, ``n_descriptors``, ``n_sources`` and ``n_new`` for each poll."""
        topic_deltas = self._steps.read()
        counts_after = _topic_snapshot_counts(col("n_listings"), col("n_partitions"))
        counts_before = _topic_snapshot_counts(
            col("n_listings") - col("new_listings"),
            col("n_partitions") - col("new_partitions"),
        )
        count_deltas = topic_deltas.select(
            "poll_ts",
            *(
                (counts_after[name] - counts_before[name]).alias(name)
                for name in counts_after
            ),
        )
        discoveries = topic_deltas.select(
            col("next_listed_at").alias("poll_ts"), col("new_partitions").alias("n_new")
        )
        poll_deltas = (
            count_deltas.unionByName(discoveries.dropna(), allowMissingColumns=True)
            .unionByName(polls.select("poll_ts"), allowMissingColumns=True)
            .groupBy("poll_ts")
            .agg(
                *(
                    zeroifnull(F.sum(name)).alias(name)
                    for name in [*counts_after, "n_new"]
                )
            )
        )
        sizes = with_running_aggregates(
            poll_deltas, [], ["poll_ts"], **{name: total(name) for name in counts_after}
        )
        return polls.join(sizes, "poll_ts").select(
            "poll_id", "poll_ts", *counts_after, "n_new"
        )


def _topic_snapshot_counts(
    n_listings: Column, n_partitions: Column
) -> dict[str, Column]:
    """Build expressions for one topic's name, descriptor and source counts in a snapshot."""
    return {
        "n_names": n_listings,
        "n_descriptors": n_listings * n_partitions,
        "n_sources": when(n_listings > 0, n_partitions).otherwise(0),
    }


def discovery_poll(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the poll history and report each snapshot's size and growth."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    registry = Quarantine(output, strict).named_entries(archive.registry())
    polls = archive.polls()
    history = PollHistory(output / "poll_history")
    history.write(registry, archive.partitions(), polls)
    return history.sizes(polls)


def discovery_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per source, with the timestamp and ID of the poll that discovered it."""
    archive = Archive(spark, data_dir)
    polls = archive.polls()
    sources = discover_sources(archive.registry(), archive.partitions(), polls)
    sources_with_poll_id = with_poll_id(
        sources.withColumn("poll_ts", col("discovered_at")), polls
    )
    return sources_with_poll_id.select(*SOURCE_COLUMNS, "discovered_at", "poll_id")
