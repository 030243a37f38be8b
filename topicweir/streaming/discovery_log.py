"""Maintain a changelog of discovered sources, from which any poll's result can be reconstructed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, row_number, stack, when
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.measures import total
from topicweir.functions.records import SOURCE_COLUMNS
from topicweir.functions.time import coalesce_min_time
from topicweir.operators.discovery import (
    PartitionResolver,
    TopicProvider,
    make_catalog_resolver,
    get_listed_topics,
    get_source_presence_intervals,
)
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_running_aggregates
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import AppendTable, SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import POLLS, REGISTRY
from topicweir.storage import Folder, checkpoint, resolve_output_folder
from topicweir.streaming.job import StreamJob


class DiscoveryLog:
    """Maintains the ``log`` table, with one row per source change: ``new``, ``gone`` or ``back``.

    ``n_found`` is the number of sources found by the poll, and ``n_reading`` is the cumulative
    number of distinct sources discovered. Polls without changes write no rows.
    """

    def __init__(self, folder: Folder):
        self.table = AppendTable(
            folder / "log",
            "poll_id bigint, poll_ts timestamp, topic string, partition_no int, "
            "change_kind string, n_found bigint, n_reading bigint",
        )
        self._sources = SnapshotTable(
            folder / "sources", "topic string, partition_no int, found bigint"
        )

    def append(self, intervals: DataFrame, polls: DataFrame, batch_id: int) -> None:
        """Log new ``polls``, given each source's presence from ``found_at`` until ``gone_at``."""
        if self._sources.has(batch_id):
            return
        known_sources = self._sources.read(before=batch_id)
        first_poll_ts = polls.agg(F.min("poll_ts")).scalar().alias("poll_ts")
        changes = checkpoint(
            self._changes(intervals, known_sources.select("*", first_poll_ts))
        )
        if changes.isEmpty():
            return

        # Seed the running totals at the first poll with the sources from earlier batches.
        poll_deltas = (
            changes.select("poll_ts", "found", col("is_new").cast("int").alias("new"))
            .union(known_sources.select(first_poll_ts, "found", lit(1)))
            .unionByName(polls, allowMissingColumns=True)
            .groupBy("poll_ts")
            .agg(
                F.min("poll_id").alias("poll_id"),
                *(F.sum(x).alias(x) for x in ("found", "new")),
            )
        )
        totals = with_running_aggregates(
            poll_deltas, [], ["poll_ts"], n_found=total("found"), n_reading=total("new")
        )
        change_kind = (
            when(col("is_new"), "new").when(col("found") > 0, "back").otherwise("gone")
        )
        log_entries = lookup_join(changes, totals.drop("found"), ["poll_ts"]).select(
            "poll_id",
            "poll_ts",
            *SOURCE_COLUMNS,
            change_kind.alias("change_kind"),
            "n_found",
            "n_reading",
        )
        stored_df = self.table.append(batch_id, log_entries)
        delta = when(col("change_kind") == "gone", -1).otherwise(1)
        sources = known_sources.union(stored_df.select(*SOURCE_COLUMNS, delta)).groupBy(
            *SOURCE_COLUMNS
        )
        self._sources.replace(sources.agg(F.sum("found").alias("found")), batch_id)

    @staticmethod
    def _changes(intervals: DataFrame, known_sources: DataFrame) -> DataFrame:
        """Return change events, with ``found`` 1 when a source appears and -1 when it disappears.

        Previously present sources get -1 at the first poll, which cancels out if it also finds them.
        """
        boundary_events = stack(lit(2), "found_at", lit(1), "gone_at", lit(-1))
        retractions = known_sources.withColumns(
            {"found": -col("found"), "was_known": lit(1)}
        )
        source_window = Window.partitionBy(*SOURCE_COLUMNS).orderBy("poll_ts")
        is_new = (row_number().over(source_window) == 1) & isnull("was_known")
        return (
            intervals.select(*SOURCE_COLUMNS, boundary_events.alias("poll_ts", "found"))
            .unionByName(retractions, allowMissingColumns=True)
            .dropna(subset="poll_ts")
            .groupBy(*SOURCE_COLUMNS, "poll_ts")
            .agg(F.sum("found").alias("found"), F.max("was_known").alias("was_known"))
            .select(*SOURCE_COLUMNS, "poll_ts", "found", is_new.alias("is_new"))
            .filter("found != 0")
        )


class PollLogger(StreamJob):
    """Maintains a :class:`DiscoveryLog` for a stream of polls whose batches arrive in time order.

    A poll older than one in an earlier batch cannot be logged and is quarantined. A poll with the
    same timestamp finds the same sources, so it produces no changes.
    """

    def __init__(
        self,
        polls: DataFrame,
        provider: TopicProvider,
        resolver: PartitionResolver,
        output: Folder,
        strict: bool = False,
    ):
        super().__init__(output)
        self._stream = POLLS.conform(polls)
        self._provider = provider
        self._resolver = resolver
        self._quarantine = Quarantine(output, strict)
        self._newest = SnapshotTable(output / "newest_poll", "poll_ts timestamp")
        self.log = DiscoveryLog(output / "discovery")

    def stages(self) -> dict[str, DataStreamWriter]:
        return {"polls": self._stream.writeStream.foreachBatch(self._take)}

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        max_poll_ts = F.max("poll_ts").alias("poll_ts")
        previous_df = self._newest.read(before=batch_id)
        high_watermark = coalesce_min_time(previous_df.agg(max_poll_ts).scalar())
        late_polls = batch_df.filter(col("poll_ts") < high_watermark)
        self._quarantine.reject("polls", late_polls, lit("out_of_order"), batch_id)
        polls = checkpoint(batch_df.filter(col("poll_ts") > high_watermark))
        registry = self._quarantine.named_entries(REGISTRY.conform(self._provider()))
        intervals = get_source_presence_intervals(
            registry, self._resolver(get_listed_topics(registry)), polls
        )
        self.log.append(intervals, polls, batch_id)
        self._newest.replace(
            previous_df.union(polls.select("poll_ts")).agg(max_poll_ts), batch_id
        )


def stream_discovery_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Log the sources that first appear, disappear or reappear at each poll."""
    archive = Archive(spark, data_dir)
    job = PollLogger(
        archive.stream(POLLS, files_per_batch, in_order=True),
        archive.registry,
        make_catalog_resolver(archive.partitions),
        resolve_output_folder(spark, output_dir),
        strict,
    )
    job.catch_up()
    return job.log.table.read()
