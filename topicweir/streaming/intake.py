"""Ingest records from sources that are discovered while the stream runs.

Sources cannot be added to a running query, so they are tracked in a state table. The stream
carries all topics; before each batch the registry is polled, new sources are added to the state
table, and the batch is filtered against it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    concat,
    count,
    expr,
    isnotnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.measures import (
    to_agg_columns,
    max_measure,
    min_measure,
    to_merge_measures,
)
from topicweir.functions.records import (
    RECORD_ID_COLUMNS,
    SOURCE_COLUMNS,
    is_countable,
    key_text,
    source_key,
    value_text,
)
from topicweir.functions.time import add_duration
from topicweir.operators.admission import (
    READ_SPEC_COLUMNS,
    admit,
    resolve_offset_bounds,
    is_within_bounds,
    log_position_measures,
)
from topicweir.operators.copies import deduplicate_records
from topicweir.operators.discovery import (
    PartitionResolver,
    TopicProvider,
    make_catalog_resolver,
    discover_with_resolver,
    poll_once,
)
from topicweir.operators.joins import LookupTable
from topicweir.operators.watermarks import DEFAULT_IDLE_TIMEOUT
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import AppendTable, SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS, REGISTRY
from topicweir.storage import Folder, checkpoint, resolve_output_folder
from topicweir.streaming.discovery_log import DiscoveryLog
from topicweir.streaming.history import SeenRecords
from topicweir.streaming.job import StreamJob, with_materialised_batch

# Columns required for admission. Batches are read without column pruning, so streams should drop
# the other columns up front.
ADMISSION_COLUMNS = (
    *RECORD_ID_COLUMNS,
    "record_ts",
    "timestamp_type",
    "appended_at",
    "txn_state",
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DiscoveryConfig:
    """Source discovery settings for a stream. Each callable is invoked again for every batch.

    Without a ``resolver``, a topic's partitions are inferred from the stream. Without ``polls``
    (a table of ``poll_ts``), every batch triggers a poll, timed just before its first record.
    """

    provider: TopicProvider
    resolver: PartitionResolver | None = None
    polls: Callable[[], DataFrame] | None = None

    @classmethod
    def from_archive(cls, archive: Archive) -> DiscoveryConfig:
        return cls(
            archive.registry, make_catalog_resolver(archive.partitions), archive.polls
        )


class SourceStateTable:
    """State table with one row per known source, versioned by batch.

    A source is added when it is discovered or first delivers a row, and is never removed. When the
    stream does its own polling, ``discoveries`` logs the result of each poll.
    """

    def __init__(
        self, output: Folder, discovery: DiscoveryConfig, quarantine: Quarantine
    ):
        self._discovery = discovery
        self._quarantine = quarantine
        self.discoveries = DiscoveryLog(output / "discovery")
        self._table = SnapshotTable(
            output / "sources",
            "topic string, partition_no int, discovered_at timestamp, start_offset bigint, "
            "start_time timestamp, stop_offset bigint, stop_time timestamp, log_end bigint, "
            "open_offset bigint, start_time_offset bigint, stop_time_offset bigint, "
            "highest_offset bigint, progress_ts timestamp, last_appended_at timestamp",
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest source state, or the snapshot preceding batch ``before``."""
        return self._table.read(before)

    def bounds(self) -> DataFrame:
        """Return the currently known offset bounds of each discovered source."""
        return _get_discovered_bounds(self.read())

    def narrowed(self, batch_id: int) -> DataFrame:
        """Return the bounds that a batch narrowed to exclude offsets read by earlier batches."""
        previous_state = self.read(before=batch_id)
        end_offsets = previous_state.select(
            *SOURCE_COLUMNS, (col("highest_offset") + 1).alias("old_end")
        )
        old_bounds = (
            _get_discovered_bounds(previous_state)
            .toDF(*SOURCE_COLUMNS, "old_start", "old_stop")
            .join(end_offsets, list(SOURCE_COLUMNS))
        )
        read_until = least("old_stop", "old_end")
        is_narrowed = expr("start_offset > old_start") | (
            col("stop_offset") < read_until
        )
        was_read = isnotnull("old_end") & (col("old_start") < read_until)
        new_bounds = _get_discovered_bounds(self.read(before=batch_id + 1))
        return (
            new_bounds.join(old_bounds, list(SOURCE_COLUMNS))
            .filter(was_read & is_narrowed)
            .select(*new_bounds.columns)
        )

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Poll, update the state, and return the batch's in-bounds rows, including duplicates.

        A retry reuses the snapshot stored by the first attempt, so it admits the same rows even
        if the registry has changed since.
        """
        if not self._table.has(batch_id):
            self._table.replace(self._next(batch, batch_id), batch_id)
        return admit(batch, _get_discovered_bounds(self.read(before=batch_id + 1)))

    def watermark(
        self, batch: DataFrame, idle_after: timedelta = DEFAULT_IDLE_TIMEOUT
    ) -> Column:
        """Return the slowest active source's progress, capped at the batch's last arrival time."""
        _, last_arrival = _get_arrival_range(batch)
        active_sources = self.read().filter(
            add_duration("last_appended_at", idle_after) > last_arrival
        )
        watermark_micros = active_sources.agg(
            unix_micros(least(F.min("progress_ts"), last_arrival))
        ).first()[0]
        return timestamp_micros(lit(watermark_micros).cast("bigint"))

    def _next(self, batch: DataFrame, batch_id: int) -> DataFrame:
        previous_state = self.read(before=batch_id)
        existing_sources = previous_state.dropna(subset="discovered_at").select(
            *SOURCE_COLUMNS, *READ_SPEC_COLUMNS
        )
        new_sources = self._poll(previous_state, batch, batch_id).join(
            existing_sources, list(SOURCE_COLUMNS), "left_anti"
        )
        sources = LookupTable(
            existing_sources.union(new_sources.select(*existing_sources.columns)),
            SOURCE_COLUMNS,
        )
        _log.info("reading %d sources", sources.n_rows)

        is_read = is_countable() & (col("appended_at") >= col("discovered_at"))
        batch_measures = {
            **log_position_measures(),
            "highest_offset": max_measure("record_offset"),
            "progress_ts": max_measure(when(is_read, col("record_ts"))),
            "last_appended_at": max_measure(when(is_read, col("appended_at"))),
        }
        records = batch.dropna(subset=list(SOURCE_COLUMNS))
        batch_stats = (
            sources.join(records, "left")
            .groupBy(*SOURCE_COLUMNS)
            .agg(*to_agg_columns(batch_measures))
        )
        merge_measures = {
            **{name: min_measure(name) for name in READ_SPEC_COLUMNS},
            **to_merge_measures(batch_measures),
        }
        error_message = concat(
            lit("a stream takes one descriptor per source: "), source_key()
        )
        return (
            previous_state.unionByName(batch_stats, allowMissingColumns=True)
            .unionByName(
                sources.table.withColumn("described", lit(1)), allowMissingColumns=True
            )
            .groupBy(*SOURCE_COLUMNS)
            .agg(
                *to_agg_columns(merge_measures),
                count("described").alias("n_descriptors"),
            )
            .filter(assert_true(col("n_descriptors") <= 1, error_message).isNull())
            .drop("n_descriptors")
        )

    def _poll(
        self, previous_state: DataFrame, batch: DataFrame, batch_id: int
    ) -> DataFrame:
        discovery = self._discovery
        registry = self._quarantine.named_entries(
            REGISTRY.conform(discovery.provider())
        )
        resolver = discovery.resolver or make_catalog_resolver(
            lambda: previous_state.select(*SOURCE_COLUMNS)
            .union(batch.select(*SOURCE_COLUMNS))
            .distinct()
        )
        if discovery.polls:
            return discover_with_resolver(registry, resolver, discovery.polls())
        first_arrival, _ = _get_arrival_range(batch)
        discovered = checkpoint(poll_once(registry, resolver, first_arrival))
        poll = batch.sparkSession.range(batch_id, batch_id + 1, 1, 1).toDF("poll_id")
        intervals = discovered.select(
            *SOURCE_COLUMNS, first_arrival.alias("found_at")
        ).distinct()
        intervals = intervals.withColumn("gone_at", lit(None).cast("timestamp"))
        self.discoveries.append(
            intervals, poll.withColumn("poll_ts", first_arrival), batch_id
        )
        return discovered


def _get_discovered_bounds(source_state: DataFrame) -> DataFrame:
    return resolve_offset_bounds(source_state.dropna(subset="discovered_at"))


def _get_arrival_range(records: DataFrame) -> list[Column]:
    """Return the min and max arrival times as literals, which allow predicate pushdown."""
    arrival_micros = unix_micros("appended_at")
    arrival_range = records.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    return [timestamp_micros(lit(bound).cast("bigint")) for bound in arrival_range]


class RecordIngestion(StreamJob):
    """Appends the discovered sources' committed records, decoded and keyed, to ``records``.

    An archive may deliver a source out of offset order, so a later batch can reveal that stored
    records precede the start offset or are blocked by an open transaction. The affected batches are
    then rewritten without those records, so the table only contains records visible to a reader.
    """

    def __init__(
        self,
        records: DataFrame,
        discovery: DiscoveryConfig,
        output: Folder,
        strict: bool = False,
    ):
        super().__init__(output)
        self._stream = RECORDS.conform(records)
        self._quarantine = Quarantine(output, strict)
        self._seen = SeenRecords(output / "seen")
        self.ledger = SourceStateTable(output, discovery, self._quarantine)
        self.table = AppendTable(
            output / "records",
            "topic string, partition_no int, record_offset bigint, record_ts timestamp, "
            "source_key string, key_text string, value_text string",
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        self.table.finish_revisions()
        projected = self._stream.select(
            *ADMISSION_COLUMNS, "record_key", "record_value"
        )
        return {
            "intake": projected.writeStream.foreachBatch(
                with_materialised_batch(self._append)
            )
        }

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        new_records = self._seen.unseen(self.ledger.admit(batch, batch_id), batch_id)
        deduplicated = deduplicate_records(
            self._quarantine.timed_records(new_records, batch_id)
        )
        decoded = deduplicated.select(
            *RECORD_ID_COLUMNS, "record_ts", source_key(), key_text(), value_text()
        )
        self.table.append(batch_id, decoded)
        if batch_id:
            self._withdraw(
                LookupTable(self.ledger.narrowed(batch_id), SOURCE_COLUMNS),
                range(batch_id),
            )

    def _withdraw(self, narrowed_bounds: LookupTable, batch_ids: range) -> None:
        if not narrowed_bounds.n_rows:
            return
        is_out_of_bounds = isnotnull("start_offset") & ~is_within_bounds()
        out_of_bounds = narrowed_bounds.join(
            self.table.read_numbered(batch_ids)
        ).filter(is_out_of_bounds)
        for (batch_id,) in out_of_bounds.select("batch_id").distinct().collect():
            stored = self.table.read([batch_id])
            in_bounds = narrowed_bounds.join(stored, "left").filter(~is_out_of_bounds)
            self.table.revise(batch_id, in_bounds.select(*stored.columns))


def dynamic_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stream the committed records of every discovered source, decoded and keyed, to a table."""
    archive = Archive(spark, data_dir)
    job = RecordIngestion(
        archive.stream(RECORDS, files_per_batch),
        DiscoveryConfig.from_archive(archive),
        resolve_output_folder(spark, output_dir),
        strict,
    )
    job.catch_up()
    return job.table.read()
