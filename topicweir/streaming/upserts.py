"""Streaming upserts that maintain tables of known sources and of the latest value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.records import (
    SOURCE_COLUMNS,
    is_committed,
    key_hex,
    value_text,
)
from topicweir.operators.discovery import (
    PartitionResolver,
    TopicProvider,
    make_catalog_resolver,
    get_listed_topics,
    summarise_source_presence,
)
from topicweir.sinks.tables import MergeTable, SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import POLLS, RECORDS
from topicweir.storage import Folder, resolve_output_folder
from topicweir.streaming.job import StreamJob


class KnownSources(StreamJob):
    """Upserts the sources found by each poll into the ``sources`` table, never deleting rows."""

    def __init__(
        self,
        polls: DataFrame,
        provider: TopicProvider,
        resolver: PartitionResolver,
        output: Folder,
    ):
        super().__init__(output)
        self._stream = POLLS.conform(polls)
        self._provider = provider
        self._resolver = resolver
        self._merged_polls = SnapshotTable(
            output / "merged_polls", f"{POLLS.ddl}, batch_id bigint"
        )
        self.table = SnapshotTable(
            output / "sources",
            "topic string, partition_no int, first_seen_at timestamp, last_seen_at timestamp, "
            "n_polls bigint, seen_by_last_poll boolean",
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        return {"polls": self._stream.writeStream.foreachBatch(self.merge)}

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch of polls, skipping those already merged. Polls may arrive in any order."""
        if self.table.has(batch_id):
            return
        polls = self._merged_polls.replace(
            self._merged_polls.read(before=batch_id)
            .unionByName(batch_df.withColumn("batch_id", lit(batch_id)))
            .groupBy("poll_id", "poll_ts")
            .agg(F.min("batch_id").alias("batch_id")),
            batch_id,
        )
        registry_df = self._provider()
        presence_df = summarise_source_presence(
            registry_df,
            self._resolver(get_listed_topics(registry_df)),
            polls.filter(col("batch_id") == batch_id),
        )
        last_poll_ts = polls.agg(F.max("poll_ts")).scalar()
        sources_df = (
            self.table.read(before=batch_id)
            .unionByName(presence_df, allowMissingColumns=True)
            .groupBy(*SOURCE_COLUMNS)
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.max("last_seen_at").alias("last_seen_at"),
                F.sum("n_polls").alias("n_polls"),
            )
            .withColumn("seen_by_last_poll", col("last_seen_at") == last_poll_ts)
        )
        self.table.replace(sources_df, batch_id)


class LatestValues(StreamJob):
    """Keeps the committed value with the highest offset for every source and key.

    A null value deletes its key. It stays in the stored table as a tombstone, so that redelivery
    of an older row cannot restore the key.
    """

    def __init__(self, records: DataFrame, output: Folder):
        super().__init__(output)
        keyed_df = RECORDS.conform(records).filter(
            is_committed() & isnotnull("record_key")
        )
        self._changes = keyed_df.select(
            *SOURCE_COLUMNS, "record_key", "record_offset", "record_value"
        )
        self.table = MergeTable(
            output / "latest_values",
            "topic string, partition_no int, record_key binary, record_offset bigint, "
            "record_value binary",
            _get_latest_per_key,
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        return {"values": self._changes.writeStream.foreachBatch(self._merge)}

    def values(self) -> DataFrame:
        """Return the current keys and their decoded values, excluding tombstones."""
        active_df = self.table.read().filter(isnotnull("record_value"))
        return active_df.select(
            *SOURCE_COLUMNS, key_hex(), "record_offset", value_text()
        )

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, batch_df)


def _get_latest_per_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SOURCE_COLUMNS, "record_key").agg(
        F.max("record_offset").alias("record_offset"),
        max_by("record_value", "record_offset").alias("record_value"),
    )


def source_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run only discovery, upserting each poll's results into a persistent table of sources."""
    archive = Archive(spark, data_dir)
    job = KnownSources(
        archive.stream(POLLS, files_per_batch),
        archive.registry,
        make_catalog_resolver(archive.partitions),
        resolve_output_folder(spark, output_dir),
    )
    job.catch_up()
    return job.table.read()


def stream_latest_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest value per key, treating null values as deletes."""
    records = Archive(spark, data_dir).stream(RECORDS, files_per_batch)
    job = LatestValues(records, resolve_output_folder(spark, output_dir))
    job.catch_up()
    job.table.compact()
    return job.values()
