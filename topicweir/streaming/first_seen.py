"""Streaming deduplication of resent messages and of source descriptors from repeated polls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, isnotnull, isnull, when
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.records import (
    RECORD_ID_COLUMNS,
    SOURCE_COLUMNS,
    is_committed,
    last_header,
)
from topicweir.operators.discovery import with_bootstrap_servers_string
from topicweir.sinks.tables import AppendTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import DESCRIPTOR_FEED, DESCRIPTORS, RECORDS
from topicweir.storage import Folder, resolve_output_folder
from topicweir.streaming.job import StreamJob, append_stateful


class FirstSeenDeduplicator(StreamJob):
    """Appends each key once, with its minimum ``order_col`` in the first batch that contains it.

    Key state never expires. ``dropDuplicates`` would pick an arbitrary row from that batch and
    shuffle every duplicate of a hot key to one task; an aggregation avoids both. Because it emits
    a key in every batch that updates it, the state also tracks the key's first and last batch
    timestamps. The key is new when they are equal.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], order_col: str, output: Folder
    ):
        super().__init__(output)
        self._rows = df.select(*keys, order_col)
        self._keys = keys
        self._position = order_col
        self.table = AppendTable(output / "first_seen", self._rows.schema)

    def stages(self) -> dict[str, DataStreamWriter]:
        new_keys = (
            self._rows.withColumn("batch_time", current_timestamp())
            .groupBy(*self._keys)
            .agg(
                F.min(self._position).alias(self._position),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .drop("is_new")
        )
        return {
            "first_seen": new_keys.writeStream.outputMode("update").foreachBatch(
                self._append
            )
        }

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        append_stateful(self.table, batch_id, batch_df)


def deduplicate_descriptors(
    descriptor_feed: DataFrame, output: Folder
) -> FirstSeenDeduplicator:
    """Build a job that emits each distinct descriptor in a feed of poll results once.

    All fields form the key, so the same partition with different bounds is a distinct descriptor.
    """
    non_null_df = DESCRIPTOR_FEED.conform(descriptor_feed).filter(
        isnotnull("source_descriptor")
    )
    descriptors = non_null_df.select(
        "source_descriptor.*", col("poll_ts").alias("seen_at")
    )
    return FirstSeenDeduplicator(
        descriptors, list(DESCRIPTORS.columns), "seen_at", output
    )


def deduplicate_messages(
    records: DataFrame, output: Folder, id_header: str = "msg-id"
) -> FirstSeenDeduplicator:
    """Build a job that keeps the first committed record per source and message ID.

    Each source must arrive in offset order across batches. A record without a message ID is
    treated as a distinct message, keyed by its offset.
    """
    committed_df = RECORDS.conform(records).filter(is_committed())
    messages = committed_df.withColumn("message_id", last_header(id_header)).withColumn(
        "own_offset", when(isnull("message_id"), col("record_offset"))
    )
    return FirstSeenDeduplicator(
        messages, [*SOURCE_COLUMNS, "message_id", "own_offset"], "record_offset", output
    )


def stream_discovery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate an unbounded feed of poll results into a table with one row per descriptor."""
    descriptor_feed = Archive(spark, data_dir).stream(DESCRIPTOR_FEED, files_per_batch)
    job = deduplicate_descriptors(
        descriptor_feed, resolve_output_folder(spark, output_dir)
    )
    job.catch_up()
    return with_bootstrap_servers_string(job.table.read())


def stream_message_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate messages that a producer resent at a new offset."""
    records = Archive(spark, data_dir).stream(RECORDS, files_per_batch, in_order=True)
    job = deduplicate_messages(records, resolve_output_folder(spark, output_dir))
    job.catch_up()
    return job.table.read().select(
        *RECORD_ID_COLUMNS, F.hex("message_id").alias("message_id_hex")
    )
