"""Track topic throughput and detect idle partitions.

Both jobs merge each batch's previously unseen records into a table. Neither waits for a window to
close, so late records are never dropped and the tables are up to date after every batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, format_string, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.measures import max_measure, min_measure
from topicweir.functions.records import (
    RECORD_ID_COLUMNS,
    SOURCE_COLUMNS,
    is_committed,
    is_countable,
    payload_bytes,
    source_key,
)
from topicweir.functions.time import (
    MINUTE,
    time_to_bucket,
    bucket_start,
    to_interval_string,
    to_micros,
)
from topicweir.operators.counting import count_records, count_with_bytes
from topicweir.sinks.tables import AppendTable, MergeTable, SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS
from topicweir.storage import Folder, resolve_output_folder
from topicweir.streaming.history import SeenRecords
from topicweir.streaming.job import StreamJob

RATE_WINDOW = timedelta(minutes=5)
SESSION_GAP = timedelta(seconds=30)


class SlidingRates(StreamJob):
    """Computes sliding windows from per-source totals in ``slide``-sized arrival time buckets."""

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        window: timedelta = RATE_WINDOW,
        slide: timedelta = MINUTE,
    ):
        if window % slide:
            raise ValueError(
                f"the window {window} is not a multiple of the slide {slide}"
            )
        super().__init__(output)
        committed_df = RECORDS.conform(records).filter(is_committed())
        self._records = committed_df.select(
            *RECORD_ID_COLUMNS, "appended_at", payload_bytes()
        )
        self._window, self._slide = window, slide
        self._seen = SeenRecords(output / "seen")
        self._totals = AppendTable(
            output / "totals",
            "topic string, partition_no int, since timestamp, n_records bigint, n_bytes bigint",
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        return {"rates": self._records.writeStream.foreachBatch(self._append)}

    def rates(self) -> DataFrame:
        """Return record, byte and partition counts per topic and window for the data so far."""
        window = F.window(
            "since", to_interval_string(self._window), to_interval_string(self._slide)
        )
        grouped_totals = self._totals.read().groupBy("topic", window)
        return grouped_totals.agg(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_bytes").alias("n_bytes"),
            count_distinct("partition_no").alias("n_partitions"),
        ).drop("window")

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = self._seen.unseen(batch_df, batch_id)
        bucketed_df = unseen_df.withColumn(
            "since", bucket_start("appended_at", self._slide)
        )
        totals = count_with_bytes(
            bucketed_df, [*SOURCE_COLUMNS, "since"], col("n_bytes")
        )
        self._totals.append(batch_id, totals)


class SourceSessions(StreamJob):
    """Maintains per-source sessions of records whose event times are at most ``gap`` apart.

    A session window over raw records would process each source on a single core. Records in the
    same ``gap``-sized time bucket always share a session, so they are pre-aggregated by bucket and
    then merged into the table, where they extend or connect existing sessions.
    """

    def __init__(
        self, records: DataFrame, output: Folder, gap: timedelta = SESSION_GAP
    ):
        super().__init__(output)
        countable_df = RECORDS.conform(records).filter(is_countable())
        self._records = countable_df.select(
            *RECORD_ID_COLUMNS, "record_ts", "appended_at"
        )
        self._gap = gap
        self._seen = SeenRecords(output / "seen")
        self.table = MergeTable(
            output / "sessions",
            "source_key string, first_ts timestamp, last_ts timestamp, n_records bigint",
            self._join_spells,
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        return {"sessions": self._records.writeStream.foreachBatch(self._merge)}

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen_df = self._seen.unseen(batch_df, batch_id)
        bucketed_df = unseen_df.withColumn(
            "slice_no", time_to_bucket("record_ts", self._gap)
        )
        time_bounds = {
            "first_ts": min_measure("record_ts"),
            "last_ts": max_measure("record_ts"),
        }
        partial_sessions = count_records(
            bucketed_df, [*SOURCE_COLUMNS, "slice_no"], **time_bounds
        )
        self.table.merge(
            batch_id, partial_sessions.select(source_key(), *time_bounds, "n_records")
        )

    def _join_spells(self, partial_sessions: DataFrame) -> DataFrame:
        window_micros = (
            unix_micros("last_ts") - unix_micros("first_ts") + to_micros(self._gap)
        )
        session_window = F.session_window(
            "first_ts", format_string("%s microseconds", window_micros)
        )
        merged_sessions = partial_sessions.groupBy("source_key", session_window).agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n_records").alias("n_records"),
        )
        return merged_sessions.select("source_key", "first_ts", "last_ts", "n_records")


def stream_sliding_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each topic's throughput over five-minute windows that slide every minute."""
    records = Archive(spark, data_dir).stream(RECORDS, files_per_batch)
    job = SlidingRates(records, resolve_output_folder(spark, output_dir))
    job.catch_up()
    return SnapshotTable(job.output / "rates").replace(job.rates())


def stream_source_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize each source's records to show when partitions become idle."""
    records = Archive(spark, data_dir).stream(RECORDS, files_per_batch)
    job = SourceSessions(records, resolve_output_folder(spark, output_dir), gap)
    job.catch_up()
    return job.table.compact()
