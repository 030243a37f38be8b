"""Run the end-to-end pipeline with one reader per descriptor sent by external resolvers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.measures import max_measure, min_measure
from topicweir.functions.records import (
    SOURCE_COLUMNS,
    create_time_verdict,
    is_committed,
    is_open,
    source_key,
)
from topicweir.operators.admission import resolve_offset_bounds
from topicweir.operators.cover import join_covering_ranges
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.operators.ordered import aggregate_as_of_sparse
from topicweir.operators.windows import DEFAULT_WINDOW, with_window
from topicweir.sinks.quarantine import Quarantine, missing_timestamp_record
from topicweir.sinks.tables import AppendTable, MergeTable, SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import DESCRIPTOR_FEED, DESCRIPTORS, RECORDS
from topicweir.storage import Folder, checkpoint, resolve_output_folder
from topicweir.streaming.history import SeenRecords
from topicweir.streaming.intake import ADMISSION_COLUMNS
from topicweir.streaming.job import StreamJob, with_materialised_batch

_READER_COLUMNS = [*DESCRIPTORS.columns, "opened_at"]

# Maps each reader position derived from records to the function that merges two of its values.
_POSITION_MERGE_FUNCTIONS = {
    "log_end": greatest,
    "open_offset": least,
    "start_time_offset": least,
    "stop_time_offset": least,
}


class DescriptorReaders(StreamJob):
    """Maintains ``counts`` of deliveries and distinct records per source and window.

    Each distinct descriptor in ``descriptor_feed`` opens a reader at its first poll, and readers of
    the same source may overlap. The ids and timestamps of all records are indexed, since a reader
    may start in the past. Each batch counts its own records incrementally, and rereads the index
    only for sources whose readers changed, to apply a correcting delta to their counts.
    """

    def __init__(
        self,
        records: DataFrame,
        descriptor_feed: DataFrame,
        output: Folder,
        window: timedelta = DEFAULT_WINDOW,
        strict: bool = False,
    ):
        super().__init__(output)
        self._records = RECORDS.conform(records).select(*ADMISSION_COLUMNS)
        self._pairs = DESCRIPTOR_FEED.conform(descriptor_feed)
        self._window = window
        self._quarantine = Quarantine(output, strict)
        self._seen = SeenRecords(output / "seen")
        self._index = AppendTable(output / "index", self._records.schema)
        positions_ddl = ", ".join(
            f"{name} bigint" for name in _POSITION_MERGE_FUNCTIONS
        )
        self.readers = SnapshotTable(
            output / "readers",
            f"{DESCRIPTORS.ddl}, opened_at timestamp, {positions_ddl}",
        )
        self.counts = MergeTable(
            output / "counts",
            "source_key string, window_start timestamp, n_elements bigint, n_records bigint",
            _sum_counts,
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        combined = self._records.unionByName(self._pairs, allowMissingColumns=True)
        return {
            "readers": combined.writeStream.foreachBatch(
                with_materialised_batch(self._take)
            )
        }

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        if self.counts.has(batch_id):
            return
        records = batch.filter(isnull("poll_ts")).select(*ADMISSION_COLUMNS)
        new_records = self._index.append(
            batch_id, self._seen.unseen(records, batch_id).distinct()
        )
        previous_readers = self.readers.read(before=batch_id)
        all_readers = checkpoint(
            _with_new_readers(
                previous_readers, self._usable_descriptors(batch, batch_id)
            )
        )
        position_records = new_records.union(
            self._earlier_records(all_readers.filter("is_new"), batch_id)
        )
        updated_readers = self.readers.replace(
            _update_positions(all_readers, position_records), batch_id
        )

        old_bounds = resolve_offset_bounds(previous_readers)
        new_bounds = resolve_offset_bounds(updated_readers)
        records_to_recount = self._earlier_records(
            new_bounds.exceptAll(old_bounds).union(old_bounds.exceptAll(new_bounds)),
            batch_id,
        )
        deltas = self._deliveries(new_records.union(records_to_recount), new_bounds, 1)
        if batch_id:
            deltas = deltas.union(self._deliveries(records_to_recount, old_bounds, -1))
        deltas = checkpoint(_sum_counts(deltas))
        invalid_records = deltas.filter("untimed IS NOT NULL AND n_records > 0").select(
            "untimed.*"
        )
        self._quarantine.reject(
            "records", invalid_records, create_time_verdict(), batch_id
        )
        self.counts.merge(batch_id, deltas.filter("untimed IS NULL").drop("untimed"))

    def _usable_descriptors(self, batch: DataFrame, batch_id: int) -> DataFrame:
        feed_rows = batch.filter(isnotnull("poll_ts")).select(*DESCRIPTOR_FEED.columns)
        descriptor = col("source_descriptor")
        has_source = (
            descriptor["topic"].isNotNull() & descriptor["partition_no"].isNotNull()
        )
        verdict = when(descriptor.isNull(), "null_descriptor").otherwise("no_source")
        self._quarantine.reject(
            "pairs", feed_rows.filter(~has_source), verdict, batch_id
        )
        return feed_rows.filter(has_source).selectExpr(
            "source_descriptor.*", "poll_ts AS opened_at"
        )

    def _earlier_records(self, readers: DataFrame, batch_id: int) -> DataFrame:
        """Return the records indexed before ``batch_id`` for the given readers' sources."""
        if (
            batch_id
            and (
                sources := LookupTable(
                    readers.select(*SOURCE_COLUMNS).distinct(), SOURCE_COLUMNS
                )
            ).n_rows
        ):
            return sources.join(self._index.read(range(batch_id)), "left_semi")
        return self._index.read([])

    def _deliveries(
        self, records: DataFrame, ranges: DataFrame, sign: int
    ) -> DataFrame:
        in_bounds = join_covering_ranges(
            records.filter(is_committed()), ranges, "n_readers"
        )
        return with_window(in_bounds, self._window).select(
            source_key(),
            "window_start",
            missing_timestamp_record().alias("untimed"),
            (col("n_readers") * sign).alias("n_elements"),
            lit(sign).alias("n_records"),
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    count_columns = ("n_elements", "n_records")
    totals = counts.groupBy(*counts.drop(*count_columns).columns).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return totals.filter("n_elements != 0 OR n_records != 0")


def _with_new_readers(readers: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Merge descriptors into the readers, keeping the earliest ``opened_at`` for each.

    A reader that is new, or now opens earlier, is flagged ``is_new`` and has null positions.
    """
    combined = readers.withColumn("is_new", lit(False)).unionByName(
        descriptors.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    earliest = F.min(struct("opened_at", "is_new", *_POSITION_MERGE_FUNCTIONS)).alias(
        "first"
    )
    return (
        combined.groupBy(*DESCRIPTORS.columns)
        .agg(earliest)
        .select(*DESCRIPTORS.columns, "first.*")
    )


def _update_positions(readers: DataFrame, records: DataFrame) -> DataFrame:
    """Update each reader's offset positions using additional records from its source."""
    time_bounds = readers.select(
        *SOURCE_COLUMNS, explode(array("start_time", "stop_time")).alias("time")
    )
    time_offsets = aggregate_as_of_sparse(
        time_bounds,
        "time",
        records,
        "record_ts",
        SOURCE_COLUMNS,
        descending=True,
        found=min_measure("record_offset"),
    )
    readers_without_start = readers.filter(
        "start_offset IS NULL AND start_time IS NULL"
    )
    open_times = readers_without_start.select(
        *SOURCE_COLUMNS, col("opened_at").alias("time")
    )
    next_offset = max_measure(col("record_offset") + 1)
    log_end_offsets = aggregate_as_of_sparse(
        open_times,
        "time",
        records,
        "appended_at",
        SOURCE_COLUMNS,
        inclusive=False,
        found=next_offset,
    )
    time_offsets, log_end_offsets = (
        LookupTable(table, [*SOURCE_COLUMNS, "time"])
        for table in (time_offsets, log_end_offsets)
    )
    open_txn_offsets = (
        records.filter(is_open())
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.min("record_offset").alias("found"))
    )

    def merge_position(joined: DataFrame, name: str) -> DataFrame:
        return joined.withColumn(
            name, _POSITION_MERGE_FUNCTIONS[name](name, "found")
        ).drop("found", "time")

    readers = merge_position(
        lookup_join(readers, open_txn_offsets, SOURCE_COLUMNS, "left"), "open_offset"
    )
    for name, lookup, time_column in (
        ("log_end", log_end_offsets, "opened_at"),
        ("start_time_offset", time_offsets, "start_time"),
        ("stop_time_offset", time_offsets, "stop_time"),
    ):
        readers = merge_position(
            lookup.join(readers.withColumn("time", col(time_column)), "left"), name
        )
    return readers.select(*_READER_COLUMNS, *_POSITION_MERGE_FUNCTIONS)


def stream_descriptor_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: timedelta = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Open a reader for each descriptor in a feed, and count deliveries per source and window."""
    archive = Archive(spark, data_dir)
    records = archive.stream(RECORDS, files_per_batch)
    descriptor_feed = archive.stream(DESCRIPTOR_FEED, files_per_batch)
    job = DescriptorReaders(
        records,
        descriptor_feed,
        resolve_output_folder(spark, output_dir),
        window,
        strict,
    )
    job.catch_up()
    return job.counts.compact()
