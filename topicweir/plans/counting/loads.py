"""Incrementally update per-minute counts from periodic loads, including late-arriving records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    flatten,
    size,
    struct,
)

from topicweir.functions.measures import array_sum
from topicweir.functions.records import is_countable, source_key
from topicweir.functions.time import MINUTE, time_to_bucket, bucket_to_time
from topicweir.operators.counting import count_bits, subtract_bitmaps, with_offset_bit
from topicweir.operators.windows import (
    SOURCE_WINDOW_KEY,
    WINDOW_BITMAPS_SCHEMA,
    with_window,
)
from topicweir.sinks.tables import AppendTable, MergeTable
from topicweir.sources.archive import Archive
from topicweir.storage import Folder, ScratchSpace, resolve_output_folder

LOAD_INTERVAL = timedelta(minutes=30)

_COUNTS_SCHEMA = (
    "source_key string, window_start timestamp, n_elements bigint, n_first bigint, n_loads bigint, "
    "last_load_start timestamp, parts array<struct<load_start: timestamp, n: bigint>>"
)


class IncrementalCounts:
    """A persistent table of counts per source and window, updated one load at a time.

    A load contains all records that arrived in one epoch-aligned interval. Merged offsets are
    tracked, so a load split across several runs still counts as a single load.
    """

    def __init__(
        self,
        folder: Folder,
        window: timedelta = MINUTE,
        load_span: timedelta = LOAD_INTERVAL,
    ):
        self._window, self._span = window, load_span
        self._merged = AppendTable(
            folder / "offsets", f"{WINDOW_BITMAPS_SCHEMA}, load bigint"
        )
        self.table = MergeTable(folder, _COUNTS_SCHEMA, _combine)

    def merge_loads(self, records: DataFrame) -> None:
        """Merge unprocessed ``records`` into the counts, oldest load first.

        Each load's new records are merged atomically. The input is scanned once, regardless of
        how many loads it spans.
        """
        # Replay the last batch: a previous run may have failed after writing its offsets but
        # before merging its counts.
        last_batch_id = max(self._merged.numbers(), default=-1)
        if last_batch_id >= 0:
            self._merge_counts(last_batch_id)
        offsets = with_offset_bit(with_window(records, self._window))
        offsets = offsets.withColumn("load", time_to_bucket("appended_at", self._span))
        with ScratchSpace(records.sparkSession) as scratch:
            new_offsets = scratch.table(
                subtract_bitmaps(
                    offsets, self._merged.read(), [*SOURCE_WINDOW_KEY, "load"]
                )
            )
            loads = sorted(
                row.load for row in new_offsets.select("load").distinct().collect()
            )
            for batch_id, load in enumerate(loads, start=last_batch_id + 1):
                self._merged.append(batch_id, new_offsets.filter(col("load") == load))
                self._merge_counts(batch_id)

    def _merge_counts(self, batch_id: int) -> None:
        counts = count_bits(
            self._merged.read([batch_id]), [*SOURCE_WINDOW_KEY, "load"], "n"
        )
        part = struct(bucket_to_time(col("load"), self._span).alias("load_start"), "n")
        changes = counts.select(
            source_key(), "window_start", array(part).alias("parts")
        )
        self.table.merge(batch_id, changes)


def _combine(counts: DataFrame) -> DataFrame:
    load_starts = col("parts.load_start")
    first_load_parts = F.filter(
        "parts", lambda part: part["load_start"] == array_min(load_starts)
    )
    return (
        counts.groupBy("source_key", "window_start")
        .agg(flatten(collect_list("parts")).alias("parts"))
        .select(
            "source_key",
            "window_start",
            array_sum(col("parts.n")).alias("n_elements"),
            array_sum(first_load_parts["n"]).alias("n_first"),
            size(array_distinct(load_starts)).cast("bigint").alias("n_loads"),
            array_max(load_starts).alias("last_load_start"),
            "parts",
        )
    )


def window_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: timedelta = MINUTE,
    load_span: timedelta = LOAD_INTERVAL,
) -> DataFrame:
    """Upsert the archive's loads, oldest first, into a table of per-minute source counts."""
    records = Archive(spark, data_dir).records().filter(is_countable())
    counts = IncrementalCounts(
        resolve_output_folder(spark, output_dir) / "window_counts", window, load_span
    )
    counts.merge_loads(records)
    return counts.table.compact().drop("parts")
