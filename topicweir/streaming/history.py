"""State from earlier micro-batches, used to detect duplicates however late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from topicweir.functions.measures import Measure, max_measure, min_measure
from topicweir.functions.records import SOURCE_COLUMNS
from topicweir.operators.counting import build_offset_bitmaps, with_offset_bit
from topicweir.operators.joins import lookup_join
from topicweir.sinks.tables import AppendTable
from topicweir.storage import Folder


class BatchHistory(AppendTable):
    """Stores batches whose rows each cover a time range from column ``first`` to column ``last``.

    Each batch's overall time range is cached so that lookups can skip non-overlapping batches.
    """

    def __init__(self, folder: Folder, schema: str, first: str, last: str):
        super().__init__(folder, schema)
        self._first, self._last = first, last
        self._spans: dict[int, tuple[int, int]] = {}
        self._unmeasured = set(self.numbers())

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        stored_df = super().append(batch_id, df)
        self._unmeasured.add(batch_id)
        return stored_df

    def around(self, df: DataFrame, before: int) -> DataFrame | None:
        """Return earlier batches' rows that overlap ``df`` in time, or None if no batch overlaps."""
        self._measure({batch_id for batch_id in self._unmeasured if batch_id < before})
        spans = {
            batch_id: span
            for batch_id, span in self._spans.items()
            if batch_id < before
        }
        start, end = df.agg(*self._span()).first() if spans else (None, None)
        if start is None:
            return None
        overlapping_ids = [
            batch_id
            for batch_id, (first, last) in spans.items()
            if first <= end and start <= last
        ]
        start, end = (timestamp_micros(lit(bound)) for bound in (start, end))
        overlaps = (col(self._first) <= end) & (col(self._last) >= start)
        return self.read(overlapping_ids).filter(overlaps) if overlapping_ids else None

    def _measure(self, batch_ids: set[int]) -> None:
        if batch_ids:
            spans = self.read_numbered(batch_ids).groupBy("batch_id").agg(*self._span())
            self._spans.update(
                {batch_id: (first, last) for batch_id, first, last in spans.collect()}
            )
            self._unmeasured -= batch_ids

    def _span(self) -> list:
        return [unix_micros(F.min(self._first)), unix_micros(F.max(self._last))]


def arrival_time_measures() -> dict[str, Measure]:
    """Return measures for the ``first`` and ``last`` arrival times of a bitmap's records."""
    return {"first": min_measure("appended_at"), "last": max_measure("appended_at")}


class SeenRecords:
    """Tracks a stream's seen offsets as bitmaps. Duplicates must have the same ``appended_at``."""

    def __init__(self, folder: Folder):
        bitmap_ddl = "topic string, partition_no int, word_no bigint, bits bigint"
        schema = f"{bitmap_ddl}, first timestamp, last timestamp"
        self._history = BatchHistory(folder, schema, "first", "last")

    def unseen(
        self, records: DataFrame, batch_id: int, bitmaps: DataFrame | None = None
    ) -> DataFrame:
        """Record a batch and return its rows unseen in earlier batches, keeping in-batch duplicates.

        Pass the batch's offset ``bitmaps``, with :func:`arrival_time_measures`, to avoid a scan.
        """
        if bitmaps is None:
            bitmaps = build_offset_bitmaps(records, **arrival_time_measures())
        current_bitmaps = self._history.append(batch_id, bitmaps)
        previous_bitmaps = self._history.around(current_bitmaps, before=batch_id)
        if previous_bitmaps is None:
            return records
        join_keys = [*SOURCE_COLUMNS, "word_no"]
        is_seen = col("bits").bitwiseAND(zeroifnull("seen")) != 0
        seen_bitmaps = previous_bitmaps.groupBy(*join_keys).agg(
            bit_or("bits").alias("seen")
        )
        overlapping_bitmaps = (
            current_bitmaps.join(seen_bitmaps, join_keys)
            .filter(is_seen)
            .select(*join_keys, "seen")
        )
        joined_df = lookup_join(
            with_offset_bit(records), overlapping_bitmaps, join_keys, "left"
        )
        return joined_df.filter(~is_seen).select(*records.columns)
