"""Window records from a growing set of sources, using the slowest source's watermark."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp

from topicweir.functions.time import add_duration
from topicweir.operators.admission import clip_bitmaps_to_bounds
from topicweir.operators.watermarks import DEFAULT_IDLE_TIMEOUT
from topicweir.operators.windows import DEFAULT_WINDOW
from topicweir.sources.schemas import RECORDS
from topicweir.storage import Folder
from topicweir.streaming.intake import (
    ADMISSION_COLUMNS,
    DiscoveryConfig,
    SourceStateTable,
)
from topicweir.streaming.windows import WindowJob

# Allowed lateness for records that arrive out of event-time order.
DEFAULT_GRACE = timedelta(seconds=10)


class SourceWindows(WindowJob):
    """Polls for sources before every batch and assigns the admitted records to windows.

    A window closes when the slowest source is ``grace`` past its end, ignoring sources that have
    been idle for ``idle_after``. If ``grace`` is None, windows stay open until the job is drained.

    A ``live`` job unions a heartbeat into the stream, so that polling continues and windows close
    even when no records arrive.
    """

    # Record columns to select in addition to ADMISSION_COLUMNS.
    payload_columns: tuple[str, ...] = ()

    def __init__(
        self,
        records: DataFrame,
        discovery: DiscoveryConfig,
        output: Folder,
        window: timedelta = DEFAULT_WINDOW,
        grace: timedelta | None = DEFAULT_GRACE,
        idle_after: timedelta = DEFAULT_IDLE_TIMEOUT,
        strict: bool = False,
        live: bool = False,
    ):
        records = RECORDS.conform(records).select(
            *ADMISSION_COLUMNS, *self.payload_columns
        )
        if live:
            heartbeat_df = output.spark.readStream.load(format="rate", numPartitions=1)
            heartbeat_df = heartbeat_df.select(current_timestamp().alias("appended_at"))
            records = records.unionByName(heartbeat_df, allowMissingColumns=True)
        super().__init__(records, output, window, strict, cache_batches=live)
        self._grace, self._idle_after = grace, idle_after
        self.ledger = SourceStateTable(output, discovery, self._quarantine)

    def _watermark(self, batch_df: DataFrame) -> Column | None:
        if self._grace is None:
            return None
        return add_duration(
            self.ledger.watermark(batch_df, self._idle_after), -self._grace
        )

    def _settle(self, ready_df: DataFrame, step: int) -> DataFrame:
        """Reapply source bounds, which out-of-order offsets in a later batch may have narrowed."""
        is_first_batch = step <= 1
        return (
            ready_df
            if is_first_batch
            else clip_bitmaps_to_bounds(ready_df, self.ledger.bounds())
        )
