"""Group a stream by source and window, and emit each window once.

Spark's windowed aggregations silently drop late rows, and can flush their final windows only by
advancing the watermark so far that all subsequent data is late. Instead, micro-batches are appended
to a staging table, and windows are closed by a batch aggregation over it. This lets a later run
continue with subsequent windows.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.records import log_message
from topicweir.functions.time import add_duration
from topicweir.operators.counting import subtract_bitmaps
from topicweir.operators.joins import LookupTable
from topicweir.operators.windows import (
    SOURCE_WINDOW_KEY,
    WINDOW_BITMAPS_SCHEMA,
    count_bitmaps,
)
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import AppendTable, StagingTable, SnapshotTable
from topicweir.storage import Folder
from topicweir.streaming.history import BatchHistory
from topicweir.streaming.job import StreamJob, with_cached_batch


class WindowLog:
    """Writes closed windows to a ``counts`` table for downstream use and to a text ``log``."""

    def __init__(self, output: Folder):
        self.counts = AppendTable(
            output / "counts",
            "source_key string, window_start timestamp, n_elements bigint",
        )
        self._lines = AppendTable(
            output / "log", "message string", format="text", lineSep="\n"
        )

    def write(self, counts_df: DataFrame, batch_id: int) -> None:
        """Store and log the counts for one batch of closed windows."""
        stored_df = self.counts.append(batch_id, counts_df)
        self._lines.append(batch_id, stored_df.select(log_message()))

    def lines(self) -> DataFrame:
        """Read the ``message`` lines back from the text files."""
        return self._lines.read()


class WindowJob(StreamJob):
    """Logs a window when the watermark has passed it, or when the job is drained.

    Every record is accounted for once: in its window's count, or in ``quarantine/late`` if that
    window was already logged. Subclasses define the buffered state and the watermark.

    Batches use even step numbers; odd steps are reserved for a drain after each batch.
    """

    # Schema of the rows buffered until their window closes. Must include the offset bitmap.
    held_schema = WINDOW_BITMAPS_SCHEMA

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        window: timedelta,
        strict: bool = False,
        cache_batches: bool = False,
    ):
        super().__init__(output)
        self._records = records
        self._window = window
        self._cache_batches = cache_batches
        self._quarantine = Quarantine(output, strict)
        self.arrived = StagingTable(output / "arrived", self.held_schema)
        self._open = SnapshotTable(
            output / "open", self.held_schema, retention=timedelta(0)
        )
        self._closed = BatchHistory(
            output / "closed",
            f"{WINDOW_BITMAPS_SCHEMA}, is_late boolean",
            "window_start",
            "window_start",
        )
        self.log = WindowLog(output)

    def stages(self) -> dict[str, DataStreamWriter]:
        process_batch = (
            with_cached_batch(self._take) if self._cache_batches else self._take
        )
        return {"windows": self._records.writeStream.foreachBatch(process_batch)}

    @abstractmethod
    def _reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Reduce a batch to the rows to buffer until their windows close."""

    def _watermark(self, batch_df: DataFrame) -> Column | None:
        """Return the watermark after this batch, or None if no windows should close."""
        return None

    def _closes_on_drain(self) -> Column:
        return lit(True)

    def _settle(self, ready_df: DataFrame, step: int) -> DataFrame:
        """Return the rows to emit from the windows that are ready to close, given current state."""
        return ready_df

    def _pass_on(self, df: DataFrame, step: int) -> None:
        """Write any output besides the counts, using the rows of the closing windows."""

    def _has_ended(self, watermark: Column) -> Column:
        return (add_duration("window_start", self._window) <= watermark).eqNullSafe(
            True
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        if self._last_closing() >= step:
            return
        if self._closed.has(step - 1):
            # The preceding drain may have failed partway, and its retry must not see this batch.
            self._close(step - 1, self._closes_on_drain())
        self.arrived.append(step, self._reduce(batch_df, batch_id))
        if (watermark := self._watermark(batch_df)) is not None:
            self._close(step, self._has_ended(watermark))

    def _finish(self) -> None:
        if (last_step := max([self._last_closing(), *self.arrived.numbers()])) >= 0:
            self._close(last_step | 1, self._closes_on_drain())

    def _last_closing(self) -> int:
        return max(self._open.numbers(), default=-1)

    def _close(self, step: int, is_ready: Column) -> None:
        """Emit the ready windows. The open-window state is written last and commits the step."""
        if (last_committed_step := self._last_closing()) >= step:
            return
        pending_df = self.arrived.read(
            n for n in self.arrived.numbers() if n > last_committed_step
        )
        buffered_df = self._open.read().unionByName(pending_df)
        if not (ready_df := buffered_df.filter(is_ready)).isEmpty():
            self._emit(self._settle(ready_df, step), step)
        self._open.replace(buffered_df.filter(~is_ready), step)
        self.arrived.release()

    def _emit(self, ready_df: DataFrame, step: int) -> None:
        history_df = self._closed.around(ready_df, before=step)
        new_df = subtract_bitmaps(ready_df, history_df, SOURCE_WINDOW_KEY)
        if history_df is None:
            new_df = new_df.withColumn("is_late", lit(False))
        else:
            ready_keys, closed_keys = (
                df.select(*SOURCE_WINDOW_KEY).distinct()
                for df in (ready_df, history_df)
            )
            logged_windows = LookupTable(
                ready_keys.intersect(closed_keys).withColumn("is_late", lit(True)),
                SOURCE_WINDOW_KEY,
            )
            new_df = logged_windows.join(new_df, "left").fillna({"is_late": False})
            ready_df = logged_windows.join(ready_df, "left_anti")

        closed_df = self._closed.append(step, new_df)
        if history_df is not None:
            self._quarantine.late_records(closed_df.filter("is_late"), step)
        self._pass_on(ready_df, step)
        self.log.write(count_bitmaps(closed_df.filter("NOT is_late")), step)
