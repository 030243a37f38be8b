"""Close windows at recorded poll times and count all late records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, ifnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.measures import min_measure
from topicweir.functions.records import (
    RECORD_ID_COLUMNS,
    SOURCE_COLUMNS,
    is_countable,
    source_key,
)
from topicweir.functions.time import coalesce_min_time, add_duration
from topicweir.operators.counting import with_offset_bit
from topicweir.operators.ordered import with_as_of_aggregates
from topicweir.operators.watermarks import DEFAULT_IDLE_TIMEOUT, compute_poll_watermarks
from topicweir.operators.windows import DEFAULT_WINDOW, SOURCE_WINDOW_KEY, with_window
from topicweir.sinks.tables import AppendTable, SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS
from topicweir.storage import Folder, checkpoint, resolve_output_folder
from topicweir.streaming.job import StreamJob

_BITMAPS_SCHEMA = (
    "topic string, partition_no int, window_start timestamp, word_no bigint, "
    "fired_at timestamp, is_late boolean, bits bigint"
)


class SlowestSourceWindows(StreamJob):
    """Fires a window at the first poll by which every active source has passed its end.

    Batches must be in arrival order; duplicates may arrive at any time. Spark's built-in windows
    silently drop late records and close only between batches, so state is stored in tables:

    - ``progress``: each source's latest create time and arrival time;
    - ``watermarks``: the polls evaluated so far, i.e. those before the latest arrival time;
    - ``open``: offset bitmaps of the windows that have not fired;
    - ``fired``: append-only bitmaps of fired windows and their late records.
    """

    def __init__(
        self,
        records: DataFrame,
        polls: Callable[[], DataFrame],
        output: Folder,
        window: timedelta = DEFAULT_WINDOW,
        idle_after: timedelta = DEFAULT_IDLE_TIMEOUT,
    ):
        super().__init__(output)
        countable = RECORDS.conform(records).filter(is_countable())
        self._records = countable.select(*RECORD_ID_COLUMNS, "record_ts", "appended_at")
        self._polls = polls
        self._window = window
        self._idle_after = idle_after
        self._progress = SnapshotTable(
            output / "progress",
            "topic string, partition_no int, record_ts timestamp, appended_at timestamp",
        )
        self._watermarks = SnapshotTable(
            output / "watermarks", "poll_ts timestamp, watermark timestamp"
        )
        self._open = SnapshotTable(output / "open", _BITMAPS_SCHEMA)
        self._fired = AppendTable(output / "fired", _BITMAPS_SCHEMA)

    def stages(self) -> dict[str, DataStreamWriter]:
        return {"windows": self._records.writeStream.foreachBatch(self._take)}

    def windows(self) -> DataFrame:
        """Return ``fired_at``, ``n_elements`` and ``n_dropped`` for each source and window.

        Polls at or after the latest arrival time are provisional, since records preceding them may
        still arrive. Windows fired by those polls are reported as fired, but stay open until a
        later arrival confirms the result.
        """
        bits, is_late = col("bits"), col("is_late")
        on_time_bits = bit_or(when(~is_late, bits).otherwise(0))
        # A late duplicate of an on-time record does not count as dropped.
        dropped_bits = bit_or(bits).bitwiseXOR(on_time_bits)
        return (
            self._fired.read()
            .unionByName(self._outlook())
            .groupBy(*SOURCE_WINDOW_KEY, "word_no")
            .agg(
                F.max("fired_at").alias("fired_at"),
                bit_count(on_time_bits).alias("n_elements"),
                bit_count(dropped_bits).alias("n_dropped"),
            )
            .groupBy(source_key(), "window_start")
            .agg(
                F.max("fired_at").alias("fired_at"),
                F.sum("n_elements").alias("n_elements"),
                F.sum("n_dropped").alias("n_dropped"),
            )
        )

    def _outlook(self) -> DataFrame:
        """Return open windows with a provisional ``fired_at`` based on the pending polls.

        Assumes that no further records arrive before those polls.
        """
        pending_polls = self._waiting_polls(max(self._open.numbers(), default=-1) + 1)
        watermarks = compute_poll_watermarks(
            self._progress.read(), checkpoint(pending_polls), self._idle_after
        )
        return self._with_fired_at(self._open.read(), watermarks)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        previous_progress = self._progress.read(before=batch_id)
        history = previous_progress.union(batch.select(*previous_progress.columns))
        max_timestamps = (
            F.max(name).alias(name) for name in ("record_ts", "appended_at")
        )
        progress = self._progress.replace(
            history.groupBy(*SOURCE_COLUMNS).agg(*max_timestamps), batch_id
        )
        # More records may share the latest arrival time, so a poll at that time stays pending.
        is_complete = col("poll_ts") < progress.agg(F.max("appended_at")).scalar()
        self._evaluate(
            batch_id, self._waiting_polls(batch_id).filter(is_complete), history
        )

        batch_bitmaps = with_offset_bit(with_window(batch, self._window))
        open_bitmaps = self._open.read(before=batch_id)
        self._fire(
            batch_id, batch_bitmaps.unionByName(open_bitmaps, allowMissingColumns=True)
        )

    def _evaluated_until(self, batch_id: int) -> Column:
        return coalesce_min_time(
            self._watermarks.read(before=batch_id).agg(F.max("poll_ts")).scalar()
        )

    def _waiting_polls(self, batch_id: int) -> DataFrame:
        return self._polls().filter(col("poll_ts") > self._evaluated_until(batch_id))

    def _evaluate(self, batch_id: int, polls: DataFrame, history: DataFrame) -> None:
        new_watermarks = compute_poll_watermarks(
            history, checkpoint(polls), self._idle_after
        )
        previous_watermarks = self._watermarks.read(before=batch_id)
        self._watermarks.replace(
            previous_watermarks.union(
                new_watermarks.select(*previous_watermarks.columns)
            ),
            batch_id,
        )

    def _with_fired_at(self, bitmaps: DataFrame, polls: DataFrame) -> DataFrame:
        bitmaps_with_end = bitmaps.drop("fired_at").withColumn(
            "end", add_duration("window_start", self._window)
        )
        return with_as_of_aggregates(
            bitmaps_with_end,
            "end",
            polls,
            "watermark",
            [],
            descending=True,
            fired_at=min_measure("poll_ts"),
        ).drop("end")

    def _fire(self, batch_id: int, bitmaps: DataFrame) -> None:
        bitmaps_with_fired_at = self._with_fired_at(
            bitmaps, self._watermarks.read(before=batch_id + 1)
        )
        fired_at = col("fired_at")
        is_late = (col("appended_at") > fired_at) | (
            fired_at <= self._evaluated_until(batch_id)
        )
        merged_bitmaps = checkpoint(
            bitmaps_with_fired_at.withColumn("is_late", ifnull(is_late, lit(False)))
            .groupBy(*SOURCE_WINDOW_KEY, "word_no", "fired_at", "is_late")
            .agg(bit_or("bits").alias("bits"))
        )
        self._fired.append(batch_id, merged_bitmaps.filter(fired_at.isNotNull()))
        self._open.replace(merged_bitmaps.filter(fired_at.isNull()), batch_id)


def slowest_source_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: timedelta = DEFAULT_WINDOW,
    idle_after: timedelta = DEFAULT_IDLE_TIMEOUT,
) -> DataFrame:
    """Close windows once the slowest active source has passed them, and count late records."""
    archive = Archive(spark, data_dir)
    records = archive.stream(RECORDS, files_per_batch, in_order=True)
    output = resolve_output_folder(spark, output_dir)
    job = SlowestSourceWindows(records, archive.polls, output, window, idle_after)
    job.catch_up()
    return job.windows()
