"""Count streamed records per source and window without a registry, and log each window once."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from topicweir.functions.measures import max_measure
from topicweir.functions.records import RECORD_ID_COLUMNS, is_countable, is_future_dated
from topicweir.functions.time import MINUTE, time_to_bucket, add_duration
from topicweir.operators.counting import build_offset_bitmaps
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_running_aggregates
from topicweir.operators.windows import (
    DEFAULT_WINDOW,
    WINDOW_BITMAPS_SCHEMA,
    with_window,
)
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS
from topicweir.storage import Folder, resolve_output_folder
from topicweir.streaming.windows import WindowJob

DEFAULT_DELAY = MINUTE
DEFAULT_WATERMARK_INTERVAL = 10 * MINUTE


class WindowCounts(WindowJob):
    """Counts the committed records. Windows stay open until the job is drained."""

    def __init__(
        self, records: DataFrame, output: Folder, window: timedelta = DEFAULT_WINDOW
    ):
        super().__init__(_select_countable_records(records), output, window)

    def _reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return build_offset_bitmaps(
            with_window(batch_df, self._window), ["window_start"]
        )


class FinalWindows(WindowJob):
    """Closes a window once the stream's maximum create time is ``delay`` past the window's end.

    The watermark advances at the end of each ``span`` of arrival time, as if each span were a
    separate batch. Lateness therefore depends only on the data, not on file or trigger boundaries.
    Late records go to ``quarantine/dropped``. Windows close when the job is drained, and in a
    ``live`` job also after every trigger, but never before the watermark has passed them.
    """

    held_schema = f"{WINDOW_BITMAPS_SCHEMA}, span_no bigint"

    def __init__(
        self,
        records: DataFrame,
        output: Folder,
        window: timedelta = DEFAULT_WINDOW,
        delay: timedelta = DEFAULT_DELAY,
        span: timedelta = DEFAULT_WATERMARK_INTERVAL,
        strict: bool = False,
        live: bool = False,
    ):
        super().__init__(
            _select_countable_records(records),
            output,
            window,
            strict,
            cache_batches=live,
        )
        self._delay = delay
        self._span = span
        self._live = live
        self._progress = SnapshotTable(
            output / "progress", "span_no bigint, watermark timestamp"
        )

    def _reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # A single far-future record would advance the watermark and close every window.
        future_dated_df = batch_df.filter(is_future_dated()).distinct()
        self._quarantine.reject(
            "records", future_dated_df, lit("dated_ahead"), batch_id
        )
        span_no = time_to_bucket("appended_at", self._span)
        valid_df = batch_df.filter(~is_future_dated()).withColumn("span_no", span_no)
        watermarks_df = valid_df.select(
            "span_no", add_duration("record_ts", -self._delay)
        )
        by_span = (
            self._progress.read(before=batch_id).union(watermarks_df).groupBy("span_no")
        )
        self._progress.replace(
            by_span.agg(F.max("watermark").alias("watermark")), batch_id
        )
        return build_offset_bitmaps(
            with_window(valid_df, self._window), ["window_start", "span_no"]
        )

    def _watermark(self, batch_df: DataFrame) -> Column | None:
        return self._newest_watermark() if self._live else None

    def _closes_on_drain(self) -> Column:
        return self._has_ended(self._newest_watermark())

    def _newest_watermark(self) -> Column:
        watermark_micros = (
            self._progress.read().agg(unix_micros(F.max("watermark"))).first()[0]
        )
        return timestamp_micros(lit(watermark_micros).cast("bigint"))

    def _settle(self, ready_df: DataFrame, step: int) -> DataFrame:
        span_start_watermarks_df = with_running_aggregates(
            self._progress.read(),
            [],
            ["span_no"],
            inclusive=False,
            watermark=max_measure("watermark"),
        )
        watermarked_df = lookup_join(ready_df, span_start_watermarks_df, ["span_no"])
        is_late = self._has_ended(col("watermark"))
        self._quarantine.late_records(
            watermarked_df.filter(is_late), step, kind="dropped"
        )
        return watermarked_df.filter(~is_late)


def _select_countable_records(records: DataFrame) -> DataFrame:
    countable_df = RECORDS.conform(records).filter(is_countable())
    return countable_df.select(*RECORD_ID_COLUMNS, "record_ts", "appended_at")


def log_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: timedelta = DEFAULT_WINDOW,
) -> DataFrame:
    """Stream an archive and write one log line per source and window to text files."""
    records = Archive(spark, data_dir).stream(RECORDS, files_per_batch)
    job = WindowCounts(records, resolve_output_folder(spark, output_dir), window)
    job.drain()
    return job.log.lines()


def final_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: timedelta = DEFAULT_WINDOW,
    delay: timedelta = DEFAULT_DELAY,
    span: timedelta = DEFAULT_WATERMARK_INTERVAL,
    strict: bool = False,
) -> DataFrame:
    """Emit each window's count once, when the delayed global watermark passes its end."""
    records = Archive(spark, data_dir).stream(RECORDS, files_per_batch)
    job = FinalWindows(
        records, resolve_output_folder(spark, output_dir), window, delay, span, strict
    )
    job.drain()
    return job.log.counts.read()
