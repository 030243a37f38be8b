"""End-to-end streaming job that discovers sources at runtime and logs their counts per window."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicweir.functions.records import log_message
from topicweir.functions.time import timestamp_literal
from topicweir.operators.admission import clip_bitmaps_to_bounds
from topicweir.operators.discovery import make_catalog_resolver
from topicweir.operators.windows import DEFAULT_WINDOW, count_bitmaps, with_window
from topicweir.sinks.tables import AppendTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS
from topicweir.storage import resolve_output_folder
from topicweir.streaming.intake import ADMISSION_COLUMNS, DiscoveryConfig
from topicweir.streaming.source_windows import SourceWindows

RESTART_AT = datetime(2024, 3, 1, tzinfo=timezone.utc)


class SourceCounts(SourceWindows):
    """Counts and logs each source's records per window, keeping only offset bitmaps."""

    def totals(self) -> DataFrame:
        """Return each closed window's count, as if all input so far were processed in one run.

        This matches the logged count unless late records arrived or the source's bounds narrowed
        after the window was logged.
        """
        if self._closed.numbers() == [self._last_closing()]:
            return self.log.counts.read()
        return count_bitmaps(
            clip_bitmaps_to_bounds(self._closed.read(), self.ledger.bounds())
        )

    def _reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        admitted_df = with_window(self.ledger.admit(batch_df, batch_id), self._window)
        return self._quarantine.timed_bitmaps(admitted_df, batch_id)


def stream_source_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: timedelta = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Stream an archive through the end-to-end job and log each source's count per window."""
    archive = Archive(spark, data_dir)
    job = SourceCounts(
        archive.stream(RECORDS, files_per_batch),
        DiscoveryConfig.from_archive(archive),
        resolve_output_folder(spark, output_dir),
        window,
        grace=None,
        strict=strict,
    )
    job.drain()
    return job.totals().select("*", log_message())


def restart_source_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = RESTART_AT,
    window: timedelta = DEFAULT_WINDOW,
) -> DataFrame:
    """Simulate a restart: stop the streaming job at ``stop_at`` and resume from its saved state.

    The archive is replayed in two parts, without payload columns. Each run uses a new job instance,
    and the two share only the output folder. ``n_before_stop`` counts the records ingested by the
    first run.
    """
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    landing_table = AppendTable(output / "landing", RECORDS.ddl)
    records = archive.records().select(*ADMISSION_COLUMNS)
    polls = archive.polls()

    def create_job(available_polls: DataFrame) -> SourceCounts:
        resolver = make_catalog_resolver(archive.partitions)
        discovery = DiscoveryConfig(archive.registry, resolver, lambda: available_polls)
        return SourceCounts(
            landing_table.stream(), discovery, output, window, grace=None
        )

    is_before_stop = col("appended_at") < timestamp_literal(stop_at)
    landing_table.append(0, records.filter(is_before_stop))
    create_job(polls.filter(col("poll_ts") < timestamp_literal(stop_at))).catch_up()

    landing_table.append(1, records.filter(~is_before_stop))
    resumed_job = create_job(polls)
    resumed_job.drain()

    first_run_df = clip_bitmaps_to_bounds(
        resumed_job.arrived.read([0]), resumed_job.ledger.bounds()
    )
    return (
        resumed_job.log.counts.read()
        .join(
            count_bitmaps(first_run_df, "n_before_stop"),
            ["source_key", "window_start"],
            "left",
        )
        .fillna({"n_before_stop": 0})
    )
