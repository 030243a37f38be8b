"""End-to-end streaming job that emits each window's records and logs their count."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from topicweir.functions.records import has_create_time, source_key
from topicweir.operators.counting import with_offset_bit
from topicweir.operators.joins import lookup_join
from topicweir.operators.windows import (
    DEFAULT_WINDOW,
    WINDOW_BITMAPS_SCHEMA,
    group_windows,
    summarise_groups,
    with_window,
)
from topicweir.plans.registry.providers import make_linked_provider
from topicweir.sinks.tables import AppendTable, FilteredStagingTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import HEADERS_TYPE, LINKS, RECORDS
from topicweir.storage import resolve_output_folder
from topicweir.streaming.intake import DiscoveryConfig
from topicweir.streaming.source_windows import SourceWindows


class SourceGroups(SourceWindows):
    """Appends each source's decoded records to ``groups``, one row per closed window.

    Open windows buffer full records, so prefer ``SourceCounts`` when only counts are needed.
    """

    payload_columns = ("record_key", "record_value", "headers")
    held_schema = (
        f"{WINDOW_BITMAPS_SCHEMA}, record_offset bigint, record_ts timestamp, record_key binary, "
        f"record_value binary, headers {HEADERS_TYPE}"
    )

    def __init__(self, *args, **kwargs):
        super().__init__(*args, **kwargs)
        self.arrived = FilteredStagingTable(
            self.arrived.folder, self.held_schema, self._set_aside
        )

    @cached_property
    def groups(self) -> AppendTable:
        return AppendTable(
            self.output / "groups",
            "source_key string, window_start timestamp, window_end timestamp, "
            "records array<struct<record_offset: bigint, record_ts: timestamp, key_text: string, "
            f"value_text: string, headers: {HEADERS_TYPE}>>",
        )

    def _reduce(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Flag records with a create time for buffering, and null each row's unneeded columns."""
        admitted_df = self.ledger.admit(batch_df, batch_id).drop("txn_state")
        df = with_offset_bit(with_window(admitted_df, self._window))
        has_event_time = has_create_time()
        keep_conditions = {
            **dict.fromkeys(("window_start", *self.payload_columns), has_event_time),
            **dict.fromkeys(("timestamp_type", "appended_at"), ~has_event_time),
        }
        masked_columns = {
            name: when(cond, col(name)) for name, cond in keep_conditions.items()
        }
        return df.withColumns({**masked_columns, "is_held": has_event_time})

    def _set_aside(self, missing_create_time_df: DataFrame, step: int) -> None:
        self._quarantine.timed_records(missing_create_time_df, batch_id=step // 2)

    def _pass_on(self, df: DataFrame, step: int) -> None:
        self.groups.append(step, group_windows(df, self._window))


def stream_group_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: timedelta = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Stream each discovered source's decoded records into groups by window, and summarise them."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    records = archive.stream(RECORDS, files_per_batch)
    discovery = DiscoveryConfig.from_archive(archive)
    job = SourceGroups(records, discovery, output, window, grace=None, strict=strict)
    job.drain()
    return summarise_groups(job.groups.read())


def stream_provider_groups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    window: timedelta = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Emit windowed record groups for registered topics and all topics reachable through links."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    provider = make_linked_provider(archive.registry, lambda: archive.read(LINKS))
    discovery = replace(DiscoveryConfig.from_archive(archive), provider=provider)
    records = archive.stream(RECORDS, files_per_batch)
    job = SourceGroups(records, discovery, output, window, grace=None, strict=strict)
    job.drain()
    sources_df = job.ledger.read().select(source_key(), "discovered_at")
    groups_df = lookup_join(
        summarise_groups(job.groups.read()), sources_df, ["source_key"]
    )
    return groups_df.select(
        "source_key", "window_start", "discovered_at", "n_elements", "offsets"
    )
