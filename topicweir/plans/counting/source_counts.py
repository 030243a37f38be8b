"""End-to-end batch pipeline: discover sources, read from discovery onward, and window records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, zeroifnull

from topicweir.functions.records import (
    MIN_OFFSET,
    SOURCE_COLUMNS,
    is_countable,
    log_message,
)
from topicweir.operators.admission import admit, compute_read_bounds
from topicweir.operators.counting import count_bits
from topicweir.operators.discovery import discover_sources
from topicweir.operators.windows import (
    DEFAULT_WINDOW,
    SOURCE_WINDOW_KEY,
    count_windows,
    group_windows,
    summarise_groups,
    window_columns,
    with_window,
)
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS, REGISTRY
from topicweir.storage import checkpoint, resolve_output_folder


def read_discovered(
    records: DataFrame,
    registry: DataFrame,
    partitions: DataFrame,
    polls: DataFrame,
    quarantine: Quarantine,
) -> DataFrame:
    """Return the rows a consumer polling ``registry`` would have read, including duplicates.

    A schema mismatch fails the job. Registry rows without a name are quarantined.
    """
    records = RECORDS.conform(records)
    registry = REGISTRY.conform(registry)
    sources = discover_sources(quarantine.named_entries(registry), partitions, polls)
    return admit(records, compute_read_bounds(records, sources))


def count_timestamped_records(
    records: DataFrame, window: timedelta, quarantine: Quarantine
) -> DataFrame:
    """Count per source and window, quarantining records with no create time in the same pass."""
    bitmaps = quarantine.timed_bitmaps(with_window(records, window))
    counts = count_bits(bitmaps, SOURCE_WINDOW_KEY, "n_elements")
    return counts.select(*window_columns(window), "n_elements")


def count_discovered(
    records: DataFrame,
    registry: DataFrame,
    partitions: DataFrame,
    polls: DataFrame,
    output_dir: str | None = None,
    window: timedelta = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Write per-window counts for discovered sources to ``source_counts`` and return the table.

    Rerunning with the same ``output_dir`` overwrites the table.
    """
    output = resolve_output_folder(records.sparkSession, output_dir)
    quarantine = Quarantine(output, strict)
    admitted_records = read_discovered(records, registry, partitions, polls, quarantine)
    return SnapshotTable(output / "source_counts").replace(
        count_timestamped_records(admitted_records, window, quarantine)
    )


def get_backfill_bounds(bounds: DataFrame) -> DataFrame:
    """Return each source's offset range before both its start offset and first open transaction."""
    return bounds.select(
        *SOURCE_COLUMNS,
        lit(MIN_OFFSET).alias("start_offset"),
        least("start_offset", "stop_offset").alias("stop_offset"),
    )


def merge_counts(table: SnapshotTable, counts: DataFrame, column: str) -> DataFrame:
    """Merge window counts into the table's ``n_live`` or ``n_history`` column.

    Each count is a total for its full range, so the merge keeps the maximum and is idempotent.
    """
    incoming = counts.select(
        "source_key", "window_start", col("n_elements").alias(column)
    )
    merged = (
        table.read()
        .unionByName(incoming, allowMissingColumns=True)
        .groupBy("source_key", "window_start")
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in ("n_live", "n_history")))
    )
    return table.replace(
        merged.withColumn("n_elements", col("n_live") + col("n_history"))
    )


def _load_inputs(archive: Archive) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    return archive.records(), archive.registry(), archive.partitions(), archive.polls()


def windowed_source_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: timedelta = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Discover sources, read their committed records, and count them per source and window."""
    return count_discovered(
        *_load_inputs(Archive(spark, data_dir)), output_dir, window, strict
    )


def log_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: timedelta = DEFAULT_WINDOW,
    strict: bool = False,
) -> DataFrame:
    """Compute the streaming job's expected log lines in batch, for validating an actual log."""
    quarantine = Quarantine(resolve_output_folder(spark, output_dir), strict)
    admitted_records = read_discovered(
        *_load_inputs(Archive(spark, data_dir)), quarantine
    )
    return count_timestamped_records(admitted_records, window, quarantine).select(
        "source_key", "window_start", log_message()
    )


def group_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: timedelta = DEFAULT_WINDOW,
    part_offsets: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each discovered source's decoded records grouped by window, and return a summary.

    Each group is one row by default. Set ``part_offsets`` to write one row per offset range of
    that size.
    """
    output = resolve_output_folder(spark, output_dir)
    quarantine = Quarantine(output, strict)
    valid_records = quarantine.timed_records(
        read_discovered(*_load_inputs(Archive(spark, data_dir)), quarantine)
    )
    groups = SnapshotTable(output / "groups").replace(
        group_windows(valid_records, window, part_offsets)
    )
    return summarise_groups(groups)


def backfill_skipped_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: timedelta = DEFAULT_WINDOW,
) -> DataFrame:
    """Backfill counts for records skipped by starting at the log end and merge with live counts."""
    records, registry, partitions, polls = _load_inputs(Archive(spark, data_dir))
    bounds = checkpoint(
        compute_read_bounds(records, discover_sources(registry, partitions, polls))
    )
    countable_records = records.filter(is_countable())
    table = SnapshotTable(
        resolve_output_folder(spark, output_dir) / "backfilled_counts",
        "source_key string, window_start timestamp, n_live bigint, n_history bigint, "
        "n_elements bigint",
    )
    merge_counts(
        table, count_windows(admit(countable_records, bounds), window), "n_live"
    )
    backfill_counts = count_windows(
        admit(countable_records, get_backfill_bounds(bounds)), window
    )
    return merge_counts(table, backfill_counts, "n_history")
