"""Resolve starting offsets for new sources from the log end or a consumer group's commits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from topicweir.functions.measures import to_agg_columns
from topicweir.functions.records import SOURCE_COLUMNS, is_committed
from topicweir.operators.admission import (
    READ_SPEC_COLUMNS,
    is_before_start,
    is_within_bounds,
    log_position_measures,
)
from topicweir.operators.commits import get_latest_commits
from topicweir.operators.counting import count_records
from topicweir.operators.discovery import discover_sources
from topicweir.operators.joins import LookupTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import COMMITS

DEFAULT_CONSUMER_GROUP = "window-counter"


def get_latest_start_offsets(records: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's log end offset at discovery as ``start_offset``.

    ``n_skipped`` is the number of records before that offset.
    """
    positions = _compute_log_positions(records, _build_discovery_lookup(sources))
    start_offsets = positions.select(
        *SOURCE_COLUMNS, "discovered_at", col("log_end").alias("start_offset")
    )
    return _with_record_count(start_offsets, records, is_before_start(), "n_skipped")


def get_resume_offsets(
    records: DataFrame,
    sources: DataFrame,
    commits: DataFrame,
    group: str = DEFAULT_CONSUMER_GROUP,
) -> DataFrame:
    """Return a consumer group's ``start_offset`` per source and the ``n_records`` read from there.

    Uses the group's last offset committed before discovery if it is within the log's range
    (``start_rule`` is ``committed``); otherwise falls back to the log end offset (``latest``).
    Committed offsets are never modified.
    """
    discovery_lookup = _build_discovery_lookup(sources)
    group_commits = discovery_lookup.join(commits.filter(col("group_name") == group))
    latest_commits = get_latest_commits(
        group_commits.filter(col("committed_at") < col("discovered_at"))
    )
    offset = col("committed_offset")
    is_in_range = offset.between(col("first_offset"), col("log_end"))
    start_offsets = (
        _compute_log_positions(records, discovery_lookup)
        .join(latest_commits, list(SOURCE_COLUMNS), "left")
        .select(
            *SOURCE_COLUMNS,
            when(is_in_range, offset).otherwise(col("log_end")).alias("start_offset"),
            when(is_in_range, "committed").otherwise("latest").alias("start_rule"),
            col("open_offset").alias("stop_offset"),
        )
    )
    is_readable = is_committed() & is_within_bounds()
    return _with_record_count(start_offsets, records, is_readable, "n_records").drop(
        "stop_offset"
    )


def _build_discovery_lookup(sources: DataFrame) -> LookupTable:
    return LookupTable(
        sources.select(*SOURCE_COLUMNS, *READ_SPEC_COLUMNS), SOURCE_COLUMNS
    )


def _compute_log_positions(
    records: DataFrame, discovery_lookup: LookupTable
) -> DataFrame:
    """Compute log positions for every discovered source, including those without records."""
    positions = (
        discovery_lookup.join(records)
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.min("record_offset").alias("first_offset"),
            *to_agg_columns(log_position_measures()),
        )
    )
    return discovery_lookup.table.join(positions, list(SOURCE_COLUMNS), "left").fillna(
        {"log_end": 0}
    )


def _with_record_count(
    start_offsets: DataFrame, records: DataFrame, condition: Column, count_column: str
) -> DataFrame:
    lookup = LookupTable(start_offsets, SOURCE_COLUMNS)
    counts = count_records(
        lookup.join(records).filter(condition), SOURCE_COLUMNS, count_column
    )
    return lookup.table.join(counts, list(SOURCE_COLUMNS), "left").fillna(
        {count_column: 0}
    )


def start_at_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start each discovered source at the log end and report the number of records skipped."""
    archive = Archive(spark, data_dir)
    sources = discover_sources(
        archive.registry(), archive.partitions(), archive.polls()
    )
    return get_latest_start_offsets(archive.records(), sources)


def resume_from_group_offsets(
    spark: SparkSession, data_dir: str, group: str = DEFAULT_CONSUMER_GROUP
) -> DataFrame:
    """Start each discovered source at the group's committed offset, falling back to the log end."""
    archive = Archive(spark, data_dir)
    sources = discover_sources(
        archive.registry(), archive.partitions(), archive.polls()
    )
    return get_resume_offsets(archive.records(), sources, archive.read(COMMITS), group)
