"""Current topic registry entries and the changes between polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, greatest, lit, row_number, when

from topicweir.operators.discovery import (
    get_current_entries,
    compute_topic_deltas,
    with_poll_id,
)
from topicweir.operators.timeline import Timeline
from topicweir.sinks.quarantine import Quarantine
from topicweir.sources.archive import Archive
from topicweir.storage import resolve_output_folder

# Default row limit for a capped registry read.
MAX_REGISTRY_ROWS = 10_000


def get_listed_names(registry: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Return each current row's raw ``topic_name``, keeping duplicates and quarantining nulls."""
    return quarantine.named_entries(get_current_entries(registry)).select("topic_name")


def limit_entries(registry: DataFrame, max_rows: int = MAX_REGISTRY_ROWS) -> DataFrame:
    """Return the first ``max_rows`` current names in byte order; ``n_cut`` counts omitted rows."""
    entries = get_current_entries(registry).dropna(subset="topic_name")
    sort_columns = ["topic_name", "entry_id"]
    n_truncated = entries.agg(greatest(count("*") - max_rows, lit(0))).scalar()
    position = row_number().over(Window.orderBy(*sort_columns))
    return (
        entries.orderBy(*sort_columns)
        .limit(max_rows)
        .select(
            "entry_id",
            "topic_name",
            position.alias("list_position"),
            n_truncated.alias("n_cut"),
        )
    )


def get_listing_changes(registry: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the topic names ``added`` or ``removed`` at each poll since the previous one."""
    is_listed = col("n_listings") > 0
    was_listed = col("n_listings") - col("new_listings") > 0
    changes = compute_topic_deltas(registry, Timeline(polls, "poll_ts")).filter(
        is_listed != was_listed
    )
    return with_poll_id(changes, polls).select(
        "poll_id",
        "poll_ts",
        col("topic").alias("topic_name"),
        when(is_listed, "added").otherwise("removed").alias("change_kind"),
    )


def registry_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the current list of topic names from the registry."""
    quarantine = Quarantine(resolve_output_folder(spark, output_dir), strict)
    return get_listed_names(Archive(spark, data_dir).registry(), quarantine)


def registry_limit(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_REGISTRY_ROWS
) -> DataFrame:
    """Read the registry with a deterministic row limit and report how many rows were omitted."""
    return limit_entries(Archive(spark, data_dir).registry(), max_rows)


def registry_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topics added to or removed from the registry between consecutive polls."""
    archive = Archive(spark, data_dir)
    return get_listing_changes(archive.registry(), archive.polls())
