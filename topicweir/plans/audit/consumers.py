"""Current and historical consumer group lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, greatest, lit

from topicweir.functions.bitmaps import bit_mask, mask_below, word_index
from topicweir.functions.measures import max_measure, min_measure, total
from topicweir.functions.records import SOURCE_COLUMNS
from topicweir.operators.commits import (
    COMMIT_ORDER,
    GROUP_SOURCE_KEY,
    get_latest_commits,
    sortable_commit_struct,
)
from topicweir.operators.counting import build_offset_bitmaps, with_offset_bit
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import (
    with_as_of_aggregates,
    with_running_aggregates,
    with_position,
)
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import COMMITS
from topicweir.storage import checkpoint


def compute_current_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the unread count and oldest unread time per group and source with a committed offset.

    Records at or after that offset are unread. The log is reduced to short segments split at
    committed offsets, then summed once per source in reverse, however many groups consume it.
    """
    latest_commits = checkpoint(
        get_latest_commits(commits).dropna(subset="committed_offset")
    )
    segments = checkpoint(_aggregate_offset_segments(records, latest_commits))
    backlogs = with_as_of_aggregates(
        latest_commits,
        "committed_offset",
        segments,
        "last_offset",
        SOURCE_COLUMNS,
        descending=True,
        n_unread=total("n_records"),
        oldest_unread_at=min_measure("appended_at"),
    )
    end_offsets = segments.groupBy(*SOURCE_COLUMNS).agg(
        (F.max("last_offset") + 1).alias("end_offset")
    )
    return (
        lookup_join(backlogs, end_offsets, SOURCE_COLUMNS, "left")
        .select(
            *GROUP_SOURCE_KEY,
            "committed_offset",
            "end_offset",
            "n_unread",
            "oldest_unread_at",
        )
        .fillna({"n_unread": 0})
    )


def _aggregate_offset_segments(
    records: DataFrame, latest_commits: DataFrame
) -> DataFrame:
    """Aggregate records per bitmap word, splitting each word at any committed offsets within it."""
    commits_by_word = latest_commits.groupBy(
        *SOURCE_COLUMNS, word_index("committed_offset").alias("word_no")
    )
    boundary_masks = commits_by_word.agg(
        bit_or(bit_mask("committed_offset")).alias("cuts")
    )
    segment_key = col("cuts").bitwiseAND(
        mask_below(col("word_no"), col("record_offset") + 1)
    )
    with_boundaries = lookup_join(
        with_offset_bit(records), boundary_masks, [*SOURCE_COLUMNS, "word_no"], "left"
    )
    return build_offset_bitmaps(
        with_boundaries.withColumn("cuts_passed", segment_key),
        ["cuts_passed"],
        last_offset=max_measure("record_offset"),
        appended_at=min_measure("appended_at"),
    ).select(
        *SOURCE_COLUMNS,
        "last_offset",
        "appended_at",
        bit_count("bits").alias("n_records"),
    )


def compute_lag_at_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the log end offset, consumer lag and rewind distance at each commit."""
    offset = col("committed_offset")
    valid_commits = commits.dropna(subset="committed_offset").distinct()
    ordered_commits = with_position(valid_commits, [*GROUP_SOURCE_KEY, *COMMIT_ORDER])
    end_offset = max_measure(col("record_offset") + 1)
    with_end_offsets = with_as_of_aggregates(
        ordered_commits,
        "committed_at",
        records,
        "appended_at",
        SOURCE_COLUMNS,
        end_offset=end_offset,
    )
    with_previous = with_running_aggregates(
        with_end_offsets,
        GROUP_SOURCE_KEY,
        ["position"],
        inclusive=False,
        previous=max_measure(sortable_commit_struct()),
    )
    return with_previous.select(
        "commit_id",
        *GROUP_SOURCE_KEY,
        "committed_at",
        "end_offset",
        (col("end_offset") - offset).alias("lag_offsets"),
        greatest(col("previous.committed_offset") - offset, lit(0)).alias("rewound_by"),
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each consumer group's backlog per source if it were to resume now."""
    archive = Archive(spark, data_dir)
    return compute_current_lag(archive.read(COMMITS), archive.records())


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer group lag and offset rewinds at each commit."""
    archive = Archive(spark, data_dir)
    return compute_lag_at_commits(archive.read(COMMITS), archive.records())
