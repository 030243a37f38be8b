"""Archive retention: remove duplicates and expire old records that are no longer needed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from topicweir.functions.measures import min_measure, total
from topicweir.functions.records import (
    RECORD_ID_COLUMNS,
    SOURCE_COLUMNS,
    is_open,
    payload_bytes,
)
from topicweir.functions.time import HOUR, add_duration
from topicweir.operators.commits import get_latest_commits
from topicweir.operators.copies import deduplicate_records
from topicweir.operators.counting import count_records
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.operators.ordered import block_id
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive, TableLocation
from topicweir.sources.schemas import COMMITS, RECORDS
from topicweir.storage import resolve_output_folder

RETENTION = HOUR


def expire_records(
    records: DataFrame,
    commits: DataFrame,
    target: SnapshotTable,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Write the retained records as ``target``'s next version and return per-source statistics.

    A record must be retained if it arrived within ``retention`` of the latest record, its
    transaction is open, or a consumer group has not read it yet. Each source retains everything
    from its first such record onward, deduplicated, sorted by offset and in evenly sized files.
    """
    records = RECORDS.conform(records)
    commits_by_source = get_latest_commits(commits).groupBy(*SOURCE_COLUMNS)
    min_committed_offsets = commits_by_source.agg(
        F.min("committed_offset").alias("position")
    )
    cutoff = add_duration(records.agg(F.max("appended_at")).scalar(), -retention)
    offset = col("record_offset")
    must_retain = (
        (col("appended_at") >= cutoff) | is_open() | (offset >= col("position"))
    )
    records_with_position = lookup_join(
        records, min_committed_offsets, SOURCE_COLUMNS, "left"
    )
    flagged_records = records_with_position.withColumn(
        "needed", when(must_retain, offset)
    )
    measures = {"n_rows": total(lit(1)), "first_kept_offset": min_measure("needed")}
    source_stats = LookupTable(
        count_records(flagged_records, SOURCE_COLUMNS, **measures), SOURCE_COLUMNS
    )

    retained_records = source_stats.join(records).filter(
        offset >= col("first_kept_offset")
    )
    snapshot = target.replace(
        deduplicate_records(retained_records.select(*RECORDS.columns))
        .withColumn("block", block_id(records, "record_offset"))
        .hint("rebalance", *SOURCE_COLUMNS, "block")
        .drop("block")
        .sortWithinPartitions(*RECORD_ID_COLUMNS)
    )
    retained_stats = snapshot.groupBy(*SOURCE_COLUMNS).agg(
        count("*").alias("n_kept"), F.sum(payload_bytes()).alias("kept_bytes")
    )
    report = source_stats.table.join(
        retained_stats, list(SOURCE_COLUMNS), "left"
    ).fillna({"n_kept": 0, "kept_bytes": 0})
    return report.select(
        *SOURCE_COLUMNS,
        "n_kept",
        (col("n_records") - col("n_kept")).alias("n_expired"),
        (col("n_rows") - col("n_records")).alias("n_copies"),
        "kept_bytes",
        "first_kept_offset",
    )


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: timedelta = RETENTION,
    records_path: str | None = None,
) -> DataFrame:
    """Compact and deduplicate the archive, expiring old records that no consumer group needs.

    The new archive is the highest version under ``archive/``. Set ``records_path`` to read records
    from somewhere other than ``data_dir``, such as the output of a previous run.
    """
    archive = Archive(spark, data_dir)
    records_location = (
        TableLocation(records_path) if records_path else archive.location(RECORDS)
    )
    target = SnapshotTable(resolve_output_folder(spark, output_dir) / "archive")
    return expire_records(
        records_location.read(spark, RECORDS), archive.read(COMMITS), target, retention
    )
