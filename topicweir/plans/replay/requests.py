"""Process manual replay requests for offset or time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    ifnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from topicweir.functions.measures import max_measure, min_measure, total
from topicweir.functions.records import (
    MAX_OFFSET,
    RECORD_ID_COLUMNS,
    SOURCE_COLUMNS,
    key_text,
    value_text,
)
from topicweir.operators.admission import filter_read_committed
from topicweir.operators.copies import deduplicate_records
from topicweir.operators.cover import join_covering_ranges
from topicweir.operators.discovery import PartitionResolver
from topicweir.operators.intervals import merge_intervals
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.operators.ordered import aggregate_as_of_sparse
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import REPLAY_REQUESTS
from topicweir.storage import resolve_output_folder

_SCOPE_JOIN_KEYS = ["topic", "scope"]


def expand_requests(requests: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return one row per request and matching partition. A null ``partition_no`` matches all."""
    return (
        _with_request_scope(requests)
        .drop("partition_no")
        .join(_expand_partition_scopes(partitions), _SCOPE_JOIN_KEYS)
        .drop("scope")
    )


def find_unmatched_requests(requests: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the requests that match no partition in the catalog."""
    scopes = _expand_partition_scopes(partitions).select(*_SCOPE_JOIN_KEYS)
    return (
        _with_request_scope(requests)
        .join(scopes, _SCOPE_JOIN_KEYS, "left_anti")
        .select(*requests.columns)
    )


def _with_request_scope(requests: DataFrame) -> DataFrame:
    return requests.withColumn(
        "scope", ifnull(col("partition_no").cast("string"), lit("*"))
    )


def _expand_partition_scopes(partitions: DataFrame) -> DataFrame:
    """Emit two ``scope`` join keys per partition: its number and the ``*`` wildcard."""
    scopes = array(col("partition_no").cast("string"), lit("*"))
    return partitions.select(*SOURCE_COLUMNS, explode(scopes).alias("scope"))


def resolve_time_bounds(descriptors: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve ``start_time`` and ``stop_time`` to offsets where no explicit offset is given.

    A timestamp resolves to the source's lowest offset whose ``record_ts`` is at or after it. If
    there is none, it falls back to the log end offset, which is 0 for an empty source.
    """
    bound_columns = {"start_offset": "start_time", "stop_offset": "stop_time"}
    timestamps = array(
        *(
            when(isnull(offset_column), col(time_column))
            for offset_column, time_column in bound_columns.items()
        )
    )
    requested_times = descriptors.select(
        *SOURCE_COLUMNS, explode(timestamps).alias("asked_at")
    ).dropna()
    offset_lookup = LookupTable(
        _find_offsets_for_times(requested_times, records), [*SOURCE_COLUMNS, "asked_at"]
    )
    for offset_column, time_column in bound_columns.items():
        descriptors = (
            offset_lookup.join(
                descriptors.withColumnRenamed(time_column, "asked_at"), "left"
            )
            .withColumn(offset_column, coalesce(offset_column, "found"))
            .drop("asked_at", "found")
        )
    return descriptors


def _find_offsets_for_times(
    requested_times: DataFrame, records: DataFrame
) -> DataFrame:
    min_offset = min_measure("record_offset")
    matched_offsets = aggregate_as_of_sparse(
        requested_times,
        "asked_at",
        records,
        "record_ts",
        SOURCE_COLUMNS,
        descending=True,
        found=min_offset,
    )
    log_end_offsets = records.groupBy(*SOURCE_COLUMNS).agg(
        (F.max("record_offset") + 1).alias("log_end")
    )
    return lookup_join(matched_offsets, log_end_offsets, SOURCE_COLUMNS, "left").select(
        *SOURCE_COLUMNS, "asked_at", coalesce("found", "log_end", lit(0)).alias("found")
    )


def make_request_resolver(
    requests: DataFrame, partitions: DataFrame, records: DataFrame
) -> PartitionResolver:
    """Create a resolver that maps each topic to the bounded descriptors of its replay requests."""

    def resolve(topics: DataFrame) -> DataFrame:
        return resolve_time_bounds(
            expand_requests(topics.join(requests, "topic"), partitions), records
        )

    return resolve


def replay(records: DataFrame, descriptors: DataFrame) -> DataFrame:
    """Return deduplicated read-committed records in any descriptor's range, with ``n_requests``."""
    matched_records = join_covering_ranges(
        filter_read_committed(records), descriptors, "n_requests"
    )
    columns = *RECORD_ID_COLUMNS, "record_ts", "n_requests", key_text(), value_text()
    return deduplicate_records(matched_records).select(*columns)


def merge_ranges(requests: DataFrame) -> DataFrame:
    """Merge single-source requests without time bounds into the fewest covering offset ranges."""
    ranges = (
        requests.dropna(subset=list(SOURCE_COLUMNS))
        .filter(isnull("start_time") & isnull("stop_time"))
        .select(
            *SOURCE_COLUMNS,
            zeroifnull("start_offset").alias("start_offset"),
            ifnull("stop_offset", lit(MAX_OFFSET)).alias("stop_offset"),
            isnull("stop_offset").alias("is_endless"),
        )
        .filter(col("is_endless") | (col("start_offset") < col("stop_offset")))
    )
    merged = merge_intervals(
        ranges,
        SOURCE_COLUMNS,
        "start_offset",
        "stop_offset",
        n_requests=total(lit(1)),
        is_endless=max_measure("is_endless"),
    )
    stop_offset = when(~col("is_endless"), col("stop_offset"))
    return merged.select(
        *SOURCE_COLUMNS, "start_offset", stop_offset.alias("stop_offset"), "n_requests"
    )


def custom_partition_resolver(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Resolve replay requests to offset ranges, and quarantine those that match no partition."""
    archive = Archive(spark, data_dir)
    requests = archive.read(REPLAY_REQUESTS)
    partitions = archive.partitions()
    Quarantine(resolve_output_folder(spark, output_dir), strict).reject(
        "requests", find_unmatched_requests(requests, partitions), lit("no_partition")
    )
    descriptors = resolve_time_bounds(
        expand_requests(requests, partitions), archive.records()
    )
    return descriptors.select(
        "request_id", *SOURCE_COLUMNS, "start_offset", "stop_offset"
    )


def bounded_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, decode and write the committed records in the requested ranges, and list them."""
    archive = Archive(spark, data_dir)
    records = archive.records()
    descriptors = expand_requests(archive.read(REPLAY_REQUESTS), archive.partitions())
    table = SnapshotTable(resolve_output_folder(spark, output_dir) / "replayed_records")
    replayed_records = table.replace(
        replay(records, resolve_time_bounds(descriptors, records))
    )
    return replayed_records.select(*RECORD_ID_COLUMNS, "record_ts", "n_requests")


def replay_range_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping offset ranges, so that no record is fetched twice."""
    return merge_ranges(Archive(spark, data_dir).read(REPLAY_REQUESTS))
