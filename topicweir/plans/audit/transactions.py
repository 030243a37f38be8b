"""Audits of transactions that block a source, are partially read, or span multiple topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by, when

from topicweir.functions.records import SOURCE_COLUMNS, is_committed, is_open
from topicweir.functions.time import millis_between
from topicweir.operators.admission import is_within_bounds, compute_read_bounds
from topicweir.operators.counting import count_records
from topicweir.operators.discovery import discover_sources
from topicweir.operators.graphs import connected_components
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint


def find_blocking_transactions(records: DataFrame) -> DataFrame:
    """Return each source's first open-transaction record, its age and the blocked record count."""
    blockers = LookupTable(
        records.filter(is_open())
        .groupBy(*SOURCE_COLUMNS)
        .agg(
            F.min("record_offset").alias("blocked_offset"),
            min_by("txn_id", "record_offset").alias("txn_id"),
            min_by("producer_id", "record_offset").alias("producer_id"),
            min_by("appended_at", "record_offset").alias("blocked_since"),
        ),
        SOURCE_COLUMNS,
    )
    committed = records.filter(is_committed()).select(*SOURCE_COLUMNS, "record_offset")
    blocked = blockers.join(committed).filter(
        col("record_offset") > col("blocked_offset")
    )
    archive_end_ts = records.agg(F.max("appended_at")).scalar()
    return (
        blockers.table.withColumn(
            "blocked_ms", millis_between("blocked_since", archive_end_ts)
        )
        .join(
            count_records(blocked, SOURCE_COLUMNS, "n_waiting"),
            list(SOURCE_COLUMNS),
            "left",
        )
        .fillna({"n_waiting": 0})
    )


def find_partially_read_transactions(
    records: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return committed transactions that have both read and missed records."""
    with_bounds = lookup_join(
        _filter_committed_transactional(records),
        compute_read_bounds(records, sources),
        SOURCE_COLUMNS,
        "left",
    )
    source_counts = count_records(
        with_bounds.withColumn("is_read", is_within_bounds()),
        ["txn_id", *SOURCE_COLUMNS, "is_read"],
    )
    is_read = col("is_read")
    n_records = col("n_records")
    return (
        source_counts.groupBy("txn_id")
        .agg(
            F.sum(when(is_read, n_records)).alias("n_read"),
            F.sum(when(~is_read, n_records)).alias("n_missed"),
            count_if(~is_read).alias("n_missed_sources"),
        )
        .dropna(subset=["n_read", "n_missed"])
    )


def group_topics_by_transaction(records: DataFrame) -> DataFrame:
    """Set each topic's ``component`` to the minimum topic connected by committed transactions.

    Each transaction adds an edge from each of its topics to its minimum topic, which yields the
    same connected components as adding an edge for every pair.
    """
    txn_topics = checkpoint(
        _filter_committed_transactional(records).select("txn_id", "topic").distinct()
    )
    hubs = (
        txn_topics.groupBy("txn_id")
        .agg(F.min("topic").alias("hub"), count("*").alias("n_topics"))
        .filter(col("n_topics") > 1)
    )
    edges = lookup_join(txn_topics, hubs, ["txn_id"]).select("topic", "hub")
    components = connected_components(edges).withColumnRenamed("node", "topic")
    topic_components = checkpoint(
        txn_topics.select("topic", col("topic").alias("component"))
        .unionByName(components)
        .groupBy("topic")
        .agg(F.min("component").alias("component"))
    )
    component_sizes = topic_components.groupBy("component").agg(
        count("*").alias("n_topics")
    )
    return lookup_join(topic_components, component_sizes, ["component"]).select(
        "topic", "component", "n_topics"
    )


def _filter_committed_transactional(records: DataFrame) -> DataFrame:
    return records.filter(is_committed() & isnotnull("txn_id"))


def open_transaction_blockage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sources blocked by an open transaction, with its producer and committed backlog."""
    return find_blocking_transactions(Archive(spark, data_dir).records())


def torn_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find committed transactions that the ingestion job reads only partially."""
    archive = Archive(spark, data_dir)
    sources = discover_sources(
        archive.registry(), archive.partitions(), archive.polls()
    )
    return find_partially_read_transactions(archive.records(), sources)


def transaction_topic_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group topics that must be registered together for a consumer to see complete transactions."""
    return group_topics_by_transaction(Archive(spark, data_dir).records())
