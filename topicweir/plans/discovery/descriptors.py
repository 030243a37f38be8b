"""Build source descriptors, each specifying a partition to read and optional bounds and brokers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from topicweir.functions.records import SOURCE_COLUMNS
from topicweir.operators.discovery import (
    PartitionResolver,
    make_catalog_resolver,
    get_current_entries,
    first_partition_resolver,
    resolve_topics,
    with_bootstrap_servers_string,
)
from topicweir.sinks.quarantine import Quarantine
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import DESCRIPTOR_FEED
from topicweir.storage import resolve_output_folder


def get_current_descriptors(
    registry: DataFrame, resolver: PartitionResolver, quarantine: Quarantine
) -> DataFrame:
    """Resolve all current, named registry entries to descriptors, as a single poll would."""
    return resolve_topics(
        quarantine.named_entries(get_current_entries(registry)), resolver
    )


def extract_descriptors(pairs: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Flatten raw pairs into ``poll_ts`` and descriptor fields, quarantining null descriptors."""
    is_missing = isnull("source_descriptor")
    quarantine.reject("pairs", pairs.filter(is_missing), lit("null_descriptor"))
    return pairs.filter(~is_missing).select("poll_ts", "source_descriptor.*")


def topic_partition_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each current registry entry to one row per topic partition."""
    archive = Archive(spark, data_dir)
    entries = get_current_entries(archive.registry())
    topics = entries.select("entry_id", col("topic_name").alias("topic"))
    return make_catalog_resolver(archive.partitions)(topics).select(
        "entry_id", *SOURCE_COLUMNS, "created_at"
    )


def source_descriptors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Expand each registered topic to one unbounded descriptor per partition."""
    archive = Archive(spark, data_dir)
    quarantine = Quarantine(resolve_output_folder(spark, output_dir), strict)
    resolver = make_catalog_resolver(archive.partitions)
    return with_bootstrap_servers_string(
        get_current_descriptors(archive.registry(), resolver, quarantine)
    )


def default_partition_descriptors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build a descriptor for partition 0 of each registered topic, without a partition lookup."""
    registry = Archive(spark, data_dir).registry()
    quarantine = Quarantine(resolve_output_folder(spark, output_dir), strict)
    return with_bootstrap_servers_string(
        get_current_descriptors(registry, first_partition_resolver, quarantine)
    )


def descriptor_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract descriptors from the raw pairs returned by external resolvers."""
    pairs = Archive(spark, data_dir).read(DESCRIPTOR_FEED)
    quarantine = Quarantine(resolve_output_folder(spark, output_dir), strict)
    return with_bootstrap_servers_string(extract_descriptors(pairs, quarantine))
