"""Read from live brokers with Spark's Kafka connector, using the archived log's schema.

The connector is not bundled with Spark; add the ``spark-sql-kafka-0-10`` package when submitting.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from topicweir.sources.schemas import HEADERS_TYPE

# Kafka's internal topics, and a pattern that matches all other topics.
INTERNAL_TOPICS = ("__consumer_offsets", "__transaction_state", "__share_group_state")
ALL_TOPICS = f"(?!(?:{'|'.join(INTERNAL_TOPICS)})$).*"

# Read only committed records, starting at the latest offsets, with a 512 KiB socket buffer.
READER_OPTIONS = {
    "startingOffsets": "latest",
    "includeHeaders": "true",
    "kafka.isolation.level": "read_committed",
    "kafka.receive.buffer.bytes": str(512 * 1024),
    # Without this, a single task would read all of a hot partition's records in a batch.
    "maxRecordsPerPartition": "1000000",
    # Spread the backlog after an outage over multiple batches.
    "maxOffsetsPerTrigger": "50000000",
}


def reader_options(
    bootstrap_servers: str,
    topic_pattern: str = ALL_TOPICS,
    overrides: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Build connector options to read committed records from topics matching ``topic_pattern``.

    A running query cannot change its subscription, so it subscribes by pattern. The connector
    discovers new topics and partitions, and the registry then determines which are kept.
    Narrow the pattern to avoid fetching topics that will never be listed.
    """
    if not bootstrap_servers.strip():
        raise ValueError("no bootstrap servers given")
    subscription = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": topic_pattern,
    }
    return {**READER_OPTIONS, **subscription, **(overrides or {})}


def from_connector_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the log record schema.

    A ``read_committed`` consumer receives only committed records, without their producer ID or
    arrival time, so ``appended_at`` is the timestamp of the batch that fetched them.
    """
    headers = col("headers") if "headers" in df.columns else lit(None)
    return df.select(
        "topic",
        col("partition").alias("partition_no"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("record_ts"),
        col("timestampType").alias("timestamp_type"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        headers.cast(HEADERS_TYPE).alias("headers"),
        current_timestamp().alias("appended_at"),
        lit(None).cast("bigint").alias("producer_id"),
        lit(None).cast("bigint").alias("txn_id"),
        lit("committed").alias("txn_state"),
    )


def stream_brokers(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Stream log records from Kafka, using options from :func:`reader_options`."""
    return from_connector_rows(
        spark.readStream.format("kafka").options(**options).load()
    )
