"""Run the end-to-end pipeline in real time, on live brokers or a growing directory of records."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from topicweir.operators.discovery import (
    PartitionResolver,
    TopicProvider,
    make_catalog_resolver,
)
from topicweir.operators.watermarks import DEFAULT_IDLE_TIMEOUT
from topicweir.operators.windows import DEFAULT_WINDOW
from topicweir.sources.archive import TableLocation
from topicweir.sources.schemas import REGISTRY, RESOLVED_PARTITIONS
from topicweir.storage import resolve_output_folder
from topicweir.streaming.intake import DiscoveryConfig
from topicweir.streaming.job import POLL_INTERVAL
from topicweir.streaming.source_counts import SourceCounts
from topicweir.streaming.source_groups import SourceGroups
from topicweir.streaming.source_windows import DEFAULT_GRACE, SourceWindows


def build_live_job(
    records: DataFrame,
    topics: TableLocation | TopicProvider,
    output_dir: str | None = None,
    partitions: TableLocation | PartitionResolver | None = None,
    window: timedelta = DEFAULT_WINDOW,
    grace: timedelta = DEFAULT_GRACE,
    idle_after: timedelta = DEFAULT_IDLE_TIMEOUT,
    groups: bool = False,
    strict: bool = False,
) -> SourceWindows:
    """Build a job that polls on every trigger and uses processing time as the arrival time.

    ``topics`` is a registry table or any provider. ``partitions`` is a catalog table or any
    resolver; if omitted, partitions are inferred from the stream. Poll results are appended to
    ``discovery/log``. A window is logged once the slowest source active within ``idle_after`` is
    ``grace`` past its end. With ``groups``, the window's full records are also emitted.
    """
    spark = records.sparkSession
    if isinstance(topics, TableLocation):
        topics = partial(topics.read, spark, REGISTRY)
    if isinstance(partitions, TableLocation):
        partitions = make_catalog_resolver(
            partial(partitions.read, spark, RESOLVED_PARTITIONS)
        )
    timestamped = records.withColumn("appended_at", current_timestamp())
    discovery = DiscoveryConfig(topics, partitions)
    output = resolve_output_folder(spark, output_dir)
    job_class = SourceGroups if groups else SourceCounts
    return job_class(
        timestamped, discovery, output, window, grace, idle_after, strict, live=True
    )


def follow(
    records: DataFrame,
    topics: TableLocation | TopicProvider,
    output_dir: str,
    partitions: TableLocation | PartitionResolver | None = None,
    poll_interval: timedelta = POLL_INTERVAL,
    window: timedelta = DEFAULT_WINDOW,
    grace: timedelta = DEFAULT_GRACE,
    idle_after: timedelta = DEFAULT_IDLE_TIMEOUT,
    groups: bool = False,
    strict: bool = False,
) -> list[StreamingQuery]:
    """Start or resume the job from :func:`build_live_job`. The caller must stop its queries."""
    options = window, grace, idle_after, groups, strict
    return build_live_job(records, topics, output_dir, partitions, *options).start(
        poll_interval
    )
