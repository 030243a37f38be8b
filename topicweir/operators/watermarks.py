"""An event-time watermark that tracks the slowest active source.

Spark's built-in watermark follows the maximum event time across the stream, so records from a
lagging partition are dropped as late. This watermark is the minimum progress across active
sources, evaluated at each poll and capped at the poll time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lead,
    least,
    sequence,
    struct,
    zeroifnull,
)

from topicweir.functions.measures import max_measure
from topicweir.functions.records import SOURCE_COLUMNS, source_key
from topicweir.functions.time import MINUTE, add_duration
from topicweir.operators.ordered import with_running_aggregates
from topicweir.operators.timeline import Timeline
from topicweir.storage import checkpoint

# A source with no new records for this long is idle and no longer holds back the watermark.
DEFAULT_IDLE_TIMEOUT = MINUTE


def compute_poll_watermarks(
    records: DataFrame, polls: DataFrame, idle_timeout: timedelta = DEFAULT_IDLE_TIMEOUT
) -> DataFrame:
    """Add ``n_active``, ``slowest_ts``, ``slowest_source`` and ``watermark`` to every poll.

    A source's progress is the maximum ``record_ts`` received by the poll time. The watermark
    is the minimum of the poll time and the active sources' progress, and never decreases.
    """
    timeline = Timeline(polls, "poll_ts")
    activity = _aggregate_activity_by_poll(records, timeline, idle_timeout)
    polls_with_activity = (
        timeline.count_before(polls, "poll_ts", "_poll_no")
        .join(activity, "_poll_no", "left")
        .select(*polls.columns, zeroifnull("n_active").alias("n_active"), "slowest.*")
    )
    watermark = max_measure(least("poll_ts", "slowest_ts"))
    return with_running_aggregates(
        checkpoint(polls_with_activity), [], ["poll_ts", "poll_id"], watermark=watermark
    )


def _aggregate_activity_by_poll(
    records: DataFrame, timeline: Timeline, idle_timeout: timedelta
) -> DataFrame:
    """Return the active source count and slowest source, keyed by chronological poll index.

    Records are first aggregated to one row per source and poll. Each row is valid until the
    source's next row or until the source becomes idle, whichever comes first.
    """
    source_window = Window.partitionBy(*SOURCE_COLUMNS).orderBy("_first_no")
    source_progress = (
        timeline.count_before(records, "appended_at", "_first_no")
        .groupBy(*SOURCE_COLUMNS, "_first_no")
        .agg(
            F.max("record_ts").alias("record_ts"),
            add_duration(F.max("appended_at"), idle_timeout).alias("_idle_at"),
        )
        .withColumn("slowest_ts", F.max("record_ts").over(source_window))
        .withColumn("_next_no", lead("_first_no").over(source_window))
    )
    return (
        timeline.count_before(source_progress, "_idle_at", "_idle_no")
        .withColumn("_last_no", least("_next_no", "_idle_no") - 1)
        .groupBy("_first_no", "_last_no")
        .agg(
            count("*").alias("n_active"),
            F.min(struct("slowest_ts", source_key().alias("slowest_source"))).alias(
                "slowest"
            ),
        )
        .filter(col("_first_no") <= col("_last_no"))
        .withColumn("_poll_no", explode(sequence("_first_no", "_last_no")))
        .groupBy("_poll_no")
        .agg(F.sum("n_active").alias("n_active"), F.min("slowest").alias("slowest"))
    )
