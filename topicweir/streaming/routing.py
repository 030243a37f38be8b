"""Route a stream with a growing set of topics into one table per feed."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    count,
    count_distinct,
    inline_outer,
    regexp_replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.records import is_committed, payload_bytes
from topicweir.functions.time import HOUR, bucket_start
from topicweir.operators.copies import deduplicate_records
from topicweir.operators.joins import lookup_join
from topicweir.plans.registry.providers import match_feed_topics
from topicweir.sinks.partitioned import unsorted_writes
from topicweir.sinks.tables import AppendTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS, RULES
from topicweir.storage import Folder, resolve_output_folder
from topicweir.streaming.history import SeenRecords
from topicweir.streaming.job import StreamJob, with_materialised_batch

_UNROUTED = "unrouted"

# A feed's directory name is its sanitised, truncated name followed by a hash suffix.
_UNSAFE = "[^A-Za-z0-9_.-]"
_NAME_CHARS = 40
_DIGEST_CHARS = 16


class FeedRouter(StreamJob):
    """Routes each committed record exactly once to every feed whose rules match its topic.

    Rules are reloaded for every batch. Each batch is written once, with one partition per feed and
    one for unrouted records, then committed with a single rename. A failure therefore cannot leave
    only some feeds updated.
    """

    def __init__(
        self, records: DataFrame, rules: Callable[[], DataFrame], output: Folder
    ):
        super().__init__(output)
        self._records = RECORDS.conform(records).filter(is_committed())
        self._rules = rules
        self._seen = SeenRecords(output / "seen")
        self.deliveries = AppendTable(
            output / "feeds",
            f"feed_name string, {RECORDS.ddl}",
            partitionBy="feed",
            recursiveFileLookup="true",
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        return {
            "routing": self._records.writeStream.foreachBatch(
                with_materialised_batch(self._route)
            )
        }

    def feed_path(self, feed_name: str | None) -> str:
        """Return the Parquet path glob for one feed's records, or for unrouted records if None."""
        folder = _UNROUTED
        if feed_name is not None:
            digest = hashlib.sha256(feed_name.encode()).hexdigest()
            folder = f"{re.sub(_UNSAFE, '', feed_name)[:_NAME_CHARS]}-{digest[:_DIGEST_CHARS]}"
        return f"{self.deliveries.folder.path}/batch=*/feed={folder}"

    def _route(self, batch: DataFrame, batch_id: int) -> None:
        feeds = collect_list(struct("feed_name", _feed_folder().alias("feed")))
        routes = (
            match_feed_topics(self._rules(), batch)
            .groupBy("topic")
            .agg(feeds.alias("feeds"))
        )
        new_records = deduplicate_records(self._seen.unseen(batch, batch_id))
        routed = lookup_join(new_records, routes, ["topic"], "left")
        deliveries = routed.select(inline_outer("feeds"), *RECORDS.columns)
        with unsorted_writes(deliveries.sparkSession):
            self.deliveries.append(batch_id, deliveries.fillna({"feed": _UNROUTED}))


def _feed_folder() -> Column:
    prefix = regexp_replace("feed_name", _UNSAFE, "").substr(1, _NAME_CHARS)
    return concat_ws("-", prefix, sha2("feed_name", 256).substr(1, _DIGEST_CHARS))


def stream_feed_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Route each record once to every matching feed and return hourly totals by feed and topic."""
    archive = Archive(spark, data_dir)
    records = archive.stream(RECORDS, files_per_batch)
    job = FeedRouter(
        records, lambda: archive.read(RULES), resolve_output_folder(spark, output_dir)
    )
    job.catch_up()
    hour_start = bucket_start("appended_at", HOUR).alias("hour_start")
    return (
        job.deliveries.read()
        .groupBy("feed_name", "topic", hour_start)
        .agg(
            count("*").alias("n_records"),
            F.sum(payload_bytes()).alias("n_bytes"),
            count_distinct("partition_no").alias("n_partitions"),
        )
    )
