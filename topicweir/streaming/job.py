"""Base class and helpers for starting, catching up and resuming streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from topicweir.functions.time import to_interval_string
from topicweir.sinks.tables import AppendTable
from topicweir.storage import Folder, ScratchSpace, is_local

# Default trigger interval. The registry is polled once per micro-batch.
POLL_INTERVAL = timedelta(seconds=5)

# Defaults applied when a query starts, unless already set on the session.
STREAM_SETTINGS = {
    # Keep state on disk so that it can exceed the executor heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a read for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_settings_lock = threading.Lock()


class StreamJob(ABC):
    """One or more chained streaming queries that store tables and checkpoints under ``output``."""

    def __init__(self, output: Folder):
        self.output = output

    @abstractmethod
    def stages(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, in dependency order."""

    def start(self, every: timedelta = POLL_INTERVAL) -> list[StreamingQuery]:
        """Start the queries with the given trigger interval. The caller must stop them."""
        queries = []
        with ExitStack() as on_failure:
            for name, writer in self.stages().items():
                queries.append(
                    self._start(
                        name, writer.trigger(processingTime=to_interval_string(every))
                    )
                )
                on_failure.callback(queries[-1].stop)
            on_failure.pop_all()
        return queries

    def catch_up(self) -> None:
        """Process all input that has arrived since the last run, and stop."""
        for name, writer in self.stages().items():
            self._run(name, writer)

    def drain(self) -> None:
        """Process available input, then flush buffered output. A later run resumes from here."""
        self.catch_up()
        self._finish()

    def _finish(self) -> None:
        """Flush buffered output. A no-op by default, since most jobs buffer nothing."""

    def _run(self, name: str, writer: DataStreamWriter) -> None:
        query = self._start(name, writer.trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint_dir = self.output / "checkpoints" / name
        with _settings_lock, _stream_settings(self.output.spark):
            return writer.option("checkpointLocation", checkpoint_dir.path).start()


def with_cached_batch(handler: BatchHandler) -> BatchHandler:
    """Cache each batch so that it is fetched once, however often ``handler`` reads it.

    Use this for broker sources. Files are cheaper to rescan than to cache.
    """

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    return wrapper


def with_materialised_batch(handler: BatchHandler) -> BatchHandler:
    """Materialise each batch as a temporary Parquet table for the duration of the ``handler`` call.

    Spark reads all columns of a micro-batch on every pass. Parquet allows column pruning, so a pass
    that needs only the ids reads only those columns.
    """

    def wrapper(batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(batch.sparkSession) as scratch:
            handler(scratch.table(batch), batch_id)

    return wrapper


def append_stateful(table: AppendTable, batch_id: int, df: DataFrame) -> DataFrame:
    """Idempotently append the output of a stateful query and return the stored rows."""
    if table.has(batch_id):
        # A retry must still compute the batch, or the state store does not advance.
        df.write.format("noop").mode("append").save()
    return table.append(batch_id, df)


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming defaults that the session has not set.

    A query copies the session config when it starts, so the config can be restored right after.
    """
    settings = {
        **STREAM_SETTINGS,
        _SHUFFLE_PARTITIONS_KEY: str(_get_state_partition_count(spark)),
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state store partition count: one per core, since Spark never adjusts it.

    A cluster may still be scaling up when the query starts, so it gets at least Spark's default.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )
