"""File-based output tables stored in numbered directories.

Spark writes to a hidden staging directory, which is then committed with a single rename. Readers
never see partial writes, and a retried write is a no-op because its target already exists. This
requires a file system with atomic renames, as streaming checkpoints do, and one writer per table.
"""

from __future__ import annotations

import math
import time
import uuid
from collections import deque
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.types import StructType

from topicweir.sinks.partitioned import unsorted_writes
from topicweir.storage import Folder, checkpoint

# How long to retain a superseded version for readers that are still using it.
RETENTION = timedelta(minutes=30)

# Maximum number of change sets a reader has to merge into the latest compacted version.
COMPACT_EVERY = 16


class _NumberedTable:
    """A table stored in ``<label>=<number>`` directories, as Parquet unless set in ``options``.

    Reading before the first write returns an empty DataFrame if a schema is set, or else raises.
    """

    label: str

    def __init__(
        self, folder: Folder, schema: StructType | str | None = None, **options: str
    ):
        self.folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._options = {"format": "parquet", **options}

    def has(self, number: int) -> bool:
        return self._part(number).exists()

    def numbers(self) -> list[int]:
        """Return the committed batch or version numbers in ascending order."""
        return self.folder.numbers(self.label)

    def _part(self, number: int | str) -> Folder:
        return self.folder / f"{self.label}={number}"

    def _publish(self, target: Folder, df: DataFrame) -> None:
        staging_dir = self.folder / f"_staging-{uuid.uuid4().hex}"
        df.write.save(staging_dir.path, **self._options)
        staging_dir.rename(target)
        self._schema = self._schema or df.schema

    def _load(self, numbers: Iterable[int]) -> DataFrame:
        spark = self.folder.spark
        paths = [self._part(number).path for number in numbers]
        if paths:
            return spark.read.load(paths, schema=self._schema, **self._options)
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        null_cols = [
            lit(None).cast(field.dataType).alias(field.name) for field in self._schema
        ]
        return spark.range(1).select(*null_cols).limit(0)


class AppendTable(_NumberedTable):
    """A table that appends one directory per batch."""

    label = "batch"

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write the batch unless it already exists, and return the stored rows."""
        if not self.has(batch_id):
            self._publish(self._part(batch_id), df)
        return self._load([batch_id])

    def append_if_any(self, batch_id: int, df: DataFrame) -> None:
        """Like :meth:`append`, but do not create a directory for an empty batch."""
        if not self.has(batch_id):
            df = checkpoint(df)
            if not df.isEmpty():
                self._publish(self._part(batch_id), df)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._load(self.numbers() if batch_ids is None else batch_ids)

    def read_numbered(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read one or more batches and add a ``batch_id`` column."""
        batch_id_col = regexp_extract("_metadata.file_path", r".*/batch=(\d+)/", 1)
        return self._load(batch_ids).withColumn("batch_id", batch_id_col.cast("bigint"))

    def revise(self, batch_id: int, df: DataFrame) -> None:
        """Replace a stored batch with ``df``, keeping the old files in a hidden directory."""
        self._publish(self.folder / f".revised={batch_id}", df)
        self.finish_revisions()

    def finish_revisions(self) -> None:
        """Commit pending revisions. Each takes two renames, so a failure can interrupt one."""
        for batch_id in self.folder.numbers(".revised"):
            if self.has(batch_id):
                self._part(batch_id).rename(
                    self.folder / f"_superseded-{uuid.uuid4().hex}"
                )
            (self.folder / f".revised={batch_id}").rename(self._part(batch_id))

    def stream(self) -> DataFrame:
        """Read all existing and future batches as a stream."""
        reader = self.folder.spark.readStream
        return reader.load(self._part("*").path, schema=self._schema, **self._options)


class StagingTable(AppendTable):
    """Temporary storage for batches until a downstream step has consumed them."""

    def __init__(self, folder: Folder, schema: str):
        super().__init__(folder, schema)
        self._written: deque[int] = deque()

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        is_new = not self.has(batch_id)
        stored_df = super().append(batch_id, df)
        if is_new:
            self._written.append(batch_id)
        return stored_df

    def release(self, up_to: float = math.inf) -> None:
        """Delete this instance's batches through ``up_to``. Batches from other runs are kept."""
        while self._written and self._written[0] <= up_to:
            self._part(self._written.popleft()).delete()


class FilteredStagingTable(StagingTable):
    """Stages rows where ``is_held`` is true and routes those where it is false to a callback.

    Both sets are written in one pass. ``on_excluded`` receives the excluded rows, if any, and the
    batch ID, and must consume them before returning. Only then is the batch committed.
    """

    def __init__(
        self, folder: Folder, schema: str, on_excluded: Callable[[DataFrame, int], None]
    ):
        super().__init__(folder, schema)
        self._set_aside = on_excluded

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        if not self.has(batch_id):
            self._sift(batch_id, df)
            self._written.append(batch_id)
        return self._load([batch_id])

    def _sift(self, batch_id: int, df: DataFrame) -> None:
        spark = df.sparkSession
        empty_df = df.drop("is_held").limit(0)
        staging_dir = self.folder / f"_staging-{uuid.uuid4().hex}"
        retained_dir = staging_dir / "is_held=true"
        excluded_dir = staging_dir / "is_held=false"
        try:
            with unsorted_writes(spark):
                df.write.parquet(staging_dir.path, partitionBy="is_held")
            if excluded_dir.exists():
                self._set_aside(
                    spark.read.schema(empty_df.schema).parquet(excluded_dir.path),
                    batch_id,
                )
            if retained_dir.exists():
                retained_dir.rename(self._part(batch_id))
            else:
                self._publish(self._part(batch_id), empty_df)
        finally:
            staging_dir.delete()


class SnapshotTable(_NumberedTable):
    """A table written as full snapshots. The highest version is the current one.

    ``expired`` is the last version deleted by this instance, or -1.
    """

    label = "version"

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str | None = None,
        retention: timedelta = RETENTION,
    ):
        super().__init__(folder, schema)
        self._retention = retention
        self._written: deque[tuple[float, int]] = deque()
        self.expired = -1

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (the next one by default), unless it already exists."""
        if version is None:
            version = max(self.numbers(), default=-1) + 1
        if not self.has(version):
            self._publish(self._part(version), df)
            self._expire()
            self._written.append((time.monotonic(), version))
        return self._load([version])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest one lower than ``before``."""
        versions = [
            version for version in self.numbers() if before is None or version < before
        ]
        return self._load(versions[-1:])

    def _expire(self) -> None:
        """Delete this instance's superseded versions once their retention period has passed.

        Keep versions from other runs, and the previous version, which a retried batch reads.
        """
        cutoff = time.monotonic() - self._retention.total_seconds()
        while len(self._written) > 1 and self._written[1][0] <= cutoff:
            _, self.expired = self._written.popleft()
            self._part(self.expired).delete()


class MergeTable:
    """A keyed merge-on-read table that supports upserts without a full rewrite for each.

    ``combine`` reduces rows in the table's schema to one per key, and must give the same result
    when applied incrementally. Each merge writes a change set. Change sets are periodically
    compacted into a new snapshot, and are deleted when that snapshot expires.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        retention: timedelta = RETENTION,
    ):
        self._changes = StagingTable(folder / "changes", schema)
        self._compacted = SnapshotTable(folder / "compacted", schema, retention)
        self._combine = combine

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is merged. All IDs up to the latest snapshot count as merged."""
        return self._changes.has(batch_id) or any(
            batch_id <= n for n in self._compacted.numbers()
        )

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Upsert ``changes``. Batch IDs must increase; a repeated ID is a no-op."""
        if self.has(batch_id):
            return
        latest_batch_id = max(self._changes.numbers(), default=batch_id)
        if batch_id < latest_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot be merged after batch {latest_batch_id}"
            )
        self._changes.append(batch_id, self._combine(changes))
        if len(self._parts()[1]) >= COMPACT_EVERY:
            self.compact()

    def compact(self) -> DataFrame:
        """Compact the table to one row per key, so that reading it is a plain scan."""
        versions, pending_ids = self._parts()
        if len(versions) + len(pending_ids) > 1:
            self._compacted.replace(self.read(), version=pending_ids[-1])
            self._changes.release(up_to=self._compacted.expired)
        return self.read()

    def read(self) -> DataFrame:
        """Read the table with all change sets applied."""
        versions, pending_ids = self._parts()
        df = self._compacted.read().unionByName(self._changes.read(pending_ids))
        return self._combine(df) if len(versions) + len(pending_ids) > 1 else df

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the latest compacted version, if any, and the IDs of later change sets."""
        versions = self._compacted.numbers()[-1:]
        batch_ids = self._changes.numbers()
        return versions, [
            batch_id for batch_id in batch_ids if not versions or batch_id > versions[0]
        ]
