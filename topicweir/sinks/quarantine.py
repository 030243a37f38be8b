"""Quarantine invalid rows, or fail the job in strict mode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from topicweir.functions.bitmaps import bitmap_to_array
from topicweir.functions.records import (
    RECORD_ID_COLUMNS,
    SOURCE_COLUMNS,
    create_time_verdict,
    has_create_time,
)
from topicweir.operators.counting import build_offset_bitmaps
from topicweir.sinks.tables import AppendTable, SnapshotTable
from topicweir.storage import Folder, checkpoint

# Columns stored for records without a create time. The payload is excluded to avoid reading it.
_MISSING_TIMESTAMP_COLUMNS = (
    *RECORD_ID_COLUMNS,
    "record_ts",
    "timestamp_type",
    "appended_at",
)


class RejectedRowsError(ValueError):
    """Raised in strict mode for a row that would otherwise be quarantined."""


class Quarantine:
    """Stores a job's rejected rows, with a ``verdict``, under ``<output>/quarantine/<kind>``.

    With ``strict``, the first rejected row fails the job instead.
    """

    def __init__(self, output: Folder, strict: bool = False):
        self._output, self._strict = output, strict
        self._snapshots: dict[str, SnapshotTable] = {}

    def folder(self, kind: str) -> Folder:
        return self._output / "quarantine" / kind

    def reject(
        self, kind: str, df: DataFrame, reason: Column, batch_id: int | None = None
    ) -> None:
        """Append a micro-batch's rejected rows, or replace the snapshot if ``batch_id`` is None."""
        rejected = df.withColumn("verdict", reason)
        if self._strict:
            sample_row = rejected.select(to_json(struct("*"))).head()
            if sample_row is not None:
                raise RejectedRowsError(
                    f"unusable row among the {kind}: {sample_row[0]}"
                )
            rejected = rejected.limit(0)
        if batch_id is None:
            self._snapshots.setdefault(kind, SnapshotTable(self.folder(kind))).replace(
                rejected
            )
        else:
            AppendTable(self.folder(kind)).append_if_any(batch_id, rejected)

    def named_entries(self, registry: DataFrame) -> DataFrame:
        """Return the registry rows with a non-null topic name and reject the rest."""
        has_null_name = col("topic_name").isNull()
        self.reject("registry", registry.filter(has_null_name), lit("null_name"))
        return registry.filter(~has_null_name)

    def timed_records(
        self, records: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Return the records that have a create time and reject the rest."""
        invalid_records = (
            records.filter(~has_create_time())
            .select(*_MISSING_TIMESTAMP_COLUMNS)
            .distinct()
        )
        self.reject("records", invalid_records, create_time_verdict(), batch_id)
        return records.filter(has_create_time())

    def timed_bitmaps(
        self, windowed_records: DataFrame, batch_id: int | None = None
    ) -> DataFrame:
        """Like :meth:`timed_records`, but return offset bitmaps by ``window_start`` in one scan."""
        flagged_records = windowed_records.withColumn(
            "untimed", missing_timestamp_record()
        )
        bitmaps = checkpoint(
            build_offset_bitmaps(flagged_records, ["window_start", "untimed"])
        )
        invalid_records = bitmaps.filter(isnotnull("untimed")).select("untimed.*")
        self.reject("records", invalid_records, create_time_verdict(), batch_id)
        return bitmaps.filter(isnull("untimed")).drop("untimed")

    def late_records(
        self, bitmaps: DataFrame, batch_id: int, kind: str = "late"
    ) -> None:
        """Quarantine late-arriving records. They are valid, so they do not fail a strict job."""
        offsets = explode(bitmap_to_array(col("word_no"), col("bits"))).alias(
            "record_offset"
        )
        late_rows = bitmaps.select(
            *SOURCE_COLUMNS, offsets, "window_start", lit("late").alias("verdict")
        )
        AppendTable(self.folder(kind)).append_if_any(batch_id, late_rows.distinct())


def missing_timestamp_record() -> Column:
    """Return a struct of the columns to quarantine if the create time is missing, otherwise null."""
    return when(~has_create_time(), struct(*_MISSING_TIMESTAMP_COLUMNS))
