"""Load JSON values as typed fields, evolving each topic's schema while the stream runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from topicweir.functions.payloads import TYPED_FIELDS_SCHEMA, json_members, parse_shape
from topicweir.functions.records import RECORD_ID_COLUMNS, is_committed
from topicweir.operators.copies import build_duplicate_bitmaps, deduplicate_records
from topicweir.operators.joins import lookup_join
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import AppendTable, SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS
from topicweir.storage import Folder, ScratchSpace, resolve_output_folder
from topicweir.streaming.history import SeenRecords, arrival_time_measures
from topicweir.streaming.job import StreamJob

_FIELD_KEY = ["topic", "field_name"]
_POSITION_COLUMNS = ("partition_no", "record_offset")
_OUTCOME_COLUMNS = (*RECORD_ID_COLUMNS, "n_new_fields", "n_conflicts", "verdict")

_RECORD_SCHEMA = (
    "topic string, partition_no int, record_offset bigint, record_ts timestamp, "
    "appended_at timestamp, record_key binary, n_new_fields bigint, n_conflicts bigint, "
    "verdict string"
)


class PayloadLoader(StreamJob):
    """Appends committed records to ``loaded``, or with their raw bytes to ``quarantine/payloads``.

    The first record to arrive with a field permanently sets its type for that topic, so batches
    must be in arrival order. Types are registered in ``field_types``. A record is loaded if its
    value is a JSON object whose non-null members all match their registered types.

    All topics share one table, which needs no migration as their schemas evolve. For example,
    ``fields['price'].number`` reads a typed value. ``integer`` is also set for whole numbers within
    range. ``json`` holds the exact text of a number, array or object.
    """

    def __init__(self, records: DataFrame, output: Folder):
        super().__init__(output)
        self._records = RECORDS.conform(records).filter(is_committed())
        self._seen = SeenRecords(output / "seen")
        self.field_types = SnapshotTable(
            output / "field_types",
            "topic string, field_name string, batch_id bigint, appended_at timestamp, "
            "partition_no int, record_offset bigint, json_type string",
        )
        self.loaded = AppendTable(
            output / "loaded", f"{_RECORD_SCHEMA}, fields {TYPED_FIELDS_SCHEMA}"
        )
        self.rejected = AppendTable(
            Quarantine(output).folder("payloads"),
            f"{_RECORD_SCHEMA}, record_value binary",
        )

    def stages(self) -> dict[str, DataStreamWriter]:
        columns = (
            *RECORD_ID_COLUMNS,
            "record_ts",
            "appended_at",
            "record_key",
            "record_value",
        )
        return {
            "payloads": self._records.select(*columns).writeStream.foreachBatch(
                self._load
            )
        }

    def outcomes(self) -> DataFrame:
        """Return each processed record's ``verdict``, new field count and type conflict count."""
        return (
            self.loaded.read()
            .select(*_OUTCOME_COLUMNS)
            .union(self.rejected.read().select(*_OUTCOME_COLUMNS))
        )

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        with ScratchSpace(batch.sparkSession) as scratch:
            parsed = scratch.table(_parse_payloads(batch))
            bitmaps = scratch.table(
                build_duplicate_bitmaps(parsed, **arrival_time_measures())
            )
            new_records = self._seen.unseen(parsed, batch_id, bitmaps.drop("repeats"))
            observed_fields = _explode_shape_fields(
                scratch.table(_get_first_record_per_shape(new_records)), batch_id
            )
            field_types = self.field_types.replace(
                self._grown_types(observed_fields, batch_id), batch_id
            )
            classified = _with_parsed_or_raw_payload(
                _with_verdicts(new_records, observed_fields, field_types)
            )
            deduplicated = deduplicate_records(
                classified, by=["is_loaded"], bitmaps=bitmaps, store=scratch.table
            )
            is_loaded = col("is_loaded")
            self.loaded.append(
                batch_id,
                deduplicated.filter(is_loaded).drop("is_loaded", "record_value"),
            )
            self.rejected.append(
                batch_id, deduplicated.filter(~is_loaded).drop("is_loaded", "fields")
            )

    def _grown_types(self, observed_fields: DataFrame, batch_id: int) -> DataFrame:
        existing_types = self.field_types.read(before=batch_id)
        first_occurrence = F.min(
            struct(*existing_types.drop(*_FIELD_KEY).columns)
        ).alias("first")
        combined = existing_types.union(observed_fields.select(*existing_types.columns))
        return (
            combined.groupBy(*_FIELD_KEY)
            .agg(first_occurrence)
            .select(*_FIELD_KEY, "first.*")
        )


def _parse_payloads(records: DataFrame) -> DataFrame:
    """Add typed ``fields``, ``shape``, and ``shape_id``, a hash of the shape and topic.

    This covers all of the expensive per-record work.
    """
    # A shape ends at its closing bracket, so the concatenation is unambiguous without a separator.
    shape_id = unhex(sha2(concat("shape", "topic"), 256))
    parsed = records.withColumn("members", json_members("record_value"))
    return parsed.select(*records.columns, "members.*").withColumn("shape_id", shape_id)


def _get_first_record_per_shape(records: DataFrame) -> DataFrame:
    """Return the arrival time and position of the earliest record for each topic and shape.

    Only that record can register a type. Later records with the same shape have the same conflicts.
    """
    first_record = F.min(struct("appended_at", *_POSITION_COLUMNS)).alias("first")
    by_shape = records.filter(isnotnull("shape")).groupBy("shape_id", "topic", "shape")
    return by_shape.agg(first_record).select("shape_id", "topic", "shape", "first.*")


def _explode_shape_fields(shapes: DataFrame, batch_id: int) -> DataFrame:
    fields = shapes.select("*", inline(parse_shape("shape"))).drop("shape")
    return fields.withColumn("batch_id", lit(batch_id).cast("bigint"))


def _with_verdicts(
    records: DataFrame, observed_fields: DataFrame, field_types: DataFrame
) -> DataFrame:
    """Add ``verdict``, ``n_new_fields`` and ``n_conflicts`` to each record.

    Fields are counted once per distinct shape to avoid shuffling payloads.
    """
    origin = struct("batch_id", *_POSITION_COLUMNS)
    position = struct(*_POSITION_COLUMNS)
    registered_types = field_types.select(
        *_FIELD_KEY, col("json_type").alias("set_type"), origin.alias("set_by")
    )
    counts = (
        lookup_join(observed_fields, registered_types, _FIELD_KEY)
        .groupBy("shape_id", position.alias("first"))
        .agg(
            count_if(col("set_by") == origin).alias("n_new_fields"),
            count_if(col("json_type") != col("set_type")).alias("n_conflicts"),
        )
        .filter("n_new_fields > 0 OR n_conflicts > 0")
    )
    verdict = (
        when(isnull("record_value"), "no_value")
        .when(isnull("shape"), "unparsed")
        .when(col("n_conflicts") > 0, "type_conflict")
        .otherwise("loaded")
    )
    return (
        lookup_join(records, counts, ["shape_id"], "left")
        .withColumn("n_new_fields", when(col("first") == position, col("n_new_fields")))
        .fillna({"n_new_fields": 0, "n_conflicts": 0})
        .withColumn("verdict", verdict)
        .drop("shape", "shape_id", "first")
    )


def _with_parsed_or_raw_payload(classified: DataFrame) -> DataFrame:
    """Add ``is_loaded``. Keep only parsed fields if loaded, and only raw bytes if rejected."""
    is_loaded = col("verdict") == "loaded"
    return classified.withColumns(
        {
            "fields": when(is_loaded, col("fields")),
            "record_value": when(~is_loaded, col("record_value")),
            "is_loaded": is_loaded,
        }
    )


def stream_payload_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load JSON values as typed fields and quarantine records that violate their topic's schema."""
    records = Archive(spark, data_dir).stream(RECORDS, files_per_batch, in_order=True)
    job = PayloadLoader(records, resolve_output_folder(spark, output_dir))
    job.catch_up()
    return job.outcomes()
