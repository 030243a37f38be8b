"""Standalone jobs for each read step, run over the full log and returning one row per record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from topicweir.functions.records import (
    RECORD_ID_COLUMNS,
    create_time_verdict,
    has_invalid_utf8,
    has_create_time,
    key_text,
    source_key,
    value_text,
)
from topicweir.operators.admission import filter_read_committed
from topicweir.operators.copies import deduplicate_records
from topicweir.operators.counting import distinct_records
from topicweir.sinks.quarantine import Quarantine
from topicweir.sources.archive import Archive
from topicweir.storage import resolve_output_folder


def read_committed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each source up to its first open transaction, excluding aborted records."""
    records = filter_read_committed(Archive(spark, data_dir).records())
    return distinct_records(records, "record_ts", "txn_id")


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all keys and values as UTF-8, flagging invalid bytes instead of failing."""
    records = deduplicate_records(Archive(spark, data_dir).records())
    had_bad_bytes = has_invalid_utf8("record_key") | has_invalid_utf8("record_value")
    return records.select(
        *RECORD_ID_COLUMNS,
        key_text(),
        value_text(),
        had_bad_bytes.alias("had_bad_bytes"),
    )


def create_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Use each record's create time as its event time, and quarantine records without one."""
    records = Archive(spark, data_dir).records()
    Quarantine(resolve_output_folder(spark, output_dir), strict).timed_records(records)
    event_ts = when(has_create_time(), col("record_ts"))
    return distinct_records(
        records, create_time_verdict().alias("verdict"), event_ts.alias("event_ts")
    )


def key_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key each record by its topic and partition, ignoring the message key."""
    records = distinct_records(Archive(spark, data_dir).records(), "record_ts")
    return records.select(source_key(), *RECORD_ID_COLUMNS, "record_ts")
