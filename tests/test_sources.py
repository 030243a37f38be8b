"""Test input schemas, table locations and Kafka connector row conversion."""

from __future__ import annotations

import re

import pytest
from pyspark.errors import AnalysisException

from tests.builders import timestamp_at, make_dataframe
from topicweir.sources import kafka
from topicweir.sources.archive import Archive, TableLocation
from topicweir.sources.schemas import POLLS, RECORDS, REGISTRY, SchemaError

CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key:string,value:binary>>"
)


def test_conform_widens_integers_and_drops_extra_columns(spark):
    df = make_dataframe(spark, [], "note string, poll_ts timestamp, poll_id int")
    assert POLLS.conform(df).dtypes == [("poll_id", "bigint"), ("poll_ts", "timestamp")]


def test_conform_reports_all_schema_errors(spark):
    with pytest.raises(
        SchemaError, match="poll_id is string, not bigint.*poll_ts is missing"
    ):
        POLLS.conform(make_dataframe(spark, [], "poll_id string"))


def test_missing_table_raises_analysis_exception(spark, data):
    with pytest.raises(AnalysisException, match="topic_registry"):
        Archive(spark, str(data)).registry()


def test_stream_rejects_files_with_missing_columns(spark, data):
    make_dataframe(spark, [("a",)], "topic string").write.parquet(str(data))
    with pytest.raises(SchemaError, match="record_offset is missing"):
        TableLocation(str(data)).stream(spark, RECORDS)


def test_stream_can_start_without_data_files(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    assert TableLocation(str(tmp_path)).stream(spark, POLLS).columns == [
        "poll_id",
        "poll_ts",
    ]


def test_reads_registry_in_configured_format(spark, tmp_path):
    (tmp_path / "topics.csv").write_text("topic_name,comment\npay,new\n")
    location = TableLocation(str(tmp_path / "topics.csv"), "csv", {"header": "true"})
    row = location.read(spark, REGISTRY).first()
    assert (row.topic_name, row.added_at, row.removed_at) == ("pay", None, None)


def test_reads_registry_from_catalog(spark):
    make_dataframe(spark, [("pay",)], "topic_name string").createOrReplaceTempView(
        "wanted_topics"
    )
    assert (
        TableLocation("wanted_topics", "table").read(spark, REGISTRY).first().topic_name
        == "pay"
    )


def test_reader_options_default_to_read_committed_and_latest_offsets():
    options = kafka.reader_options(
        "one:9092,two:9092", overrides={"maxOffsetsPerTrigger": "5"}
    )
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert options["kafka.isolation.level"] == "read_committed"
    assert options["startingOffsets"] == "latest"
    assert options["maxOffsetsPerTrigger"] == "5"
    with pytest.raises(ValueError, match="bootstrap"):
        kafka.reader_options(" ")


def test_subscription_pattern_excludes_only_internal_topics():
    topics = [
        "pay",
        "__x",
        "__consumer_offsets",
        "__consumer_offsets2",
        "__transaction_state",
    ]
    matched_topics = [
        topic for topic in topics if re.fullmatch(kafka.ALL_TOPICS, topic)
    ]
    assert matched_topics == ["pay", "__x", "__consumer_offsets2"]


def test_converts_connector_rows_to_log_records(spark):
    connector_row = (
        b"k",
        b"v",
        "pay",
        3,
        2**40,
        timestamp_at(0),
        0,
        [{"key": "msg-id", "value": b"1"}],
    )
    connector_df = make_dataframe(spark, [connector_row], CONNECTOR_SCHEMA)
    records_df = kafka.from_connector_rows(connector_df)
    assert records_df.dtypes == list(RECORDS.columns.items())
    row = records_df.first()
    assert (row.topic, row.partition_no, row.record_offset) == ("pay", 3, 2**40)
    assert (row.record_key, row.record_value, row.txn_state) == (
        b"k",
        b"v",
        "committed",
    )
    assert row.headers[0].header_key == "msg-id"
    assert (
        kafka.from_connector_rows(connector_df.drop("headers")).first().headers is None
    )
