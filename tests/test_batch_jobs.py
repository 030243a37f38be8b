"""Tests for batch job validation, quarantine, persisted tables and pluggable discovery."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, expr

from tests.builders import (
    timestamp_at,
    append_input_files,
    make_registry_entry,
    make_dataframe,
    partition,
    make_polls,
    make_record,
    epoch_micros_at,
)
from tests.compare import (
    assert_matches_sql,
    assert_tables_equal,
    to_row_multiset,
    run_sql_with_shared_steps,
)
from topicweir.functions.records import RECORD_ID_COLUMNS, SOURCE_COLUMNS
from topicweir.functions.time import timestamp_literal
from topicweir.jobs import JOBS
from topicweir.operators.discovery import (
    make_catalog_resolver,
    discover_with_resolver,
    poll_once,
)
from topicweir.operators.windows import group_windows, summarise_groups
from topicweir.plans.counting.source_counts import count_discovered
from topicweir.plans.discovery.polling import PollHistory
from topicweir.plans.registry.providers import make_feed_provider, make_linked_provider
from topicweir.plans.replay.requests import make_request_resolver
from topicweir.sinks.quarantine import Quarantine, RejectedRowsError
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import (
    LINKS,
    POLLS,
    RECORDS,
    REPLAY_REQUESTS,
    RULES,
    SchemaError,
)


@pytest.fixture
def archive(spark, data) -> Archive:
    """Build an archive where ``pay`` is registered from second 5 to 15.

    The poll at second 10 therefore discovers ``pay``. ``mail`` is never registered.
    """
    headers = [{"header_key": "msg-id", "header_value": b"1"}]
    input_dir = append_input_files(
        data,
        records=[
            make_record("pay", 0, 9),
            # The invalid UTF-8 byte in this value is synthetic test data.
            make_record(
                "pay", 1, 10, record_key=b"k", record_value=b"a\xffb", headers=headers
            ),
            make_record("pay", 2, 10.5),
            make_record("pay", 2, 10.5),
            make_record("pay", 3, 11, txn_state="aborted"),
            make_record("pay", 4, 12, timestamp_type=1),
            make_record("pay", 5, 13, record_ts=None),
            make_record("pay", 6, 30),
            make_record("pay", 7, 31, txn_state="open"),
            make_record("pay", 8, 32),
            make_record("mail", 0, 12),
        ],
        partitions=[partition("pay"), partition("pay.dlq"), partition("mail")],
        registry=[
            make_registry_entry(1, "pay", 5, 15),
            make_registry_entry(2, None),
            make_registry_entry(3, "pay.dlq"),
            make_registry_entry(4, "pay.dlq"),
        ],
        polls=make_polls(0, 10, 20),
        requests=[
            {
                "request_id": 1,
                "topic": "pay",
                "start_offset": 0,
                "stop_time": timestamp_at(10.5),
            },
            {"request_id": 2, "topic": "pay", "partition_no": 9},
            {"request_id": 3},
        ],
        feed=[
            {"poll_ts": timestamp_at(0)},
            {"poll_ts": timestamp_at(0), "source_descriptor": {}},
        ],
        links=[("pay.dlq", "mail")],
        rules=[(1, "money", "pay*", "include"), (2, "money", "*.dlq", "exclude")],
    )
    return Archive(spark, input_dir)


def load_inputs(archive: Archive) -> dict:
    table_names = ("records", "registry", "partitions", "polls")
    return {name: getattr(archive, name)() for name in table_names}


def read_verdicts(output, kind: str) -> list[str]:
    rows = SnapshotTable(Quarantine(output).folder(kind)).read().collect()
    return sorted(row.verdict for row in rows)


def test_source_is_read_from_discovery_until_first_open_transaction(archive):
    counts_df = count_discovered(**load_inputs(archive))
    assert to_row_multiset(counts_df) == Counter(
        [
            ("pay_0", epoch_micros_at(10), epoch_micros_at(11), 2),
            ("pay_0", epoch_micros_at(30), epoch_micros_at(31), 1),
        ]
    )


def test_rerun_overwrites_counts(archive, output):
    count_discovered(**load_inputs(archive), output_dir=output.path)
    count_discovered(
        **load_inputs(archive), output_dir=output.path, window=timedelta(minutes=1)
    )
    stored_df = SnapshotTable(output / "source_counts").read()
    assert to_row_multiset(stored_df) == Counter(
        [("pay_0", epoch_micros_at(0), epoch_micros_at(60), 3)]
    )
    assert read_verdicts(output, "records") == ["no_time", "wrong_type"]
    assert read_verdicts(output, "registry") == ["null_name"]


@pytest.mark.parametrize(
    "table, column", [("registry", "topic_name"), ("records", "record_ts")]
)
def test_counting_rejects_input_missing_required_column(archive, table, column):
    tables = load_inputs(archive)
    with pytest.raises(SchemaError, match=column):
        count_discovered(**{**tables, table: tables[table].drop(column)})


def test_strict_counting_rejects_record_without_create_time(archive):
    tables = {
        **load_inputs(archive),
        "registry": archive.registry().dropna(subset="topic_name"),
    }
    with pytest.raises(RejectedRowsError, match="records"):
        count_discovered(**tables, strict=True)


@pytest.mark.parametrize(
    "name, kind, expected",
    [
        ("registry_scan", "registry", ["null_name"]),
        ("source_descriptors", "registry", ["null_name"]),
        ("default_partition_descriptors", "registry", ["null_name"]),
        ("discovery_poll", "registry", ["null_name"]),
        ("registry_validation", "registry", ["null_name", "repeat"]),
        ("descriptor_extract", "pairs", ["null_descriptor"]),
        ("create_time", "records", ["no_time", "wrong_type"]),
        ("custom_partition_resolver", "requests", ["no_partition", "no_partition"]),
    ],
)
def test_invalid_rows_are_quarantined_or_raise_in_strict_mode(
    archive, output, name, kind, expected
):
    JOBS[name](archive.spark, archive.folder, output.path)
    assert read_verdicts(output, kind) == expected
    with pytest.raises(RejectedRowsError, match=kind):
        JOBS[name](archive.spark, archive.folder, strict=True)


def test_registry_validation_writes_valid_topic_names(archive, output):
    JOBS["registry_validation"](archive.spark, archive.folder, output.path)
    assert to_row_multiset(SnapshotTable(output / "clean_topics").read()) == Counter(
        [("pay.dlq",)]
    )


def test_registry_limit_truncates_topic_list(spark, data):
    input_dir = append_input_files(
        data, registry=[make_registry_entry(n, f"t{n % 5000}") for n in range(10_003)]
    )
    limited_df = JOBS["registry_limit"](spark, input_dir)
    assert (limited_df.count(), limited_df.first().n_cut) == (10_000, 3)
    assert_matches_sql(limited_df, JOBS["registry_limit"], input_dir)


def test_groups_are_stored_with_full_records(archive, output):
    JOBS["group_records"](archive.spark, archive.folder, output.path)
    first_group, _ = (
        SnapshotTable(output / "groups").read().orderBy("window_start").collect()
    )
    assert [
        (r.record_offset, r.key_text, r.value_text, r.headers)
        for r in first_group.records
    ] == [
        (1, "k", "a�b", [("msg-id", b"1")]),
        (2, None, None, None),
    ]


def test_group_yields_one_row_regardless_of_size_or_duplicates(spark):
    one_mb_payload = expr("binary(repeat('x', 1000000))")
    rows = [make_record("big", offset, 0) for offset in range(40)] + [
        make_record("copied", 7, 0)
    ] * 34
    records_df = make_dataframe(spark, rows, RECORDS.ddl).withColumn(
        "record_value", one_mb_payload
    )
    sizes_df = summarise_groups(group_windows(records_df)).drop(
        "window_start", "offsets"
    )
    assert to_row_multiset(sizes_df) == Counter(
        [("big_0", 40, 40_000_000), ("copied_0", 1, 1_000_000)]
    )


def test_part_offsets_splits_all_groups_at_same_offset_boundaries(spark):
    rows = [
        make_record("a", 0, 0),
        make_record("a", 9, 0),
        make_record("a", 10, 0),
        make_record("b", 25, 0),
    ]
    parts_df = group_windows(
        make_dataframe(spark, rows * 2, RECORDS.ddl), part_offsets=10
    )
    assert to_row_multiset(
        summarise_groups(parts_df).select("source_key", "part_no", "offsets")
    ) == Counter([("a_0", 0, "0,9"), ("a_0", 1, "10"), ("b_0", 2, "25")])


@pytest.mark.parametrize("name", ["backfill_skipped_history", "window_counts_upsert"])
def test_merge_is_idempotent(spark, awkward_dir, output, name):
    JOBS[name](spark, awkward_dir, output.path)
    assert_matches_sql(
        JOBS[name](spark, awkward_dir, output.path), JOBS[name], awkward_dir
    )


def test_upsert_updates_existing_window_with_late_records(spark, data, output):
    upsert = JOBS["window_counts_upsert"]
    upsert(
        spark,
        append_input_files(
            data, records=[make_record("pay", 0, 1), make_record("pay", 1, 2)]
        ),
        output.path,
    )
    counts_df = upsert(
        spark,
        append_input_files(data, records=[make_record("pay", 2, 3, arrived=4000)]),
        output.path,
    )
    assert to_row_multiset(counts_df) == Counter(
        [("pay_0", epoch_micros_at(0), 3, 2, 2, epoch_micros_at(3600))]
    )


def test_upsert_merges_remaining_records_into_partial_load(spark, data, output):
    upsert = JOBS["window_counts_upsert"]
    first_record = make_record("pay", 0, 1)
    upsert(
        spark,
        append_input_files(
            data, records=[first_record, make_record("pay", 9, 4, arrived=2000)]
        ),
        output.path,
    )
    input_dir = append_input_files(
        data, records=[first_record, make_record("pay", 1, 2), make_record("pay", 2, 3)]
    )
    for _ in range(2):
        counts_df = upsert(spark, input_dir, output.path)
        assert to_row_multiset(counts_df) == Counter(
            [("pay_0", epoch_micros_at(0), 4, 3, 2, epoch_micros_at(1800))]
        )


def test_retention_preserves_full_records_and_is_idempotent(spark, data, output):
    rows = [
        make_record("pay", n, 2000 * n, record_value=b"abc", headers=[])
        for n in range(5)
    ]
    commits = [(1, "group", "pay", 0, 2, timestamp_at(0))]
    input_dir = append_input_files(
        data, records=[*rows, rows[4], make_record("old", 0, 0)], commits=commits
    )
    first_run_df = JOBS["archive_retention"](spark, input_dir, output.path)
    assert to_row_multiset(first_run_df) == Counter(
        [("pay", 0, 3, 2, 1, 9, 2), ("old", 0, 0, 1, 0, 0, None)]
    )
    published_path = (output / "archive" / "version=0").path
    assert (
        spark.read.parquet(published_path).collect()
        == make_dataframe(spark, rows[2:], RECORDS.ddl).collect()
    )
    second_run_df = JOBS["archive_retention"](
        spark, input_dir, output.path, records_path=published_path
    )
    assert to_row_multiset(second_run_df) == Counter([("pay", 0, 3, 0, 0, 9, 2)])


def test_poll_history_returns_point_in_time_snapshots(spark, awkward_dir, output):
    JOBS["discovery_poll"](spark, awkward_dir, output.path)
    history = PollHistory(output / "poll_history")
    for poll in Archive(spark, awkward_dir).polls().toArrow().to_pylist()[:5]:
        expected_sql = f"SELECT topic, partition_no FROM poll_snapshots WHERE poll_id = {poll['poll_id']}"
        assert_tables_equal(
            history.snapshot(poll["poll_ts"]),
            run_sql_with_shared_steps(awkward_dir, expected_sql),
        )


def test_replay_writes_decoded_records(archive, output):
    JOBS["bounded_replay"](archive.spark, archive.folder, output.path)
    stored_df = SnapshotTable(output / "replayed_records").read()
    assert to_row_multiset(
        stored_df.select(*RECORD_ID_COLUMNS, "key_text", "value_text")
    ) == Counter([("pay", 0, 0, None, None), ("pay", 0, 1, "k", "a�b")])


@pytest.mark.parametrize("second", [-900, 0])
def test_poll_once_matches_discovery_over_single_poll(spark, awkward_dir, second):
    input_archive = Archive(spark, awkward_dir)
    registry_df = input_archive.registry()
    resolver = make_catalog_resolver(input_archive.partitions)
    expected_df = discover_with_resolver(
        registry_df, resolver, make_dataframe(spark, make_polls(second), POLLS.ddl)
    )
    actual = to_row_multiset(
        poll_once(registry_df, resolver, timestamp_literal(timestamp_at(second)))
    )
    assert actual and actual == to_row_multiset(expected_df)


def test_discovery_accepts_custom_providers(archive):
    def discover_topics(provider) -> set[str]:
        sources_df = discover_with_resolver(
            provider(), make_catalog_resolver(archive.partitions), archive.polls()
        )
        return {row.topic for row in sources_df.select(*SOURCE_COLUMNS).collect()}

    feed_provider = make_feed_provider(
        "money", lambda: archive.read(RULES), archive.partitions
    )
    linked_provider = make_linked_provider(
        archive.registry, lambda: archive.read(LINKS)
    )
    assert discover_topics(feed_provider) == {"pay"}
    assert discover_topics(linked_provider) == {"pay", "pay.dlq", "mail"}
    assert discover_topics(
        lambda: archive.spark.sql("SELECT 'mail' AS topic_name")
    ) == {"mail"}


def test_discovery_accepts_custom_resolver_and_reader_respects_its_offsets(archive):
    tables = load_inputs(archive)
    requests_df = archive.read(REPLAY_REQUESTS)
    resolver = make_request_resolver(
        requests_df, tables["partitions"], tables["records"]
    )
    sources_df = discover_with_resolver(tables["registry"], resolver, tables["polls"])
    counts_df = count_discovered(**{**tables, "partitions": sources_df}).drop(
        "window_end"
    )
    assert to_row_multiset(counts_df) == Counter(
        [("pay_0", epoch_micros_at(9), 1), ("pay_0", epoch_micros_at(10), 1)]
    )


def test_reader_respects_descriptor_time_bounds(archive):
    descriptors_df = make_dataframe(
        archive.spark,
        [
            ("pay", 0, timestamp_at(9), timestamp_at(10.5)),
            ("mail", 0, timestamp_at(99), None),
        ],
        "topic string, partition_no int, start_time timestamp, stop_time timestamp",
    )
    registry_df = descriptors_df.select(col("topic").alias("topic_name"))
    counts_df = count_discovered(
        archive.records(), registry_df, descriptors_df, archive.polls()
    )
    assert to_row_multiset(counts_df.drop("window_end")) == Counter(
        [("pay_0", epoch_micros_at(9), 1), ("pay_0", epoch_micros_at(10), 1)]
    )
