"""Streaming runtime behaviour: source discovery, window finalization, late and invalid records."""

from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    inline,
    lit,
    timestamp_micros,
)

from tests.builders import (
    append_input_files,
    make_registry_entry,
    make_dataframe,
    partition,
    make_polls,
    make_record,
    epoch_micros_at,
)
from tests.compare import assert_matches_sql, to_row_multiset
from tests.streams import delete_last_commits, wait_until, get_executed_write_plans
from topicweir.jobs import JOBS
from topicweir.operators.discovery import first_partition_resolver
from topicweir.sinks.quarantine import Quarantine
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS, REGISTRY, RULES
from topicweir.streaming.activity import SlidingRates, SourceSessions
from topicweir.streaming.discovery_log import stream_discovery_log
from topicweir.streaming.intake import DiscoveryConfig, RecordIngestion, dynamic_read
from topicweir.streaming.live import build_live_job
from topicweir.streaming.payload_load import PayloadLoader
from topicweir.streaming.routing import FeedRouter
from topicweir.streaming.slowest_source import (
    SlowestSourceWindows,
    slowest_source_windows,
)
from topicweir.streaming.source_counts import SourceCounts
from topicweir.streaming.upserts import stream_latest_value
from topicweir.streaming.window_counts import final_windows, log_sink


def read_verdicts(output, kind: str) -> list[str]:
    rows = output.spark.read.parquet(Quarantine(output).folder(kind).path).collect()
    return sorted(row.verdict for row in rows)


def test_sources_are_added_at_runtime_and_never_removed(spark, data, output):
    archive = Archive(
        spark,
        append_input_files(data, registry=[make_registry_entry(1, "pay", removed=5)]),
    )
    append_input_files(
        data, records=[make_record("pay", 0, 1), make_record("mail", 0, 1)]
    )
    job = RecordIngestion(
        archive.stream(RECORDS), DiscoveryConfig(archive.registry), output
    )
    (query,) = job.start(every=timedelta(milliseconds=100))
    try:
        query.processAllAvailable()
        append_input_files(data, registry=[make_registry_entry(2, "mail")])
        new_records = [
            make_record("pay", 1, 9),
            make_record("mail", 1, 9),
            make_record("mail", 0, 9, partition_no=1),
        ]
        append_input_files(
            data, records=[*new_records, make_record("pay", 0, 9, partition_no=1)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_row_multiset(
        job.table.read().select("source_key", "record_offset")
    ) == Counter([("pay_0", 0), ("pay_0", 1), ("mail_0", 1), ("mail_1", 0)])


def test_stream_quarantines_invalid_rows_or_fails_in_strict_mode(spark, data, output):
    data_dir = append_input_files(
        data,
        records=[make_record("pay", 0, 1), make_record("pay", 1, 2, timestamp_type=1)],
        partitions=[partition("pay")],
        registry=[make_registry_entry(1, "pay"), make_registry_entry(2, None)],
        polls=make_polls(0),
    )
    assert dynamic_read(spark, data_dir, output.path).count() == 1
    assert read_verdicts(output, "records") == ["wrong_type"]
    assert read_verdicts(output, "registry") == ["null_name"]
    with pytest.raises(StreamingQueryException, match="null_name"):
        dynamic_read(spark, data_dir, strict=True)


def test_grouping_quarantines_invalid_timestamps_while_staging_valid_records(
    spark, data, output
):
    def run_and_get_offsets(*rows: dict, strict: bool = False) -> list[str]:
        data_dir = append_input_files(data, records=list(rows))
        groups_df = JOBS["stream_group_records"](
            spark, data_dir, output.path, strict=strict
        )
        return [group.offsets for group in groups_df.collect()]

    append_input_files(
        data,
        partitions=[partition("pay")],
        registry=[make_registry_entry(1, "pay")],
        polls=make_polls(0),
    )
    with pytest.raises(StreamingQueryException, match="wrong_type"):
        run_and_get_offsets(
            *[make_record("pay", 0, 1, timestamp_type=1)] * 2, strict=True
        )
    assert run_and_get_offsets() == []

    valid_records = [make_record("pay", offset, 2) for offset in (1, 1, 2)]
    null_ts_records = [
        make_record(topic, 3, 2, record_ts=None) for topic in ("pay", "unlisted", None)
    ]
    assert run_and_get_offsets(
        *valid_records, *null_ts_records, make_record("pay", 4, 2, timestamp_type=None)
    ) == ["1,2"]
    quarantine = Quarantine(output).folder("records")
    quarantined_df = spark.read.parquet(quarantine.path)
    assert to_row_multiset(quarantined_df.drop("topic", "partition_no")) == Counter(
        [
            (0, epoch_micros_at(1), 1, epoch_micros_at(1), "wrong_type", 0),
            (3, None, 0, epoch_micros_at(2), "no_time", 2),
        ]
    )
    assert not list(Path(output.path, "arrived").iterdir())


def test_stream_enforces_offset_bounds_and_one_descriptor_per_source(
    spark, data, output
):
    rows = [make_record("pay", offset, offset) for offset in range(6)]
    archive = Archive(
        spark,
        append_input_files(
            data, records=rows, registry=[make_registry_entry(1, "pay")]
        ),
    )

    def read_until(*stop_offsets: int) -> list[int]:
        def resolver(topics_df):
            descriptors_df = topics_df.withColumns(
                {"partition_no": lit(0), "start_offset": lit(2)}
            )
            return descriptors_df.withColumn(
                "stop_offset", explode(lit(list(stop_offsets)))
            )

        discovery = DiscoveryConfig(archive.registry, resolver)
        job = RecordIngestion(
            archive.stream(RECORDS), discovery, output / str(len(stop_offsets))
        )
        job.catch_up()
        return sorted(row.record_offset for row in job.table.read().collect())

    assert read_until(4) == [2, 3]
    with pytest.raises(
        StreamingQueryException, match="one descriptor per source: pay_0"
    ):
        read_until(4, 5)


def test_lagging_source_keeps_windows_open_until_idle(spark, data, output):
    archive = Archive(
        spark,
        append_input_files(
            data,
            registry=[make_registry_entry(1, "fast"), make_registry_entry(2, "slow")],
        ),
    )

    def run_and_get_counts(*rows: dict) -> Counter:
        append_input_files(data, records=list(rows))
        discovery = DiscoveryConfig(archive.registry)
        job = SourceCounts(
            archive.stream(RECORDS), discovery, output, grace=timedelta(0)
        )
        job.catch_up()
        return to_row_multiset(job.log.counts.read())

    lagging_records = [
        make_record("slow", 0, 1, arrived=500),
        make_record("slow", 1, 2, arrived=500),
    ]
    assert run_and_get_counts(make_record("fast", 0, 500), *lagging_records) == Counter(
        [("slow_0", epoch_micros_at(1), 1)]
    )
    assert run_and_get_counts(
        make_record("slow", 2, 2.5, arrived=510), make_record("fast", 1, 600)
    ) == Counter(
        [
            ("slow_0", epoch_micros_at(1), 1),
            ("slow_0", epoch_micros_at(2), 2),
            ("fast_0", epoch_micros_at(500), 1),
        ]
    )


def test_live_job_keeps_polling_without_new_records(spark, data, output):
    rows = [
        make_record("pay", 0, 1),
        make_record("pay", 1, 1.5),
        make_record("pay", 2, 60),
        make_record("mail", 0, 1),
    ]
    archive = Archive(
        spark,
        append_input_files(
            data, records=rows, registry=[make_registry_entry(1, "pay")]
        ),
    )
    records_df = archive.stream(RECORDS).withColumn("appended_at", current_timestamp())
    job = build_live_job(records_df, archive.location(REGISTRY), output.path)
    queries = job.start(every=timedelta(seconds=1))
    try:
        wait_until(
            lambda: ("Entry with key pay_0 has 2 elements.",)
            in to_row_multiset(job.log.lines())
        )
        append_input_files(data, registry=[make_registry_entry(2, "mail")])
        wait_until(lambda: ("mail", 0, 1, None) in to_row_multiset(job.ledger.bounds()))
        wait_until(lambda: not job.arrived.has(0))
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def test_finalized_window_is_never_updated(spark, data, output):
    def run_and_get_windows(*rows: dict) -> Counter:
        data_dir = append_input_files(data, records=list(rows))
        return to_row_multiset(
            final_windows(spark, data_dir, output.path, delay=timedelta(seconds=10))
        )

    future_record = make_record("pay", 2, 9000, arrived=2)
    first_result = run_and_get_windows(
        make_record("pay", 0, 0),
        make_record("pay", 1, 1),
        future_record,
        make_record("pay", 3, 11),
    )
    assert first_result == Counter([("pay_0", epoch_micros_at(0), 1)])
    assert read_verdicts(output, "records") == ["dated_ahead"]

    delete_last_commits(Path(output.path))
    late_record = make_record("pay", 4, 0.5, arrived=12)
    on_time_record = make_record("pay", 5, 1.5, arrived=12)
    second_result = run_and_get_windows(
        late_record, on_time_record, make_record("pay", 6, 12)
    )
    assert second_result == Counter(
        [("pay_0", epoch_micros_at(0), 1), ("pay_0", epoch_micros_at(1), 2)]
    )
    assert read_verdicts(output, "late") == ["late"]


def test_watermark_advances_between_arrival_intervals_within_one_file(
    spark, data, output
):
    on_time_record = make_record("pay", 1, 1, arrived=599)
    late_record = make_record("mail", 0, 1, arrived=600)
    data_dir = append_input_files(
        data, records=[late_record, make_record("pay", 0, 100), on_time_record]
    )
    assert to_row_multiset(final_windows(spark, data_dir, output.path)) == Counter(
        [("pay_0", epoch_micros_at(1), 1)]
    )
    assert read_verdicts(output, "dropped") == ["late"]


def test_late_arriving_open_transaction_retracts_counted_records(spark, data, output):
    discovery_tables = {
        "partitions": [partition("pay")],
        "registry": [make_registry_entry(1, "pay")],
        "polls": make_polls(0),
    }
    data_dir = append_input_files(
        data,
        records=[make_record("pay", 0, 1), make_record("pay", 2, 1)],
        **discovery_tables,
    )
    assert (
        JOBS["stream_source_counts"](spark, data_dir, output.path).first().n_elements
        == 2
    )
    append_input_files(data, records=[make_record("pay", 1, 1, txn_state="open")])
    assert (
        JOBS["stream_source_counts"](spark, data_dir, output.path).first().n_elements
        == 1
    )


def test_partially_failed_drain_completes_before_processing_new_records(
    spark, data, output
):
    # A file at the log directory's path makes the drain fail after it has written the counts.
    blocking_file = Path(output.path, "log")
    blocking_file.parent.mkdir()
    blocking_file.touch()
    with pytest.raises(Py4JJavaError):
        log_sink(
            spark,
            append_input_files(data, records=[make_record("pay", 0, 1)]),
            output.path,
        )
    blocking_file.unlink()
    lines_df = log_sink(
        spark,
        append_input_files(data, records=[make_record("mail", 0, 1)]),
        output.path,
    )
    assert_matches_sql(lines_df, log_sink, data)


def test_log_sink_handles_extreme_create_times(spark, data):
    records_df = make_dataframe(
        spark, [make_record("pay", offset, 0) for offset in (-1, 1)], RECORDS.ddl
    )
    extreme_ts_df = records_df.withColumn(
        "record_ts", timestamp_micros(col("record_offset") * 9 * 10**18)
    )
    extreme_ts_df.write.parquet(str(data / "topic_records.parquet"))
    assert log_sink(spark, str(data)).count() == 2


def test_live_job_supports_custom_provider_and_resolver_without_data_loss(
    spark, data, output
):
    topic_names = ["busy", "quiet"]

    def run_job(*rows: dict):
        job = build_live_job(
            Archive(spark, append_input_files(data, records=list(rows))).stream(
                RECORDS
            ),
            lambda: make_dataframe(
                spark, [(name,) for name in topic_names], "topic_name string"
            ),
            output.path,
            first_partition_resolver,
            idle_after=timedelta(microseconds=1),
            groups=True,
        )
        job.catch_up()
        return job

    run_job(make_record("busy", 0, 70), make_record("busy", 1, 100))
    topic_names.remove("busy")
    job = run_job(
        make_record("quiet", 0, 80, record_value=b"old"), make_record("busy", 2, 70.5)
    )
    job.drain()
    emitted_df = job.groups.read().select("source_key", inline("records"))
    assert to_row_multiset(
        emitted_df.select("source_key", "record_offset", "value_text")
    ) == Counter([("busy_0", 0, None), ("busy_0", 1, None), ("quiet_0", 0, "old")])
    assert read_verdicts(output, "late") == ["late"]
    discoveries_df = job.ledger.discoveries.table.read().drop(
        "poll_id", "poll_ts", "partition_no"
    )
    assert to_row_multiset(discoveries_df) == Counter(
        [("busy", "new", 2, 2), ("quiet", "new", 2, 2), ("busy", "gone", 1, 2)]
    )


def test_each_feed_can_be_read_independently(spark, data, output):
    rows = [make_record("pay", 0, 1, record_value=b"whole"), make_record("mail", 0, 1)]
    rules = [(1, "../money é", "pay", "include"), (2, "", "p*", "include")]
    archive = Archive(spark, append_input_files(data, records=rows * 2, rules=rules))
    job = FeedRouter(archive.stream(RECORDS), lambda: archive.read(RULES), output)
    job.catch_up()
    for feed, row in (("../money é", rows[0]), ("", rows[0]), (None, rows[1])):
        feed_df = spark.read.parquet(job.feed_path(feed)).select(*RECORDS.columns)
        assert feed_df.collect() == make_dataframe(spark, [row], RECORDS.ddl).collect()


@pytest.mark.parametrize("n_feeds", [3, 70])
def test_feeds_are_fully_written_without_sort_by_feed_in_plan(
    spark, data, output, n_feeds
):
    rows = [
        make_record("pay", offset, 1, record_value=b"") for offset in (0, 1, 64, 64)
    ]
    rules = [(i, f"feed {i}", "p*", "include") for i in range(n_feeds)]
    data_dir = append_input_files(
        data,
        records=[*rows, make_record(None, 0, 1)],
        rules=[*rules, (n_feeds, None, "*", "include")],
    )
    totals_df = JOBS["stream_feed_routing"](spark, data_dir, output.path)
    expected = [(None, None, 1), *((feed, "pay", 3) for _, feed, _, _ in rules)]
    assert to_row_multiset(
        totals_df.select("feed_name", "topic", "n_records")
    ) == Counter(expected)
    (plan,) = get_executed_write_plans(output / "feeds")
    assert not re.search(r"\bfeed#\d+ ASC", plan)


def test_field_types_are_inferred_once_and_persist_across_runs(spark, data, output):
    def load_payloads(*payloads: tuple[int, bytes | None]) -> PayloadLoader:
        rows = [
            make_record("pay", offset, offset, record_value=value)
            for offset, value in payloads
        ]
        job = PayloadLoader(
            Archive(spark, append_input_files(data, records=rows)).stream(RECORDS),
            output,
        )
        job.catch_up()
        return job

    first_payload = (
        0,
        b'{"n": 9007199254740993, "s": "\\u00e9", "later": null, "o": {"a": [1, ":"]}}',
    )
    load_payloads(first_payload, (1, None))
    delete_last_commits(Path(output.path))
    job = load_payloads(
        first_payload,
        (2, b'{"n": "2", "later": true}'),
        (3, b'{"later": false}'),
        (4, b"[]"),
    )
    assert to_row_multiset(job.outcomes().drop("topic", "partition_no")) == Counter(
        [
            (0, 3, 0, "loaded"),
            (1, 0, 0, "no_value"),
            (2, 1, 1, "type_conflict"),
            (3, 0, 0, "loaded"),
            (4, 0, 0, "unparsed"),
        ]
    )
    field_paths = (
        "fields.n.integer",
        "fields.s.string",
        "fields.o.json",
        "fields.later.boolean",
    )
    assert to_row_multiset(job.loaded.read().select(*field_paths)) == Counter(
        [(2**53 + 1, "é", '{"a": [1, ":"]}', None), (None, None, None, False)]
    )


def test_field_types_are_inferred_from_first_record_per_topic_and_json_shape(
    spark, data, output, either_size
):
    numeric_payload = b'{"a": 1}'
    string_payload = b'{"a": "1", "b": []}'
    rows = [
        make_record("pay", 0, 2, record_value=numeric_payload),
        *[make_record("pay", 0, 1, partition_no=1, record_value=numeric_payload)] * 2,
        make_record("pay", 2, 3, record_value=string_payload),
        make_record("pay", 1, 3, record_value=string_payload),
        make_record("ship", 0, 4, record_value=string_payload),
        make_record("ship", 1, 5, record_value=numeric_payload),
    ]
    job = PayloadLoader(
        Archive(spark, append_input_files(data, records=rows)).stream(RECORDS), output
    )
    job.catch_up()
    assert to_row_multiset(job.outcomes()) == Counter(
        [
            ("pay", 1, 0, 1, 0, "loaded"),
            ("pay", 0, 0, 0, 0, "loaded"),
            ("pay", 0, 1, 1, 1, "type_conflict"),
            ("pay", 0, 2, 0, 1, "type_conflict"),
            ("ship", 0, 0, 2, 0, "loaded"),
            ("ship", 0, 1, 0, 1, "type_conflict"),
        ]
    )


def test_loaded_and_quarantined_records_are_deduplicated_separately(
    spark, data, output
):
    # All payloads, including the malformed one, are synthetic test data.
    valid_payload = b'{"a": 1}'
    malformed_payload = b'{"a": '
    rows = [
        *[make_record("pay", 0, 1, record_value=valid_payload)] * 3,
        make_record("pay", 1, 2, record_value=valid_payload),
        *[make_record("pay", 64, 3)] * 2,
        *[make_record("pay", 65, 4, record_value=b"")] * 2,
        *[
            make_record("pay", 128, 5, record_value=value)
            for value in (valid_payload, malformed_payload)
        ],
        *[make_record("pay", 0, 6, partition_no=None, record_value=valid_payload)] * 2,
        make_record("pay", None, 7, record_value=valid_payload),
    ]
    for batch in ([], rows):
        job = PayloadLoader(
            Archive(spark, append_input_files(data, records=batch)).stream(RECORDS),
            output,
        )
        job.catch_up()
    assert to_row_multiset(
        job.outcomes().select("partition_no", "record_offset", "verdict")
    ) == Counter(
        [
            (0, 0, "loaded"),
            (0, 1, "loaded"),
            (0, 64, "no_value"),
            (0, 65, "unparsed"),
            (0, 128, "loaded"),
            (0, 128, "unparsed"),
            (None, 0, "loaded"),
        ]
    )
    for table in (job.loaded, job.rejected):
        stored_df = spark.read.parquet(table.folder.path).drop("batch")
        assert set(stored_df.columns) == set(table.read().columns)


def test_log_sink_writes_utf8_files_and_is_idempotent(spark, data, output):
    data_dir = append_input_files(
        data, records=[make_record("é\r", 0, 1), make_record("é\r", 1, 8)]
    )
    for _ in range(2):
        lines_df = log_sink(spark, data_dir, output.path, window=timedelta(seconds=7))
        delete_last_commits(Path(output.path))
    log_bytes = b"".join(
        file.read_bytes() for file in Path(output.path).glob("log/*/part-*")
    )
    assert log_bytes.decode() == "Entry with key é\r_0 has 1 elements.\n" * 2
    assert lines_df.count() == 2


def test_fired_window_counts_late_records_as_dropped_and_ignores_duplicates(
    spark, data, output
):
    archive = Archive(spark, append_input_files(data, polls=make_polls(10, 20)))

    def run_and_get_first_window(*rows: dict) -> tuple:
        append_input_files(data, records=list(rows))
        job = SlowestSourceWindows(archive.stream(RECORDS), archive.polls, output)
        job.catch_up()
        return min(to_row_multiset(job.windows()))[2:]

    counted_record = make_record("pay", 0, 1)
    assert run_and_get_first_window(
        counted_record, make_record("pay", 2, 5), make_record("pay", 3, 11)
    ) == (epoch_micros_at(10), 1, 0)
    assert run_and_get_first_window(counted_record, make_record("pay", 1, 1.5)) == (
        epoch_micros_at(10),
        1,
        1,
    )


def test_no_records_are_dropped_when_polls_are_archived_first(spark, data, output):
    data_dir = append_input_files(
        data, polls=make_polls(10, 100, 200), records=[make_record("pay", 0, 1)]
    )
    first_window = ("pay_0", epoch_micros_at(1), epoch_micros_at(100), 1, 0)
    assert to_row_multiset(
        slowest_source_windows(spark, data_dir, output.path)
    ) == Counter([first_window])
    append_input_files(data, records=[make_record("pay", 1, 120)])
    second_window = ("pay_0", epoch_micros_at(120), epoch_micros_at(200), 1, 0)
    assert to_row_multiset(
        slowest_source_windows(spark, data_dir, output.path)
    ) == Counter([first_window, second_window])


def test_discovery_log_quarantines_out_of_order_polls(spark, data, output):
    data_dir = append_input_files(
        data, registry=[make_registry_entry(1, "pay")], partitions=[partition("pay")]
    )
    for polls in (make_polls(10), make_polls(5, 20)):
        append_input_files(data, polls=polls)
        log_df = stream_discovery_log(spark, data_dir, output.path)
    assert to_row_multiset(log_df.select("poll_id", "change_kind")) == Counter(
        [(10, "new")]
    )
    assert read_verdicts(output, "polls") == ["out_of_order"]


def test_late_record_merges_two_stored_sessions(spark, data, output):
    def run_and_get_sessions(*rows: dict) -> Counter:
        records_df = Archive(
            spark, append_input_files(data, records=list(rows))
        ).stream(RECORDS)
        job = SourceSessions(records_df, output)
        job.catch_up()
        return to_row_multiset(
            job.table.read().filter("source_key = 'pay_0'").drop("source_key")
        )

    separate_sessions = run_and_get_sessions(
        make_record("pay", 0, 0),
        make_record("pay", 1, 60),
        make_record("other", 0, 500),
    )
    assert separate_sessions == Counter(
        [
            (epoch_micros_at(0), epoch_micros_at(0), 1),
            (epoch_micros_at(60), epoch_micros_at(60), 1),
        ]
    )
    merged_sessions = run_and_get_sessions(
        make_record("pay", 2, 30, arrived=510), make_record("other", 1, 900)
    )
    assert merged_sessions == Counter([(epoch_micros_at(0), epoch_micros_at(60), 3)])


def test_window_duration_must_be_multiple_of_slide(spark, sample_dir, output):
    with pytest.raises(ValueError, match="multiple"):
        SlidingRates(
            Archive(spark, sample_dir).stream(RECORDS), output, timedelta(seconds=90)
        )


def test_stale_record_does_not_restore_deleted_key(spark, data, output):
    upsert = make_record("pay", 0, 0, record_key=b"", record_value=b"")
    tombstone = make_record("pay", 1, 0, record_key=b"")
    row_counts = [
        stream_latest_value(
            spark, append_input_files(data, records=[row]), output.path
        ).count()
        for row in (upsert, tombstone, upsert)
    ]
    assert row_counts == [1, 0, 0]
