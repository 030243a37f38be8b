"""Tests for the command-line interface."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from tests.builders import (
    timestamp_at,
    append_input_files,
    make_registry_entry,
    make_dataframe,
    make_record,
    epoch_micros_at,
)
from tests.compare import to_row_multiset
from tests.streams import wait_until
from topicweir import cli
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.sources.schemas import RECORDS
from topicweir.streaming.windows import WindowLog


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    assert parse_args(
        ["topic_rate_forecast", "in", "--start", "2024-03-01T00:10"]
    ).start == timestamp_at(600)
    args = parse_args(
        ["final_windows", "in", "--delay", "0.5", "--strict", "--files-per-batch", "2"]
    )
    assert (args.delay, args.window) == (timedelta(seconds=0.5), timedelta(seconds=1))
    assert (args.strict, args.files_per_batch) == (True, 2)


def test_result_is_written_to_output_dir_or_printed(
    spark, data, output, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    input_dir = append_input_files(
        data,
        records=[make_record("pay", 0, 3)],
        registry=[make_registry_entry(1, "listed-topic")],
    )
    cli.main(["group_count", input_dir, "--window", "10", "--output-dir", output.path])
    assert to_row_multiset(SnapshotTable(output / "result").read()) == Counter(
        [("pay_0", epoch_micros_at(0), epoch_micros_at(10), 1)]
    )
    cli.main(["registry_scan", input_dir])
    assert "listed-topic" in capsys.readouterr().out


def test_follow_runs_streaming_job_against_configured_brokers(
    spark, data, output, monkeypatch
):
    input_dir = append_input_files(
        data,
        records=[
            make_record("pay", 0, 1),
            make_record("pay", 1, 5),
            make_record("mail", 0, 1),
        ],
    )
    make_dataframe(spark, [("pay",)], "topic_name string").createOrReplaceTempView(
        "followed_topics"
    )

    def fake_stream_brokers(_, options: dict):
        assert (options["kafka.bootstrap.servers"], options["minPartitions"]) == (
            "one:9092",
            "64",
        )
        return Archive(spark, input_dir).stream(RECORDS)

    def wait_for_log_output(_) -> None:
        wait_until(lambda: not WindowLog(output).lines().isEmpty())

    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(cli, "stream_brokers", fake_stream_brokers)
    monkeypatch.setattr(type(spark.streams), "awaitAnyTermination", wait_for_log_output)
    command = (
        "follow --bootstrap-servers one:9092 --kafka-option minPartitions=64 --poll-interval 1 "
        "--registry followed_topics --registry-format table --grace 0"
    )
    cli.main([*command.split(), "--output-dir", output.path])
    assert to_row_multiset(WindowLog(output).lines()) == Counter(
        [("Entry with key pay_0 has 1 elements.",)]
    )
    assert not spark.streams.active
