"""The command line: run one job over an archive, or follow a live log."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import SparkSession

from topicweir.jobs import JOBS
from topicweir.session import build_session
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import TableLocation
from topicweir.sources.kafka import ALL_TOPICS, reader_options, stream_brokers
from topicweir.sources.schemas import RECORDS
from topicweir.storage import Folder
from topicweir.streaming.live import follow


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


_PARSERS = {"int": int, "str": str, "timedelta": seconds, "datetime": iso_time}
_REPEATED_OPTION = {
    "type": key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="topicweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    follow_parser = subparsers.add_parser(
        "follow", help="Count and log the listed topics in real time."
    )
    source_group = follow_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--bootstrap-servers", help="read these Kafka brokers")
    source_group.add_argument(
        "--records", help="read the Parquet files that land in this folder"
    )
    follow_parser.add_argument(
        "--topic-pattern", default=ALL_TOPICS, help="the topics to fetch at all"
    )
    follow_parser.add_argument("--kafka-option", **_REPEATED_OPTION)
    follow_parser.add_argument(
        "--registry", required=True, help="a path or a table name"
    )
    follow_parser.add_argument(
        "--registry-format", default="parquet", help="a data source, or 'table'"
    )
    follow_parser.add_argument("--registry-option", **_REPEATED_OPTION)
    follow_parser.add_argument(
        "--catalog", help="a Parquet table of partitions; else those in the stream"
    )
    follow_parser.add_argument(
        "--output-dir", required=True, help="for the log, tables and progress"
    )
    _add_options(follow_parser, follow)

    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="the folder that holds the tables")
        job_parser.add_argument(
            "--output-dir", help="store the result there instead of showing it"
        )
        _add_options(job_parser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig()
    logging.getLogger("topicweir").setLevel(logging.INFO)
    spark = build_session(f"topicweir {command}")
    if command == "follow":
        _run_streaming_job(spark, options)
    else:
        _run(spark, JOBS[command], options)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI option for each function parameter that has a default value."""
    for name, parameter in inspect.signature(function).parameters.items():
        if name in ("output_dir", "partitions") or parameter.default is parameter.empty:
            continue
        flag = f"--{name.replace('_', '-')}"
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name == "bool":
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_PARSERS[type_name],
                default=parameter.default,
                metavar=_PARSERS[type_name].__name__.upper(),
                help=None if parameter.default is None else "default: %(default)s",
            )


def _run(spark: SparkSession, job: Callable, options: dict) -> None:
    output_dir = options["output_dir"]
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark, **{name: value for name, value in options.items() if name in job_params}
    )
    if output_dir:
        SnapshotTable(Folder(spark, output_dir) / "result").replace(result_df)
    else:
        result_df.show(truncate=60)


def _run_streaming_job(spark: SparkSession, options: dict) -> None:
    pop_option = options.pop
    kafka_args = (
        pop_option("bootstrap_servers"),
        pop_option("topic_pattern"),
        dict(pop_option("kafka_option")),
    )
    if records_dir := pop_option("records"):
        records_df = TableLocation(records_dir).stream(spark, RECORDS)
    else:
        records_df = stream_brokers(spark, reader_options(*kafka_args))
    registry_args = (
        pop_option("registry"),
        pop_option("registry_format"),
        dict(pop_option("registry_option")),
    )
    partitions = (
        TableLocation(catalog_path) if (catalog_path := pop_option("catalog")) else None
    )
    queries = follow(
        records_df, TableLocation(*registry_args), partitions=partitions, **options
    )
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for query in queries:
            query.stop()
