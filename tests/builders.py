"""Builders for small test archives. All names, payloads and malformed bytes are synthetic."""

from __future__ import annotations

import os
import random
import time
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicweir.functions.time import EPOCH, to_micros
from topicweir.sources import schemas

MIDNIGHT = datetime(2024, 3, 1, tzinfo=timezone.utc)

TABLES = {
    "records": schemas.RECORDS,
    "partitions": schemas.PARTITIONS,
    "registry": schemas.REGISTRY,
    "polls": schemas.POLLS,
    "commits": schemas.COMMITS,
    "requests": schemas.REPLAY_REQUESTS,
    "feed": schemas.DESCRIPTOR_FEED,
    "links": schemas.LINKS,
    "rules": schemas.RULES,
}


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def epoch_micros_at(seconds: float) -> int:
    """Return :func:`timestamp_at` in epoch microseconds, the format used in row comparisons."""
    return to_micros(timestamp_at(seconds) - EPOCH)


def make_record(
    topic: str, offset: int, created: float, arrived: float | None = None, **fields
) -> dict:
    """Build a committed record in partition 0. Use ``fields`` to override the defaults."""
    return {
        "topic": topic,
        "partition_no": 0,
        "record_offset": offset,
        "record_ts": timestamp_at(created),
        "timestamp_type": 0,
        "appended_at": timestamp_at(created if arrived is None else arrived),
        "txn_state": "committed",
        **fields,
    }


def partition(topic: str, partition_no: int = 0, created: float = -1000) -> dict:
    return {
        "topic": topic,
        "partition_no": partition_no,
        "created_at": timestamp_at(created),
    }


def make_registry_entry(
    entry_id: int,
    topic_name: str | None,
    added: float = -1000,
    removed: float | None = None,
) -> dict:
    timestamps = {
        "added_at": timestamp_at(added),
        "removed_at": None if removed is None else timestamp_at(removed),
    }
    return {"entry_id": entry_id, "topic_name": topic_name, **timestamps}


def make_polls(*seconds: int) -> list[dict]:
    return [{"poll_id": second, "poll_ts": timestamp_at(second)} for second in seconds]


def to_arrow(rows: Iterable[dict | tuple], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], ddl: str
) -> DataFrame:
    return spark.createDataFrame(to_arrow(rows, ddl), ddl)


def append_input_files(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table. Streams read the files in append order."""
    for name, rows in tables.items():
        schema = TABLES[name]
        table_dir = data_dir / f"{schema.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        staging_path = table_dir / f".part-{file_index}"
        pq.write_table(to_arrow(rows, schema.ddl), staging_path)
        os.utime(staging_path, (time.time() + file_index,) * 2)
        staging_path.rename(table_dir / f"part-{file_index}.parquet")
    return str(data_dir)


_TOPICS = [
    "a",
    "A",
    "a_1",
    "a.dlq",
    "b-x",
    "pay.v1",
    "pay.v2",
    "é😀",
    "x" * 249,
    "%",
    "[a]",
    "gone",
]
_INVALID_TOPICS = [None, "", ".", "a\n", " a"]
_MISTYPED_TOPICS = [
    *_INVALID_TOPICS,
    "PAY.V1",
    "pay.v",
    "apy.v2",
    "É😀",
    "😀",
    "x" * 250,
    "far-off",
]
_KEYS = [None, b"", b"k", b"K", b"\x00", b"\xff", b"hot", b"hot", b"hot"]
_VALUES = [
    None,
    b"",
    b"a\xffb",
    b"\xe3\x83",
    b"\xed\xa0\x80\xf0\x9f\x98",
    "�😀".encode(),
    b'{"a": 1, "b": "1", "c": null, "d": [1], "e": {"a": true}, "": false}',
    b' {"a": 1, "\\u0061": "last", "end": 1e999}\r\n',
    b'{"n": {"k": 1, "k": 2}, "q\\"": "true"}',
    b'{"a": "\xff"}',
    b'{"a": 1} {"b": 2}',
    b'{"a": 1,}',
    b'{"a": NaN}',
    b"{'a': 1}",
    b'[{"a": 1}]',
    b'{"a": "cut}',
    b"{}",
]
_BARE_PATTERNS = [None, "", "*", "?", "??"]
_PATTERNS = [
    *_BARE_PATTERNS,
    "a*",
    "*.v?",
    "*a*",
    "%",
    "[a]",
    "a_?",
    "*.dlq",
    "é?",
    "x*x*x",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random data for all tables, with ties, nulls, duplicates and out-of-order rows."""
    rng = random.Random(seed)

    def random_timestamp() -> datetime:
        """Sample from a coarse grid so timestamps often tie or differ by one microsecond."""
        near_seconds = 15 * rng.randrange(-8, 8)
        far_seconds = 300 * rng.randrange(-13, 13)
        jitter_micros = rng.choice([0, 0, 0, 1, -1, 999, 500_000])
        return timestamp_at(rng.choice([near_seconds, far_seconds])) + timedelta(
            microseconds=jitter_micros
        )

    def value_or_null(value, keep_probability: float = 0.5):
        return value if rng.random() < keep_probability else None

    topic_partitions = [
        (topic, partition_no) for topic in _TOPICS for partition_no in (0, 1, 12)
    ]
    base_offsets = {
        tp: rng.choice([0, 60, 16_370, 2**40 - 20]) for tp in topic_partitions
    }

    def random_partition_offset() -> tuple[dict, int]:
        tp = rng.choice(
            [
                topic_partitions[0],
                rng.choice(topic_partitions),
                rng.choice(topic_partitions),
            ]
        )
        offset = base_offsets[tp] + rng.randrange(
            400 if tp == topic_partitions[0] else 70
        )
        return {"topic": tp[0], "partition_no": tp[1]}, offset

    def random_header() -> dict | None:
        key = rng.choice(["msg-id", "MSG-ID", None])
        value = rng.choice(_KEYS)
        return value_or_null({"header_key": key, "header_value": value}, 0.9)

    def random_record(
        topic: str, partition_no: int, offset: int, appended_at: datetime
    ) -> dict:
        lag = timedelta(seconds=rng.choice([0, 0, 0.0005, 1, 30, 60, -60, -61, 4000]))
        outlier_timestamps = [
            None,
            EPOCH,
            EPOCH - timedelta(seconds=0.5),
            timestamp_at(9e7),
        ]
        return {
            "topic": topic,
            "partition_no": partition_no,
            "record_offset": offset,
            "record_ts": rng.choice([appended_at - lag] * 60 + outlier_timestamps),
            "timestamp_type": rng.choice([0] * 20 + [1, -1]),
            "record_key": rng.choice(_KEYS),
            "record_value": rng.choice(_VALUES),
            "headers": value_or_null(
                [random_header() for _ in range(rng.randrange(4))], 0.8
            ),
            "appended_at": appended_at,
            "producer_id": value_or_null(rng.randrange(9), 0.8),
            "txn_id": value_or_null(rng.randrange(150), 0.04),
            "txn_state": rng.choice(
                ["committed"] * 150 + ["aborted", "OPEN"] * 4 + ["open"]
            ),
        }

    records = []
    for tp in topic_partitions[:4] + topic_partitions[5:]:
        offset_span = 400 if tp == topic_partitions[0] else 70
        offsets = sorted(
            rng.sample(
                range(base_offsets[tp], base_offsets[tp] + offset_span),
                offset_span * 2 // 3,
            )
        )
        append_times = sorted(random_timestamp() for _ in offsets)
        for _ in range(rng.choice([0, 0, 1, 5])):
            to_index = rng.randrange(len(offsets))
            from_index = rng.randrange(len(offsets))
            append_times.insert(to_index, append_times.pop(from_index))
        records += [
            random_record(*tp, offset, appended_at)
            for offset, appended_at in zip(offsets, append_times)
        ]

    commits = []
    for commit_id in range(400):
        tp, offset = random_partition_offset()
        consumer_group = rng.choice(["window-counter", "Window-Counter"])
        commit_fields = {
            "committed_offset": value_or_null(offset, 0.9),
            "committed_at": random_timestamp(),
        }
        commits.append(
            {
                "commit_id": commit_id,
                "group_name": consumer_group,
                **tp,
                **commit_fields,
            }
        )

    def random_descriptor() -> dict:
        tp, offset = random_partition_offset()
        return {
            **{name: value_or_null(value, 0.85) for name, value in tp.items()},
            "start_offset": value_or_null(offset, 0.85),
            "stop_offset": value_or_null(offset + rng.randrange(-3, 25), 0.85),
            "start_time": value_or_null(random_timestamp(), 0.3),
            "stop_time": value_or_null(random_timestamp(), 0.3),
        }

    server_lists = [None, [], [None], ["one:1", None, "two:2"], ["two:2", "one:1"]]
    descriptors = [
        None,
        {},
        *(
            {**random_descriptor(), "bootstrap_servers": servers}
            for servers in server_lists
        ),
    ]
    descriptors += [
        {"topic": "a", "bootstrap_servers": servers} for servers in server_lists
    ]
    topic_chain = [f"step-{i}" for i in range(20)]

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        rows_with_duplicates = (
            rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 50
        )
        return rng.sample(rows_with_duplicates, len(rows_with_duplicates))

    return {
        "records": duplicate_and_shuffle(records),
        "partitions": [
            {
                "topic": topic,
                "partition_no": partition_no,
                "created_at": min(random_timestamp(), random_timestamp()),
            }
            for topic, partition_no in topic_partitions
            if topic != "gone"
        ],
        "registry": [
            {
                "entry_id": entry_id,
                "topic_name": rng.choice(
                    ["a"] * 8 + _TOPICS[1:] * 2 + _MISTYPED_TOPICS * 2
                ),
                "added_at": min(random_timestamp(), random_timestamp()),
                "removed_at": value_or_null(random_timestamp(), 0.7),
                "owner_team": rng.choice([None, "red", "Red", "blue"]),
            }
            for entry_id in rng.sample(range(1000), 70)
        ],
        "polls": [
            {"poll_id": poll_id, "poll_ts": random_timestamp()} for poll_id in range(50)
        ],
        "commits": duplicate_and_shuffle(commits),
        "requests": [
            {"request_id": request_id, **random_descriptor()}
            for request_id in range(120)
        ],
        "feed": [
            {
                "poll_ts": random_timestamp(),
                "source_descriptor": rng.choice(descriptors),
            }
            for _ in range(80)
        ],
        "links": [
            *zip(["a", *topic_chain], [*topic_chain, topic_chain[5]]),
            *(
                (rng.choice(_TOPICS + topic_chain), rng.choice([None, *_TOPICS]))
                for _ in range(25)
            ),
        ],
        "rules": [
            (
                rule_id,
                rng.choice([None, *"pqrstuv"]),
                rng.choice(_PATTERNS),
                rng.choice(["include"] * 5 + ["exclude", "exclude", "EXCLUDE", None]),
            )
            for rule_id in range(50)
        ],
    }
