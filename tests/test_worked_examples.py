"""Test jobs against hand-computed results on small archives. All data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.builders import (
    timestamp_at,
    append_input_files,
    make_registry_entry,
    partition,
    make_polls,
    make_record,
    epoch_micros_at,
)
from tests.compare import to_row_multiset
from tests.parallel import run_checks_concurrently
from topicweir.jobs import JOBS

# ``pay`` is registered from second -15 to 5, so the poll at -10 discovers its partition 0 and the
# poll at 0 discovers its partition 1. ``blip`` is registered only between two polls, ``mail`` is
# never registered, and ``idle`` is registered twice.
SHARED_SCENARIO = {
    "polls": make_polls(-20, -10, 0, 10),
    "registry": [
        make_registry_entry(1, "pay", -15, 5),
        make_registry_entry(2, "blip", 1, 2),
        make_registry_entry(3, "idle"),
        make_registry_entry(4, "idle"),
    ],
    "partitions": [
        partition("pay"),
        partition("pay", 1, -5),
        partition("blip"),
        partition("idle"),
    ],
    "records": [
        make_record("pay", 3, -16),
        make_record("pay", 4, -12, txn_id=1),
        *[make_record("pay", 5, -2, arrived=-1, txn_id=1, producer_id=7)] * 3,
        make_record("pay", 7, -1.5, arrived=1, producer_id=7),
        make_record("pay", 8, 2, txn_state="aborted", producer_id=7),
        make_record("pay", 9, 3, timestamp_type=1),
        make_record(
            "pay",
            10,
            8,
            arrived=6,
            record_key=b"k",
            record_value=b"four",
            producer_id=7,
        ),
        make_record("pay", 11, 7, txn_state="open", txn_id=2, producer_id=8),
        make_record("pay", 12, 4, arrived=9),
        make_record("mail", 0, 20, txn_id=1, record_value=b"hi"),
        make_record("blip", 0, 1, txn_id=3),
    ],
    "commits": [
        (1, "window-counter", "pay", 0, 4, timestamp_at(-11)),
        (2, "window-counter", "pay", 0, 11, timestamp_at(6)),
        (3, "window-counter", "pay", 0, 6, timestamp_at(6)),
        (4, "other", "pay", 0, 5, timestamp_at(-30)),
        (5, "other", "pay", 0, None, timestamp_at(0)),
    ],
    "links": [("idle", "retry"), ("retry", "dead"), ("dead", "retry"), ("pay", "blip")],
}

SHARED_SCENARIO_RESULTS = {
    "discovery_growth": [
        ("idle", 0, epoch_micros_at(-20), -20),
        ("pay", 0, epoch_micros_at(-10), -10),
        ("pay", 1, epoch_micros_at(0), 0),
    ],
    "stream_discovery_log": [
        (-20, epoch_micros_at(-20), "idle", 0, "new", 1, 1),
        (-10, epoch_micros_at(-10), "pay", 0, "new", 2, 2),
        (0, epoch_micros_at(0), "pay", 1, "new", 3, 3),
        (10, epoch_micros_at(10), "pay", 0, "gone", 1, 3),
        (10, epoch_micros_at(10), "pay", 1, "gone", 1, 3),
    ],
    "registry_change_feed": [
        (-20, epoch_micros_at(-20), "idle", "added"),
        (-10, epoch_micros_at(-10), "pay", "added"),
        (10, epoch_micros_at(10), "pay", "removed"),
    ],
    "linked_topic_closure": [
        ("idle", 0, "idle"),
        ("retry", 1, "idle"),
        ("dead", 2, "idle"),
    ],
    "topic_partition_expand": [
        (3, "idle", 0, epoch_micros_at(-1000)),
        (4, "idle", 0, epoch_micros_at(-1000)),
    ],
    "start_at_latest": [
        ("idle", 0, epoch_micros_at(-20), 0, 0),
        ("pay", 0, epoch_micros_at(-10), 5, 2),
        ("pay", 1, epoch_micros_at(0), 0, 0),
    ],
    "resume_from_group_offsets": [
        ("idle", 0, 0, "latest", 0),
        ("pay", 0, 4, "committed", 5),
        ("pay", 1, 0, "latest", 0),
    ],
    "log_lines": [
        ("pay_0", epoch_micros_at(-2), "Entry with key pay_0 has 2 elements."),
        ("pay_0", epoch_micros_at(8), "Entry with key pay_0 has 1 elements."),
    ],
    "restart_source_counts": [
        ("pay_0", epoch_micros_at(-2), 2, 1),
        ("pay_0", epoch_micros_at(8), 1, 0),
    ],
    "stream_provider_groups": [
        ("pay_0", epoch_micros_at(-2), epoch_micros_at(-10), 2, "5,7"),
        ("pay_0", epoch_micros_at(8), epoch_micros_at(-10), 1, "10"),
        ("blip_0", epoch_micros_at(1), epoch_micros_at(-10), 1, "0"),
    ],
    "partition_catalog": [
        ("pay", 0, epoch_micros_at(-1000), 3, 13, 9),
        ("pay", 1, epoch_micros_at(-5), None, None, 0),
        ("idle", 0, epoch_micros_at(-1000), None, None, 0),
        ("blip", 0, epoch_micros_at(-1000), 0, 1, 1),
        ("mail", 0, None, 0, 1, 1),
    ],
    "ingest_reconciliation": [
        ("pay", "before_start", 2, 0),
        ("pay", "uncommitted", 2, 0),
        ("pay", "blocked", 1, 0),
        ("pay", "no_create_time", 1, 0),
        ("pay", "counted", 3, 2),
        ("mail", "undiscovered", 1, 0),
        ("blip", "undiscovered", 1, 0),
    ],
    "discovery_race_loss": [
        ("pay", 0, epoch_micros_at(-10), epoch_micros_at(-15), 5000, 1),
        ("pay", 1, epoch_micros_at(0), epoch_micros_at(-5), 5000, 0),
    ],
    "unregistered_topic_traffic": [
        ("mail", 1, 1, 2, epoch_micros_at(20), False),
        ("blip", 1, 1, 0, epoch_micros_at(1), True),
    ],
    "removed_topic_traffic": [("pay", 0, 1, 5, epoch_micros_at(6), epoch_micros_at(6))],
    "open_transaction_blockage": [("pay", 0, 11, 2, 8, epoch_micros_at(7), 13_000, 1)],
    "torn_transactions": [(1, 1, 2, 2)],
    "transaction_topic_components": [
        ("mail", "mail", 2),
        ("pay", "mail", 2),
        ("blip", "blip", 1),
    ],
    "partition_skew": [("pay", 2, 1, 9, 0, 2.0), ("blip", 1, 0, 1, 0, 1.0)],
    "consumer_lag": [("window-counter", "pay", 0, 6, 13, 6, epoch_micros_at(1))],
    "consumer_lag_history": [
        (1, "window-counter", "pay", 0, epoch_micros_at(-11), 5, 1, 0),
        (2, "window-counter", "pay", 0, epoch_micros_at(6), 11, 0, 0),
        (3, "window-counter", "pay", 0, epoch_micros_at(6), 11, 5, 5),
        (4, "other", "pay", 0, epoch_micros_at(-30), None, None, 0),
    ],
    "source_disorder": [
        ("pay", 0, 6, 1, 4000, 12),
        ("mail", 0, 1, 0, 0, None),
        ("blip", 0, 1, 0, 0, None),
    ],
    "producer_clock_skew": [(7, 4, -2000, 0, 2500, 1), (8, 1, 0, 0, 0, 0)],
    "source_watermark": [
        ("pay", 0, epoch_micros_at(8), 2000, epoch_micros_at(1), False),
        ("mail", 0, epoch_micros_at(20), -10_000, epoch_micros_at(1), False),
        ("blip", 0, epoch_micros_at(1), 9000, epoch_micros_at(1), True),
    ],
    "watermark_delay_sweep": [
        (topic, delay, n_records, int(topic == "pay" and delay <= 3))
        for topic, n_records in (("pay", 6), ("mail", 1), ("blip", 1))
        for delay in (0, 1, 5, 30, 60, 300, 3600)
    ],
}

TXN_STATES = ("committed", "aborted", "committed", "open", "committed")
RANGES = [(None, 5), (5, 7), (5, 7), (9, 9), (8, 12), (10, None)]
JSON_PAYLOADS = [
    b'{"a": 1, "b": {"a": "1"}}',
    b' {"a": "x", "a": 2} ',
    b'{"a": null}',
    b'{"a": 1} x',
]

OTHER_EXAMPLES = {
    "read_committed": (
        {
            "records": [
                make_record("a", n, n, txn_state=state)
                for n, state in enumerate(TXN_STATES)
            ]
        },
        [("a", 0, 0, epoch_micros_at(0), None), ("a", 0, 2, epoch_micros_at(2), None)],
    ),
    "key_by_source": (
        {
            "records": [make_record("a_1", 5, 1, partition_no=2, record_key=b"other")]
            * 2
        },
        [("a_1_2", "a_1", 2, 5, epoch_micros_at(1))],
    ),
    "decode_records": (
        {
            "records": [
                *[
                    make_record(
                        "a", 0, 0, record_key=b"a\xffb", record_value=b"\xe3\x83"
                    )
                ]
                * 2,
                make_record("a", 1, 0, record_value="�".encode()),
            ]
        },
        [("a", 0, 0, "a�b", "�", True), ("a", 0, 1, None, "�", False)],
    ),
    "fixed_windows": (
        {
            "records": [
                make_record("a", 0, -0.5, record_value=b"abc"),
                make_record("a", 1, -2),
            ]
            * 2
        },
        [
            (1, "a_0", epoch_micros_at(-1), epoch_micros_at(0), 1, 3),
            (1, "a_0", epoch_micros_at(-2), epoch_micros_at(-1), 1, 0),
        ]
        + [
            (size, "a_0", epoch_micros_at(-size), epoch_micros_at(0), 2, 3)
            for size in (60, 3600, 86400)
        ],
    ),
    "payload_field_profile": (
        {
            "records": [
                make_record("a", n, n, record_value=value)
                for n, value in enumerate(JSON_PAYLOADS)
            ]
            * 2
        },
        [
            ("a", "a", "number", 2, epoch_micros_at(0), epoch_micros_at(1)),
            ("a", "b", "object", 1, epoch_micros_at(0), epoch_micros_at(0)),
            ("a", "a", "null", 1, epoch_micros_at(2), epoch_micros_at(2)),
        ],
    ),
    "backfill_range_plan": (
        {
            "records": [
                make_record("a", 10 + 3 * n, 0, record_key=b"k") for n in range(502)
            ]
            * 2
        },
        [("a", 0, 0, 10, 1510, 500, 500), ("a", 0, 1, 1510, 1514, 2, 2)],
    ),
    "replay_range_merge": (
        {
            "requests": [
                (n, "a", 0, start, None, stop) for n, (start, stop) in enumerate(RANGES)
            ]
        },
        [("a", 0, 0, 7, 3), ("a", 0, 8, None, 2)],
    ),
    "approx_hot_keys": (
        {
            "records": [
                make_record("a", n, 0, record_key=b"%d" % n * (n > 9))
                for n in range(200)
            ]
        },
        [("a", "", 200, 10)],
    ),
    "partition_key_moves": (
        {
            "records": [
                make_record("a", n, n, partition_no=n & 2, record_key=b"k")
                for n in range(5)
            ]
        },
        [("a", "6B", 0, 0, 2, epoch_micros_at(2))],
    ),
    "dense_topic_rates": (
        {
            "records": [make_record("a", n, n) for n in range(3)]
            + [make_record("b", 0, 130)]
        },
        [
            ("a", epoch_micros_at(0), 3, 3.0, 0),
            ("a", epoch_micros_at(60), 0, 1.5, 1),
            ("a", epoch_micros_at(120), 0, 1.0, 2),
            ("b", epoch_micros_at(120), 1, 1.0, 0),
        ],
    ),
    # 30 records in every bucket except the last, plus 21 extra in the first bucket after midnight.
    "topic_rate_anomalies": (
        {
            "records": [
                make_record("a", n, 10 * n - 3600 if n < 690 else 1) for n in range(711)
            ]
        },
        [
            ("a", epoch_micros_at(0), 51, 30, 5, "flood"),
            ("a", epoch_micros_at(3300), 0, 30, 5, "stall"),
        ],
    ),
}

EXAMPLES = {
    name: (SHARED_SCENARIO, rows) for name, rows in SHARED_SCENARIO_RESULTS.items()
} | OTHER_EXAMPLES


@pytest.fixture(scope="module")
def worked_examples(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def check_example(name: str) -> None:
        tables, expected = EXAMPLES[name]
        expected_rows = (
            tuple(f"{x:.9f}" if isinstance(x, float) else x for x in row)
            for row in expected
        )
        assert to_row_multiset(
            JOBS[name](spark, append_input_files(base_dir / name, **tables))
        ) == Counter(expected_rows)

    yield from run_checks_concurrently(request, check_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_expected_result(request, worked_examples, name):
    worked_examples[request.node.name].result()


def test_reconciliation_counted_total_matches_windowed_counts(spark, awkward_dir):
    counted_rows = (
        JOBS["ingest_reconciliation"](spark, awkward_dir)
        .filter("fate = 'counted'")
        .collect()
    )
    window_rows = JOBS["windowed_source_counts"](spark, awkward_dir).collect()
    assert (
        sum(row.n_records for row in counted_rows)
        == sum(row.n_elements for row in window_rows)
        > 0
    )
