"""Test column expressions against plain Python. Malformed bytes and payloads are synthetic."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, lit, rlike, unix_seconds

from tests.builders import timestamp_at, make_dataframe
from topicweir.functions import bitmaps, names, payloads, records, time


def evaluate_expression(spark, values, data_type, expression) -> list:
    """Evaluate ``expression`` with ``values`` as column ``x`` and return results in input order."""
    df = make_dataframe(spark, list(enumerate(values)), f"position int, x {data_type}")
    return [row[1] for row in sorted(df.select("position", expression).collect())]


def test_decode_utf8_replaces_each_maximal_invalid_sequence(spark):
    boundary_bytes = [
        0x61,
        0x80,
        0x90,
        0xA0,
        0xC0,
        0xC2,
        0xE0,
        0xE3,
        0xED,
        0xF0,
        0xF4,
        0xFF,
    ]
    raw = [
        bytes(sequence)
        for size in range(5)
        for sequence in itertools.product(boundary_bytes, repeat=size)
    ]
    expected = [value.decode("utf-8", "replace") for value in raw]
    assert evaluate_expression(
        spark, [*raw, None], "binary", records.decode_utf8("x")
    ) == [*expected, None]


def test_has_invalid_utf8_ignores_literal_replacement_character_and_null(spark):
    values = ["�".encode(), None, b"", b"a\xffb"]
    assert evaluate_expression(
        spark, values, "binary", records.has_invalid_utf8("x")
    ) == [False] * 3 + [True]


def test_source_keys_of_similar_topics_differ(spark):
    df = make_dataframe(
        spark, [("a_1", 2), ("a", 12)], "topic string, partition_no int"
    )
    assert [row[0] for row in df.select(records.source_key()).collect()] == [
        "a_1_2",
        "a_12",
    ]


def test_log_message_is_always_plural_and_omits_thousands_separators(spark):
    df = make_dataframe(
        spark, [("a_0", 1), ("%s_1", 12345678)], "source_key string, n_elements bigint"
    )
    assert [row[0] for row in df.select(records.log_message()).collect()] == [
        "Entry with key a_0 has 1 elements.",
        "Entry with key %s_1 has 12345678 elements.",
    ]


def test_windows_are_half_open_before_and_after_epoch(spark):
    timestamps = [
        time.EPOCH + timedelta(seconds=value) for value in (-1, -0.5, 0, 0.999999, 1)
    ]
    window_start = unix_seconds(time.bucket_start("x", time.SECOND))
    assert evaluate_expression(spark, timestamps, "timestamp", window_start) == [
        -1,
        -1,
        0,
        0,
        1,
    ]


def test_time_to_bucket_rejects_zero_duration():
    with pytest.raises(ValueError, match="longer than zero"):
        time.time_to_bucket("x", timedelta(0))


def test_floor_division_is_exact_for_negative_and_large_values(spark):
    values = [-1001, -1000, -1, 0, 999, 2**62 + 999]
    assert evaluate_expression(
        spark, values, "bigint", time.floor_div(col("x"), 1000)
    ) == [value // 1000 for value in values]


def test_hour_labels_are_in_utc(spark):
    label = time.utc_hour_label(time.time_to_bucket("x", time.HOUR))
    timestamps = [timestamp_at(-1), timestamp_at(0), time.EPOCH - time.SECOND]
    assert evaluate_expression(spark, timestamps, "timestamp", label) == [
        "2024-02-29 23",
        "2024-03-01 00",
        "1969-12-31 23",
    ]


def test_bitmap_to_array_and_bitmap_max_decode_set_bits(spark):
    rng = random.Random(0)
    words = [0, 1, -1, -(2**63), *(rng.randrange(-(2**63), 2**63) for _ in range(50))]
    expected = [[128 + bit for bit in range(64) if word >> bit & 1] for word in words]
    assert (
        evaluate_expression(
            spark, words, "bigint", bitmaps.bitmap_to_array(lit(2), col("x"))
        )
        == expected
    )
    assert evaluate_expression(
        spark, words, "bigint", bitmaps.bitmap_max(lit(2), col("x"))
    ) == [max(members, default=None) for members in expected]


def test_mask_below_sets_bits_below_bound(spark):
    bounds = [0, 64, 65, 127, 128, records.MAX_OFFSET]
    n_set_bits = bit_count(bitmaps.mask_below(lit(1), col("x")))
    assert evaluate_expression(spark, bounds, "bigint", n_set_bits) == [
        0,
        0,
        1,
        63,
        64,
        64,
    ]


def test_topic_name_validation(spark):
    valid_names = ["a", "A.b_c-9", "...", "x" * 249]
    invalid_names = ["", ".", "..", "a\n", " a", "é", "x" * 250]
    actual = evaluate_expression(
        spark, valid_names + invalid_names, "string", names.is_valid_name(col("x"))
    )
    assert actual == [True] * len(valid_names) + [False] * len(invalid_names)


def test_glob_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    regex = names.glob_to_regex(lit("*a" * 40 + "b"))
    candidates = ["a" * 249, "a" * 248 + "b"]
    assert evaluate_expression(spark, candidates, "string", rlike("x", regex)) == [
        False,
        True,
    ]


def test_json_shape_extracts_field_names_and_types(spark):
    expected = {
        b' {"a": 1, "b": "1", "c": null}\n': [
            ("a", "number"),
            ("b", "string"),
            ("c", "null"),
        ],
        b'{"a": [], "": {}, "t": true}': [
            ("a", "array"),
            ("", "object"),
            ("t", "boolean"),
        ],
        b'{"a": 1, "\\u0061": "last"}': [("a", "string")],
        b'{"big": 1e999, "long": '
        + b"9" * 5000
        + b"}": [("big", "number"), ("long", "number")],
        **dict.fromkeys(
            [None, b"", b"{}", b"[1]", b'{"a": 1} x', b'{"a": 1,}', b'{"a": NaN}'], []
        ),
        **dict.fromkeys(
            [b'{"a": "\xff"}', b'{"a": "\t"}', b'\xef\xbb\xbf{"a": 1}'], []
        ),
        b'{"deep": '
        + b'[{"]": ' * 20_000
        + b"1"
        + b"}]" * 20_000
        + b"}": [("deep", "array")],
        b'{"deep": ' + b"[" * 20_000 + b"1,," + b"]" * 20_000 + b"}": [],
        b'{"deep": ' + b"[" * 20_000: [],
        b'{"\\ud800": 1, "\\ud801": 1, "?": 1}': [
            (name, "number") for name in ("\\ud800", "\\ud801", "?")
        ],
    }
    actual = evaluate_expression(
        spark, expected, "binary", payloads.parse_shape(payloads.json_shape("x"))
    )
    assert dict(zip(expected, actual)) == expected


def test_json_members_are_typed_and_preserve_raw_text(spark):
    def make_number_case(text: str, integer: int | None = None) -> tuple[bytes, dict]:
        integer_field = {} if integer is None else {"integer": integer}
        return f'{{"n": {text}}}'.encode(), {
            "n": {"number": float(text), "json": text, **integer_field}
        }

    nested_json = '[{"]": ' * 20_000 + "1" + "}]" * 20_000
    expected = {
        **dict(
            make_number_case(str(integer), integer)
            for integer in (0, 2**53 + 1, 2**63 - 1, -(2**63))
        ),
        **dict(
            map(
                make_number_case,
                ["1.50", "1.0", "1E3", "-1e999", str(2**63), "9" * 5000],
            )
        ),
        b' {"s": "[\\"\\u00e9", "z": null, "f": false}\n': {
            "s": {"string": '["é'},
            "f": {"boolean": False},
        },
        b'{"s": "\\\\", "o" : { "a":[1 ,"}"] } ,"\\u0061":[ ]}': {
            "s": {"string": "\\"},
            "o": {"json": '{ "a":[1 ,"}"] }'},
            "a": {"json": "[ ]"},
        },
        b'{"a": [1], "b": 1, "c": [], "d": {}, "a": "x", "b": [2], "c": [3], "d": null}': {
            "a": {"string": "x"},
            "b": {"json": "[2]"},
            "c": {"json": "[3]"},
        },
        b'{"\\ud800": 1, "\\\\ud800": "\\ud801"}': {"\\ud800": {"string": "\\ud801"}},
        f'{{"deep": {nested_json}}}'.encode(): {"deep": {"json": nested_json}},
        **dict.fromkeys([b"{}", b'{"a": null}'], {}),
        **dict.fromkeys(
            [None, b"", b"[1]", b'{"a": [1]} x', b'{"a": NaN}', b'{"a": "\xff"}']
        ),
    }
    actual = evaluate_expression(
        spark, expected, "binary", payloads.json_members("x")["fields"]
    )
    null_defaults = dict.fromkeys(["string", "number", "integer", "boolean", "json"])
    for expected_fields, actual_fields in zip(expected.values(), actual, strict=True):
        assert (
            actual_fields
            and {name: value.asDict() for name, value in actual_fields.items()}
        ) == (
            expected_fields
            and {name: null_defaults | value for name, value in expected_fields.items()}
        )


def test_parse_shape_handles_very_long_field_name(spark):
    shape = expr("""concat('[["', repeat('n', x), '"], ["number"]]')""")
    length = F.length(payloads.parse_shape(shape)[0]["field_name"])
    assert evaluate_expression(spark, [21_000_000], "int", length) == [21_000_000]
