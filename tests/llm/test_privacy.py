"""Tests for PII detection and redaction. All addresses, numbers and tokens are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    with_conflicting_columns,
)
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import personal_data_spans
from topicweir.llm.privacy.bootstrap import Bootstrapping
from topicweir.llm.privacy.extraction import (
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from topicweir.llm.privacy.mentions import find_mentions
from topicweir.llm.privacy.rules import find_rule_spans

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# The first pattern is learned from the seeds, the second from the local numbers the first extracts.
TRAINING_TEXTS = [
    *(f"Please ring +1 202 555 01{n:02} today" for n in range(90)),
    *(f"Please ring 555-02{n:02} soon" for n in range(20)),
    *(f"Our fax: 555-02{n:02}" for n in range(20)),
    *["Invoice +1 202 555 0100"] * 50,
]


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    candidates = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in candidates
        if is_valid_match(kind, match[0])
    ]


def test_linear_time_rules_match_reference_regexes():
    fragments = [
        *"a@@..-+ (é😀19",
        "x.org",
        "256",
        "007",
        "10.0.0.1",
        "4111111111111111",
        "+1 202 555",
    ]
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert find_rule_spans(text) == find_reference_spans(text), text


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "@a.b ", "+1 ", "'f"])
def test_long_near_matches_are_scanned_in_linear_time(unit):
    assert len(list(find_mentions(unit * 100_000 + " jo@example.org"))) >= 1


def test_job_reports_rule_spans_and_includes_them_in_all_spans(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in PII_PATTERNS
        )


def test_second_bootstrap_step_patterns_detect_unseen_identifiers(spark):
    expected = {
        "😀 our FAX: 555.0399!": [("phone", 11, 19, False)],
        "Invoice 555-0399": [],
        "b@example.org at 10.0.0.1": [("email", 0, 13, True), ("ip", 17, 25, True)],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs = documents(
        spark, [(None, text) for text in [*TRAINING_TEXTS, *expected, *expected]]
    )
    rows = find_personal_data(with_conflicting_columns(docs)).collect()
    assert len(rows) == len(TRAINING_TEXTS) + 2 * len(
        expected
    ) and preserves_conflicting_columns(rows)
    assert all(row.spans == expected[row.text] for row in rows if row.text in expected)


def test_first_bootstrap_step_learns_only_from_distinct_seeds(spark):
    patterns_df = learn_patterns(
        documents(spark, enumerate(TRAINING_TEXTS)), Bootstrapping(max_steps=1)
    )
    assert {
        row.pattern: (row.kind, row.confidence) for row in patterns_df.collect()
    } == {
        "ring <_>": ("phone", pytest.approx(90 / 112)),
        "please ring <_>": ("phone", pytest.approx(90 / 112)),
        "ring <_> today": ("phone", pytest.approx(90 / 92)),
    }


def test_redaction_replaces_all_pii_and_preserves_other_content(spark):
    expected = {
        "é jo@10.0.0.1, ring +1 202 555 0100.": "é [EMAIL], ring [PHONE].",
        "10.0.0.1 4111111111111111": "[IP] [CARD]",
        f'key = "{"0f" * 20}"': 'key = "[SECRET]"',
        "word " * 300_000 + "jo@example.org": "word " * 300_000 + "[EMAIL]",
        **{
            text: text
            for text in [*EDGE_CASE_TEXTS, "Order 4111111111111112 of 2024-03-01"]
        },
    }
    docs = with_conflicting_columns(documents(spark, enumerate(expected)))
    rows = sorted(redact_personal_data(docs).collect())
    assert [row.text for row in rows] == list(
        expected.values()
    ) and preserves_conflicting_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert not find_personal_data(documents(spark, [])).collect()
