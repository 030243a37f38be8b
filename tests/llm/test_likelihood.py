from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, partial

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    tokenize_lowercase,
    generate_prose,
    with_conflicting_columns,
)
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import likelihood_scores
from topicweir.llm.scoring.context_tree import byte_events
from topicweir.llm.scoring.likelihood import score_likelihood
from topicweir.llm.scoring.tallies import count_keys


def iter_bit_contexts(text: str | None, depth: int):
    """Yield ``(prefix, context, bit)`` for each bit of the normalized text and its terminator.

    ``prefix`` holds the earlier bits of the current byte, and ``context`` holds the previous
    ``depth`` bytes, most recent first.
    """
    data = b"\n" * depth + " ".join(tokenize_lowercase(text)).encode() + b"\n"
    for position in range(depth, len(data)):
        bits = f"{data[position]:08b}"
        for n in range(8):
            yield bits[:n], data[position - depth : position][::-1], int(bits[n])


def build_reference_scorer(training_texts: list, depth: int):
    """Build a reference context tree weighting (CTW) scorer.

    Each bit is scored by the ratio of the weighted probabilities with and without that bit.
    """
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for prefix, context, bit in (
        x for text in training_texts for x in iter_bit_contexts(text, depth)
    ):
        for length in range(depth + 1):
            counts[prefix, context[:length]][bit] += 1
            children[prefix, context[:length]].add(context[: length + 1])

    @cache
    def weighted_prob(
        prefix: str, node: bytes, context: bytes | None = None, bit: int = 0
    ) -> Fraction:
        bit_counts = [
            n + (context is not None and x == bit)
            for x, n in enumerate(counts[prefix, node])
        ]
        kt_numerator = math.prod(
            Fraction(2 * i + 1, 2) for n in bit_counts for i in range(n)
        )
        kt_estimate = kt_numerator / Fraction(math.factorial(sum(bit_counts)))
        if len(node) == depth:
            return kt_estimate
        on_path_children = {context[: len(node) + 1]} if context else set()
        off_path_probs = [
            weighted_prob(prefix, child)
            for child in children[prefix, node] - on_path_children
        ]
        return (
            kt_estimate
            + math.prod(
                off_path_probs
                + [weighted_prob(prefix, x, context, bit) for x in on_path_children]
            )
        ) / 2

    def score(text: str | None) -> float:
        return sum(
            n
            * math.log10(
                weighted_prob(prefix, b"", context, bit) / weighted_prob(prefix, b"")
            )
            for (prefix, context, bit), n in Counter(
                iter_bit_contexts(text, depth)
            ).items()
        )

    return score


def assert_word_scores(rows: list, texts: dict, training_texts: list) -> None:
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for row in rows:
        token_counts = [
            counts[token] for token in [*tokenize_lowercase(texts[row.doc_id]), None]
        ]
        expected_counts = (
            len(token_counts),
            sum(n > 0 for n in token_counts),
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == expected_counts
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in token_counts)
        )


@pytest.mark.parametrize("depth, broadcast_bytes", [(4, 600), (1, 0)])
def test_scores_match_reference_regardless_of_broadcast_threshold(
    spark, depth, broadcast_bytes
):
    training_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, generate_prose(25, 1)),
        (7, generate_prose(25, 1)),
    ]
    held_out_rows = [
        (100, generate_prose(12, 2)),
        (101, "zzz ☃ one"),
        (None, "an " * 20_000),
    ]
    docs = with_conflicting_columns(documents(spark, training_rows + held_out_rows))
    rows = score_likelihood(docs, col("doc_id") < 100, depth, broadcast_bytes).collect()

    texts = dict(training_rows + held_out_rows)
    training_texts = [text for _, text in training_rows]
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in training_rows + held_out_rows
    )
    assert_word_scores(rows, texts, training_texts)
    reference_scorer = build_reference_scorer(training_texts, depth)
    for row in rows:
        assert row.score == pytest.approx(reference_scorer(texts[row.doc_id]), rel=1e-9)


@pytest.mark.parametrize("held_counts", [1, 70, 10_000])
def test_counts_are_exact_regardless_of_task_buffer_size(spark, held_counts):
    texts = [("abc " * 150_000, True)] * 20 + [
        (generate_prose(40, seed), seed < 2) for seed in range(4)
    ]
    texts_df = spark.createDataFrame(
        texts, "text string, is_training boolean"
    ).coalesce(1)
    rows = count_keys(
        texts_df, partial(byte_events, depth=0), "bigint", held_counts
    ).collect()

    total_counts, training_counts = Counter(), Counter()
    for text, is_training in texts:
        counts = Counter(" ".join(tokenize_lowercase(text)).encode() + b"\n")
        total_counts += counts
        if is_training:
            training_counts += counts
    assert sorted(map(tuple, rows)) == [
        (key, total_counts[key], training_counts[key]) for key in sorted(total_counts)
    ]


def test_held_out_texts_have_low_bits_per_byte(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    rows = likelihood_scores(spark, sample_dir).collect()
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert_word_scores(
        rows, texts, [texts[doc_id] for doc_id in texts.keys() - held_out_ids]
    )
    assert (
        sum(row.bits_per_byte for row in rows if row.held_out) / len(held_out_ids) < 3
    )


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    (row,) = score_likelihood(
        documents(spark, [(1, "Two  words")]), lit(False)
    ).collect()
    assert (row.n_bytes, row.bits_per_byte, row.base_score) == (10, pytest.approx(8), 0)


def test_empty_input_returns_no_rows(spark):
    assert not score_likelihood(documents(spark, []), lit(True)).collect()
