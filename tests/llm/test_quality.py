"""Tests for the quality classifier. The low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import quality_scores
from topicweir.llm.quality.classifier import (
    fit_hinge_loss,
    filter_by_quality,
    score_quality,
    train_classifier,
    join_labels,
)
from topicweir.llm.quality.features import extract_ngram_features


def generate_low_quality_text(n_words: int, seed: int) -> str:
    words = generate_prose(n_words, seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), f"{words[1]} " * n_words][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (n, generate_prose(60, n) if n % 2 else generate_low_quality_text(60, n))
        for n in range(90)
    ] + [(None, "no id")]
    labels = [(n, n % 2) for n in range(90)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (3, 7),
        (500, 1),
    ]
    training_df = join_labels(
        with_conflicting_columns(documents(spark, texts)),
        with_conflicting_columns(
            make_dataframe(spark, labels, "doc_id bigint, quality int")
        ),
        "quality",
    )
    return train_classifier(training_df, sample_rows=70)


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    rows = quality_scores(spark, sample_dir).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == read_table(spark, sample_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_scoring_handles_edge_cases_and_preserves_other_columns(spark, model):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x" * 1_500_000), (3, "One")]
    )
    rows = score_quality(with_conflicting_columns(docs_df), model).collect()
    assert len(rows) == 8 and preserves_conflicting_columns(rows, "score")
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (0, 1, 2)}) == 1
    assert len({row.score for row in rows if row.doc_id == 3}) == 1


def test_low_quality_suffix_lowers_score_of_long_text(spark, model):
    clean_text = generate_prose(3000, 1001)
    rows = [
        (1, clean_text),
        (2, generate_low_quality_text(200, 1002)),
        (3, generate_low_quality_text(200, 1003)),
        (4, generate_low_quality_text(200, 1004)),
    ]
    assert [
        row.doc_id for row in filter_by_quality(documents(spark, rows), model).collect()
    ] == [1]
    clean_score, noisy_score = model.score(
        pa.array([clean_text, f"{clean_text} {rows[2][1]}"])
    ).to_pylist()
    assert noisy_score < clean_score


def test_empty_training_set_yields_neutral_scores(spark):
    untrained_model = train_classifier(
        make_dataframe(spark, [], "text string, label int")
    )
    assert untrained_model.score(pa.array(["", "words"])).to_pylist() == [0.5, 0.5]
    assert not score_quality(documents(spark, []), untrained_model).collect()


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a b", "", "b a", generate_prose(30, 1), "a"]
    text_indices, buckets = extract_ngram_features(pa.array(texts))
    for index, text in enumerate(texts):
        assert (
            buckets[text_indices == index].tolist()
            == extract_ngram_features(pa.array([text]))[1].tolist()
        )


def test_hinge_loss_solver_finds_maximum_margin():
    feature_indices = [np.array([0]), np.array([1])]
    ratios = np.array([3.0, -0.1])
    weights, intercept = fit_hinge_loss(feature_indices, [1, -1], ratios, cost=100)
    assert [*weights, intercept] == pytest.approx([1, 1, 0], abs=0.01)
    regularised_weights, _ = fit_hinge_loss(feature_indices, [1, -1], ratios, cost=0.25)
    assert regularised_weights.tolist() == [0.25, 0.25]
