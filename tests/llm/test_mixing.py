from __future__ import annotations

from collections import Counter

import pytest

from tests.builders import make_dataframe
from tests.compare import to_row_multiset
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    tokenize_lowercase,
    with_conflicting_columns,
)
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import source_mix, build_standard_mix
from topicweir.llm.mixing import SourceMix


def compute_reference_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weights[source] / sum(weights.values())
            for source in weights
        }
        sources_over_cap = [
            source for source in targets if targets[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | targets
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_standard_mix(rows: list, input_rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len(tokenize_lowercase(text)), source)
        for doc_id, text, source in input_rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in rows) == Counter(
        doc_sizes
    )
    source_sizes = Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    for source, target in compute_reference_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_each_source_is_within_half_a_document_of_target(spark, sample_dir):
    input_rows = (
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_standard_mix(source_mix(spark, sample_dir).collect(), input_rows)


def test_edge_case_mix_is_order_independent_and_preserves_columns(spark):
    sources = [None, "", "B", "a", "￿", "😀", "hot", "hot", "hot"]
    input_rows = [(n, "word " * (n % 7 + 3), sources[n % 9]) for n in range(180)]
    input_rows += [(200 + n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    input_rows += [
        (None, "x", "B"),
        (None, "x", "B"),
        (300, None, "mute"),
        (301, "x " * 200_000, "z"),
    ]
    mix = build_standard_mix(with_conflicting_columns(documents(spark, input_rows)))
    allocation_rows = mix.allocation().collect()
    mixed_rows = mix.documents().collect()
    assert_standard_mix(allocation_rows, input_rows)
    assert preserves_conflicting_columns(mixed_rows)
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in allocation_rows for _ in range(row.copies)
    )
    reversed_input_allocation = (
        build_standard_mix(documents(spark, input_rows[::-1])).allocation().collect()
    )
    assert Counter(reversed_input_allocation) == Counter(allocation_rows)


def test_documents_are_sampled_by_their_inclusion_odds(spark):
    input_rows = [(n, "x " * (1 + n % 2), "web") for n in range(6000)] + [
        (-1, "x", "unweighted")
    ]
    weights_df = make_dataframe(
        spark, [("web", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    mix = SourceMix(
        documents(spark, input_rows), weights_df, volume=0.5, odds=lambda size: size**2
    )
    counts = to_row_multiset(mix.allocation().select("source", "size", "copies"))
    short_doc_odds, long_doc_odds = (
        counts["web", size, 1] / counts["web", size, 0] for size in (1, 2)
    )
    assert long_doc_odds / short_doc_odds == pytest.approx(4, rel=0.15)
    assert counts["unweighted", 1, 0] == 1


def test_empty_input_returns_no_rows(spark):
    assert not build_standard_mix(documents(spark, [])).allocation().collect()
