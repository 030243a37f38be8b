from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from tests.builders import make_dataframe
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    tokenize_lowercase,
    generate_prose,
    with_conflicting_columns,
)
from topicweir.llm.corpus import read_table
from topicweir.llm.hamming import find_hamming_links
from topicweir.llm.jobs import simhash_groups
from topicweir.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from topicweir.storage import ScratchSpace


def compute_reference_fingerprint(text: str | None) -> int:
    tokens = tokenize_lowercase(text)
    shingles = [
        " ".join(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints: dict, max_distance: int):
    for left, right in itertools.combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            yield left, right


def test_groups_match_brute_force(spark, sample_dir):
    texts = (
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = {
        doc_id: compute_reference_fingerprint(text) for doc_id, text in texts
    }
    components = find_reference_components(
        fingerprints, find_close_pairs(fingerprints, 4)
    )
    expected = [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]
    assert sorted(map(tuple, simhash_groups(spark, sample_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "max_distance, cell_variants", [(4, 2**21), (3, 2**21), (4, 5000)]
)
def test_hamming_links_yield_same_components_as_brute_force(
    spark, max_distance, cell_variants
):
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints[:40]) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {value - 2**63: value - 2**63 for value in fingerprints}
    fingerprints_df = make_dataframe(
        spark, [(value,) for value in signed], "fingerprint bigint"
    )
    with ScratchSpace(spark) as scratch:
        edges = find_hamming_links(
            fingerprints_df, max_distance, scratch, cell_variants
        ).collect()
    assert find_reference_components(signed, edges) == find_reference_components(
        signed, find_close_pairs(signed, max_distance)
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    long_text = generate_prose(40_000, 1)
    short_text = generate_prose(50, 2)
    duplicates = [
        (11, long_text),
        (10, f"{long_text} more"),
        (None, long_text),
        (12, short_text),
        (12, short_text),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicates,
        (12, "same id, other text"),
        (None, "no id at all"),
    ]


def test_assigns_fingerprints_and_groups_to_edge_case_rows(spark, odd_rows):
    rows = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, odd_rows))
    ).collect()
    expected_component_ids = [0, 0, 0, 3, 4, 5, 10, 10, 10, 12, 12, 12, None]
    assert Counter(
        (x.doc_id, x.fingerprint % 2**64, x.component_id) for x in rows
    ) == Counter(
        (row[0], compute_reference_fingerprint(row[1]), component_id)
        for row, component_id in zip(odd_rows, expected_component_ids)
    )


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, odd_rows))
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        [0, 3, 4, 5, 10, 12, 12, None]
    )
    assert preserves_conflicting_columns(rows)


def test_empty_input_returns_no_groups(spark):
    assert not find_near_duplicate_groups(documents(spark, [])).collect()
