from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import make_dataframe
from tests.llm.samples import with_conflicting_columns
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import approximate_neighbours, exact_neighbours
from topicweir.llm.search.blocks import filter_finite_vectors
from topicweir.llm.search.exact import exact_top_k, quantise
from topicweir.llm.search.forest import approximate_top_k
from topicweir.llm.search.trees import RandomProjectionForest
from topicweir.llm.search.trunk import PartitionTree
from topicweir.storage import checkpoint

VALID_VECTORS = {
    **{vec_id: [0.5, -0.25, 1.0] for vec_id in range(8)},
    8: [-0.001, 0.0, 2.0],
    9: [1.0],
    -10: [-1.0, -1.0, -1.0, 4.0],
}
ZERO_VECTORS = {11: [0.0, 0.0, 0.0], 12: []}
INVALID_VECTORS = [
    (20, None),
    (21, [1.0, None]),
    (22, [math.nan]),
    (23, [-math.inf]),
    (None, [1.0]),
]


def make_vectors_df(spark, rows):
    df = make_dataframe(spark, rows, "vec_id bigint, embedding array<double>")
    return with_extra_column(
        checkpoint(filter_finite_vectors(with_conflicting_columns(df)))
    )


def with_extra_column(vectors_df):
    return vectors_df.selectExpr("*", "'theirs' AS query_block")


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    neighbours = []
    for query_id in sorted(query_ids):
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], x))
            for i, x in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        neighbours += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    return neighbours


def quantise_reference_vectors(vectors: dict) -> dict:
    return {i: [math.floor(1024 * x) for x in vector] for i, vector in vectors.items()}


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def odd_vectors(spark):
    return make_vectors_df(
        spark,
        [
            *VALID_VECTORS.items(),
            *ZERO_VECTORS.items(),
            *INVALID_VECTORS,
            (9, [1.0]),
            (9, [2.0]),
        ],
    )


@pytest.fixture(scope="module")
def sample_vectors(spark, sample_dir) -> dict:
    return dict(
        read_table(spark, sample_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )


def test_exact_search_matches_brute_force(spark, sample_dir, sample_vectors):
    query_ids = [i for i in sample_vectors if i % 100 == 0]
    expected = brute_force_top_k(
        quantise_reference_vectors(sample_vectors), query_ids, 10
    )
    assert collect_sorted(exact_neighbours(spark, sample_dir)) == expected


def test_exact_search_merges_blocks_with_ties_zero_vectors_and_mixed_dimensions(
    odd_vectors,
):
    sparse_df = quantise(odd_vectors)
    reference_vectors = quantise_reference_vectors(VALID_VECTORS | ZERO_VECTORS)
    neighbours_df = exact_top_k(sparse_df, sparse_df, k=3, block_components=12)
    assert collect_sorted(neighbours_df) == brute_force_top_k(
        reference_vectors, reference_vectors, 3
    )


def test_scores_are_exact_within_int64_and_saturate_on_overflow(spark):
    rows = [
        (0, {7: 2**31 + 1}),
        (1, {7: 2**31 + 3, 9: None}),
        (2, {7: -(2**62)}),
        (3, None),
    ]
    sparse_df = make_dataframe(spark, rows, "vec_id bigint, vector map<bigint, bigint>")
    neighbours = collect_sorted(exact_top_k(sparse_df.filter("vec_id = 0"), sparse_df))
    assert neighbours == [(0, 1, 1, (2**31 + 1) * (2**31 + 3)), (0, 2, 2, -(2**63))]


def test_approximate_search_reaches_90_percent_recall_with_exact_scores(
    spark, sample_dir, sample_vectors
):
    ranking = brute_force_top_k(
        sample_vectors, [i for i in sample_vectors if i % 20 == 0], 10**6
    )
    ground_truth = {
        (query_id, i): (rank, score) for query_id, rank, i, score in ranking
    }
    neighbours = collect_sorted(approximate_neighbours(spark, sample_dir))
    assert [row[:2] for row in neighbours] == [
        row[:2] for row in ranking if row[1] <= 20
    ]
    assert all(
        score == pytest.approx(ground_truth[query_id, i][1], 1e-12)
        for query_id, _, i, score in neighbours
    )
    assert (
        np.mean(
            [ground_truth[query_id, i][0] <= 20 for query_id, _, i, _ in neighbours]
        )
        >= 0.9
    )


def test_recall_holds_across_forests_with_skewed_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(6000, 24)) * rng.lognormal(sigma=0.5, size=(6000, 1))
    matrix[::3] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    queries_df = vectors_df.filter("vec_id < 200")
    neighbours = collect_sorted(
        approximate_top_k(queries_df, vectors_df, block_components=60_000)
    )
    scores = matrix[:200] @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = np.argsort(-scores.round(9), axis=1, kind="stable")[:, :20]
    assert len(neighbours) == ground_truth.size
    assert (
        np.mean([i in ground_truth[query_id] for query_id, _, i, _ in neighbours])
        >= 0.9
    )


@pytest.fixture(scope="module")
def clusters() -> np.ndarray:
    rng = np.random.default_rng(3)
    matrix = np.tile(rng.normal(size=(200, 16)), (40, 1))
    matrix += rng.normal(scale=0.05, size=matrix.shape)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_queries_on_clustered_vectors_reach_target_recall_with_few_probes(
    spark, clusters
):
    vectors_df = make_vectors_df(spark, enumerate(clusters.tolist()))
    block_components = clusters.size // 64
    queries_df = vectors_df.filter("vec_id < 200")
    tree = PartitionTree(vectors_df, 16, block_components)
    assert tree.candidates.select("cell").distinct().count() == 64
    n_probes, recall = tree.visits_needed(queries_df, 64, 21, 0.975)
    assert n_probes <= 8 and recall >= 0.975

    neighbours = collect_sorted(
        approximate_top_k(queries_df, vectors_df, block_components=block_components)
    )
    ground_truth = np.argsort(-clusters[:200] @ clusters.T, axis=1)[:, 1:21]
    assert len(neighbours) == ground_truth.size
    assert (
        np.mean([i in ground_truth[query_id] for query_id, _, i, _ in neighbours])
        >= 0.9
    )


def test_query_probes_more_cells_until_it_has_enough_candidates(spark, clusters):
    vectors_df = make_vectors_df(spark, enumerate(clusters[:512].tolist()))
    tree = PartitionTree(vectors_df, 16, block_components=16)
    routed_df = tree.route(vectors_df.filter("vec_id < 5"), n_visits=1, n_best=100)
    candidate_counts_df = (
        routed_df.join(tree.candidates.select("cell"), "cell").groupBy("vec_id").count()
    )
    assert [100 <= count < 200 for _, count in candidate_counts_df.collect()] == [
        True
    ] * 5


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    vectors = dict.fromkeys(range(300), [1.0, 2.0]) | {300: [2.0, 2.0]}
    vectors_df = make_vectors_df(spark, vectors.items())
    assert collect_sorted(
        approximate_top_k(vectors_df, vectors_df, k=3)
    ) == brute_force_top_k(vectors, vectors, 3)


def test_search_plans_have_no_cross_join(odd_vectors, capsys):
    exact_top_k(quantise(odd_vectors), quantise(odd_vectors)).explain()
    approximate_top_k(odd_vectors, odd_vectors).explain()
    plans = capsys.readouterr().out
    assert "CoGroup" in plans and "Cartesian" not in plans and "NestedLoop" not in plans


def test_approximate_search_returns_all_nonzero_vectors_when_fewer_than_k(odd_vectors):
    neighbours_df = approximate_top_k(odd_vectors, odd_vectors, block_components=20)
    assert collect_sorted(neighbours_df) == brute_force_top_k(
        VALID_VECTORS, VALID_VECTORS, 20
    )


def test_forest_traversal_finds_query_cluster_early_and_visits_all_leaves():
    rng = np.random.default_rng(2)
    matrix = np.repeat(rng.normal(size=(200, 32)), 10, axis=0)
    matrix += rng.normal(scale=0.05, size=matrix.shape)
    forest = RandomProjectionForest(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True), n_trees=8, leaf_size=16
    )
    leaf_order = list(next(forest.visits(matrix[:1])))
    assert sorted(leaf_order) == list(range(len(forest.leaves)))
    assert set(range(10)) <= set(forest.leaves[leaf_order[:8]].ravel())
    assert set(forest.leaves[: len(leaf_order) // 8].ravel()) == set(range(2000))


def test_empty_queries_or_candidates_return_no_rows(spark, odd_vectors):
    empty_df = make_vectors_df(spark, [])
    assert not collect_sorted(exact_top_k(quantise(empty_df), quantise(odd_vectors)))
    assert not collect_sorted(approximate_top_k(odd_vectors, empty_df))
