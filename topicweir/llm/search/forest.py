"""Approximate nearest-neighbour search using a forest of random-projection trees.

A shared partition tree routes each query to a few cells of the table. Within a cell, a single
priority queue selects leaves from several independent trees, and their rows are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, isnotnull, size
from pyspark.sql.types import DoubleType

from topicweir.llm.search.blocks import (
    BLOCK_COMPONENTS,
    limit_per_key,
    top_n_indices,
    assign_single_cell,
    search_blocks,
)
from topicweir.llm.search.trees import RandomProjectionForest, to_padded_matrix
from topicweir.llm.search.trunk import SAMPLE_COMPONENTS, PartitionTree

# Number of query-candidate scores that a task holds in memory at once.
_SCORES_PER_BATCH = 1 << 22

# Upper bound on the relative error of a double-precision inner product, in any summation order.
_ROUNDING_TOLERANCE = 1e-10


def approximate_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    n_trees: int = 32,
    leaf_size: int = 64,
    recall: float = 0.95,
    tuning_queries: int = 64,
    block_components: int = BLOCK_COMPONENTS,
    sample_components: int = SAMPLE_COMPONENTS,
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates by inner product, or all if fewer.

    The partition tree is fitted on at most ``sample_components`` vector components, and then
    indexes every candidate. The numbers of cells and leaves to visit are tuned to the minimum that
    achieves ``recall``, measured against brute force on up to ``tuning_queries`` queries. Poorly
    clustered vectors therefore take longer to search but lose no accuracy.

    Both tables have a unique ``vec_id`` and a finite ``vector``, as returned by
    :func:`~topicweir.llm.search.blocks.filter_finite_vectors`. Other columns are ignored, as are
    rows with a null id or a null, empty or zero vector. Shorter vectors are zero-padded.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``, and is empty
    if either table is. Self-matches are excluded, and ties go to the smaller id.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    queries, candidates = (
        df.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<double>")
        ).filter(
            isnotnull("vec_id") & exists("vector", lambda component: component != 0)
        )
        for df in (queries, candidates)
    )
    # Ties go to the smaller id, so only the first k + 1 copies of a vector can appear in a result.
    candidates = limit_per_key(candidates, "vector", "vec_id", k + 1)
    widths = [df.agg(F.max(size("vector"))).first()[0] for df in (queries, candidates)]
    if all(widths):
        tree = PartitionTree(
            candidates, max(widths), block_components, sample_components
        )
        # Allow half of the recall loss in cell routing, and the remainder in the leaf search.
        n_visits, cell_recall = tree.visits_needed(
            queries, tuning_queries, k + 1, math.sqrt(recall)
        )
        recall = min(1.0, recall / cell_recall)
        queries, candidates = tree.route(queries, n_visits, k + 1), tree.candidates
    else:
        queries, candidates = assign_single_cell(queries), assign_single_cell(
            candidates
        )
    search = partial(
        _search_block,
        n_best=k + 1,
        n_trees=n_trees,
        # Ensure that any single leaf has enough distinct rows for a full top-k result.
        leaf_size=max(leaf_size, 2 * (k + 1)),
        recall=recall,
        tuning_queries=tuning_queries,
    )
    return search_blocks(queries, candidates, search, k, DoubleType(), block_components)


def _search_block(
    asking: pa.Table,
    offered: pa.Table,
    n_best: int,
    n_trees: int,
    leaf_size: int,
    recall: float,
    tuning_queries: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    matrix = to_padded_matrix(
        pa.concat_arrays([*asking["vector"].chunks, *offered["vector"].chunks])
    )
    queries = matrix[: len(asking)]
    vectors = matrix[len(asking) :]
    forest = RandomProjectionForest(vectors, n_trees, leaf_size)
    sample_indices = np.random.default_rng(0).permutation(len(queries))[:tuning_queries]
    n_visits = _estimate_leaf_visits(
        forest, vectors, queries[sample_indices], n_best, recall
    )

    batch_size = max(1, _SCORES_PER_BATCH // len(vectors))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        visited = np.zeros((len(forest.leaves), len(batch)), bool)
        for query_index, leaves in enumerate(forest.visits(batch)):
            visited[list(islice(leaves, n_visits)), query_index] = True
        yield from _rerank(batch, vectors, forest.leaves, visited, n_best)


def _estimate_leaf_visits(
    forest: RandomProjectionForest,
    vectors: np.ndarray,
    queries: np.ndarray,
    n_best: int,
    recall: float,
) -> int:
    """Estimate how many leaves each query must visit to achieve the target ``recall``."""
    hit_steps = []
    for query, leaves in zip(queries, forest.visits(queries)):
        missing = set(top_n_indices(vectors @ query, n_best).tolist())
        for step, leaf in enumerate(leaves, start=1):
            hits = missing.intersection(forest.leaves[leaf].tolist())
            hit_steps += [step] * len(hits)
            missing -= hits
            if not missing:
                break
    return int(np.quantile(hit_steps or [1], recall, method="higher"))


def _rerank(
    queries: np.ndarray,
    vectors: np.ndarray,
    leaves: np.ndarray,
    visited: np.ndarray,
    n_best: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Score the rows in each query's visited leaves and yield its top indices and scores."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    for leaf in np.flatnonzero(visited.any(axis=1)):
        query_indices = np.flatnonzero(visited[leaf])
        rows = leaves[leaf]
        scores[query_indices[:, None], rows] = queries[query_indices] @ vectors[rows].T

    # Matrix multiplication may round identical vectors differently, which would affect
    # tie-breaking. Recompute all scores near or above the cutoff with a left-to-right sum.
    tolerances = (
        _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    )
    for query, query_scores, tolerance in zip(queries, scores, tolerances):
        cutoff = query_scores[top_n_indices(query_scores, n_best)].min(initial=np.inf)
        shortlist = np.flatnonzero(query_scores >= cutoff - tolerance)
        exact_scores = np.cumsum(vectors[shortlist] * query, axis=1)[:, -1]
        top_indices = top_n_indices(exact_scores, n_best)
        yield shortlist[top_indices], exact_scores[top_indices]
