"""Exact top-k search by exhaustive term-at-a-time accumulation over sparse integer vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    map_entries,
    map_filter,
    map_from_entries,
    struct,
    transform,
)
from pyspark.sql.types import LongType

from topicweir.llm.batches import mark_run_starts
from topicweir.llm.search.blocks import (
    BLOCK_COMPONENTS,
    top_n_indices,
    assign_single_cell,
    search_blocks,
)

_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Convert each dense ``vector`` to a map from index to ``floor(scale * x)``, omitting zeros."""

    def to_entry(component: Column, index: Column) -> Column:
        return struct(index.cast("bigint"), floor(component * scale))

    weights = map_from_entries(transform("vector", to_entry))
    return vectors.withColumn(
        "vector", map_filter(weights, lambda _, weight: weight != 0)
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, or all if there are fewer.

    Both tables have a unique ``vec_id`` and a ``vector`` that maps integer terms to integer
    weights. Use :func:`~topicweir.llm.search.blocks.filter_finite_vectors` and :func:`quantise` to
    prepare raw embeddings. Other columns and rows with a null id or vector are ignored.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, and is empty if either
    table is. Self-matches are excluded, and ties go to the smaller id. A candidate that shares no
    term with the query scores 0. Scores are clamped to the signed 64-bit range.
    """
    sparse = map_filter(col("vector").cast("map<bigint, bigint>"), lambda _, x: x != 0)
    columns = col("vec_id").cast("bigint"), map_entries(sparse).alias("vector")
    queries, candidates = (
        assign_single_cell(df.select(*columns).dropna()) for df in (queries, candidates)
    )
    search = partial(_accumulate_scores, n_best=k + 1)
    return search_blocks(queries, candidates, search, k, LongType(), block_components)


def _accumulate_scores(
    queries: pa.Table, candidates: pa.Table, n_best: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Accumulate weighted postings term by term and yield each query's top indices and scores."""
    offsets, terms, weights = _to_csr(queries)
    candidate_offsets, candidate_terms, candidate_weights = _to_csr(candidates)
    score_bound = (
        _max_abs_weight(weights)
        * _max_abs_weight(candidate_weights)
        * int(np.diff(offsets).max())
    )
    # Fall back to Python integers if int64 could overflow. They are slow, but unbounded.
    dtype = np.int64 if score_bound <= _LONG_MAX else object
    postings = _build_inverted_index(
        candidate_offsets, candidate_terms, candidate_weights.astype(dtype)
    )

    for start, stop in pairwise(offsets):
        scores = np.zeros(len(candidates), dtype)
        for term, weight in zip(
            terms[start:stop].tolist(), weights[start:stop].tolist()
        ):
            if term in postings:
                row_indices, posting_weights = postings[term]
                np.add.at(scores, row_indices, posting_weights * weight)
        if dtype is object:
            scores = scores.clip(_LONG_MIN, _LONG_MAX).astype(np.int64)
        top_indices = top_n_indices(scores, n_best)
        yield top_indices, scores[top_indices]


def _to_csr(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a block to compressed sparse row (CSR) arrays: offsets, terms and weights."""
    vectors = block["vector"].combine_chunks()
    terms, weights = vectors.flatten().flatten()
    offsets = vectors.offsets.to_numpy()
    return offsets - offsets[0], terms.to_numpy(), weights.to_numpy()


def _build_inverted_index(
    offsets: np.ndarray, terms: np.ndarray, weights: np.ndarray
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list: the rows that contain it and its weight in each."""
    sort_order = np.argsort(terms, kind="stable")
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[sort_order]
    terms, weights = terms[sort_order], weights[sort_order]
    bounds = [*np.flatnonzero(mark_run_starts(terms)), len(terms)]
    return {
        int(terms[lo]): (rows[lo:hi], weights[lo:hi]) for lo, hi in pairwise(bounds)
    }


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(-int(weights.min(initial=0)), int(weights.max(initial=0)))
