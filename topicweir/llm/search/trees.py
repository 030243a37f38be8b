"""Random-projection trees over a bounded set of vectors, searched with a shared priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of query-to-hyperplane distances held in memory at once.
_MARGINS_PER_BATCH = 1 << 22


def to_padded_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``width`` or to the longest vector."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


class RandomProjectionForest:
    """Balanced trees that split each node at the median along the line through two random rows.

    An extra coordinate maps all rows onto a sphere, which reduces maximum inner product search to
    nearest-neighbour search. Within a tree, node ``i`` has children ``2i`` and ``2i + 1``.
    ``leaves`` holds the row indices of each leaf, ordered by tree.
    """

    def __init__(self, vectors: np.ndarray, n_trees: int, leaf_size: int):
        self._depth = max(1, len(vectors) // leaf_size).bit_length() - 1
        self._n_trees, self._n_leaves = n_trees, 1 << self._depth
        self._scale = np.abs(vectors).max()
        self._radius = np.linalg.norm(vectors / self._scale, axis=1).max()
        points = self._on_sphere(vectors)
        rng = np.random.default_rng(0)
        self._normals = np.zeros((n_trees, self._n_leaves, points.shape[1]), np.float32)
        self._thresholds = np.zeros((n_trees, self._n_leaves), np.float32)
        self.leaves = np.concatenate(
            [self._grow(tree, points, rng) for tree in range(n_trees)]
        )

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self._scale / self._radius
        residual = 1 - (scaled**2).sum(axis=1, keepdims=True)
        return np.hstack([scaled, np.sqrt(residual.clip(min=0))]).astype(np.float32)

    def _grow(
        self, tree: int, points: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        # Pad with a few repeated rows so that all nodes on a level have the same size.
        n_rows = len(points) + -len(points) % self._n_leaves
        rows = np.arange(n_rows)[None] % len(points)
        for level in range(self._depth):
            nodes = slice(1 << level, 2 << level)
            node_offsets = np.arange(1 << level)
            pivot_a, pivot_b = points[
                rows[node_offsets, rng.integers(rows.shape[1], size=(2, len(rows)))]
            ]
            # Add noise to avoid a zero normal when both pivots are the same vector.
            normals = pivot_a - pivot_b + rng.normal(scale=1e-6, size=pivot_a.shape)
            self._normals[tree, nodes] = normals / np.linalg.norm(
                normals, axis=1, keepdims=True
            )
            projections = np.einsum(
                "nrd,nd->nr", points[rows], self._normals[tree, nodes]
            )
            self._thresholds[tree, nodes] = np.median(projections, axis=1)
            sorted_rows = np.take_along_axis(
                rows, np.argsort(projections, kind="stable"), axis=1
            )
            rows = sorted_rows.reshape(2 << level, -1)
        return rows

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf index in the first tree, including for unseen vectors."""
        points = self._on_sphere(vectors)
        nodes = np.ones(len(vectors), np.int32)
        for _ in range(self._depth):
            projections = np.einsum("rd,rd->r", points, self._normals[0, nodes])
            nodes = 2 * nodes + (projections > self._thresholds[0, nodes])
        return nodes - self._n_leaves

    def visits(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """For each query, yield an iterator over all leaf indices in best-first order."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        directions = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(
            np.float32
        )
        normals = self._normals[..., :-1].reshape(-1, queries.shape[1])
        batch_size = max(1, _MARGINS_PER_BATCH // len(normals))
        for start in range(0, len(queries), batch_size):
            margins = directions[
                start : start + batch_size
            ] @ normals.T - self._thresholds.reshape(-1)
            yield from (self._best_first(memoryview(row)) for row in margins)

    def _best_first(self, margins: memoryview) -> Iterator[int]:
        """Yield leaves in order of increasing cost, using one priority queue for all trees.

        A node's cost is the sum of squared distances to the hyperplanes crossed to reach it.
        """
        n_leaves = self._n_leaves
        queue = [(0.0, tree * n_leaves, 1) for tree in range(self._n_trees)]
        while queue:
            cost, tree_offset, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = margins[tree_offset + node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree_offset, node ^ 1))
            yield tree_offset + node - n_leaves
