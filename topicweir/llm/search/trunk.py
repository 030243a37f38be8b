"""Partition a table into cells using the top levels shared by all trees in a forest.

Each candidate is assigned to one cell, and each query is routed only to the cells likely to contain
its neighbours. Shuffle size therefore grows with the row count times the cells visited per query,
rather than quadratically.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from topicweir.llm.search.blocks import top_n_indices
from topicweir.llm.search.trees import RandomProjectionForest, to_padded_matrix
from topicweir.storage import checkpoint

# Maximum vector components sampled to fit a partition tree, e.g. 65,536 vectors of 64 dimensions.
SAMPLE_COMPONENTS = 1 << 22

# Sampled rows per cell: the minimum required, and enough to produce evenly sized cells.
_FEWEST_PER_CELL, _AMPLE_PER_CELL = 16, 256


class PartitionTree:
    """A random-projection tree, fitted on a sample, that partitions ``candidates`` into cells.

    ``candidates`` must not be empty, and ``width`` is the maximum vector length, including queries.
    Each cell holds about one block, or more if ``sample_components`` limits the number of cells.
    The tree and the cell sizes are sent to every task, and are smaller than the sample.
    """

    def __init__(
        self,
        candidates: DataFrame,
        width: int,
        block_components: int,
        sample_components: int = SAMPLE_COMPONENTS,
    ):
        n_rows = candidates.count()
        depth = ((n_rows * width - 1) // block_components).bit_length()
        n_samples = min(
            _AMPLE_PER_CELL << depth, max(_FEWEST_PER_CELL, sample_components // width)
        )
        sample = _sample_vectors(candidates, n_rows, n_samples, width)
        tree = RandomProjectionForest(
            sample, n_trees=1, leaf_size=max(_FEWEST_PER_CELL, len(sample) >> depth)
        )
        broadcast_tree = candidates.sparkSession.sparkContext.broadcast(tree)

        def assign_cell(vectors: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_tree.value.leaf_of(to_padded_matrix(vectors, width))
            )

        self._tree, self._width = broadcast_tree, width
        self.candidates = candidates.withColumn(
            "cell", arrow_udf(assign_cell, "int")("vector")
        )
        self._sizes = dict(self.candidates.groupBy("cell").count().collect())

    def visits_needed(
        self, queries: DataFrame, n_samples: int, n_best: int, recall: float
    ) -> tuple[int, float]:
        """Return the cell visits needed for ``recall`` on sampled queries, and the recall achieved.

        The ground-truth neighbours are computed in one pass, without shuffling the candidates.
        """
        sample_queries = _sample_vectors(
            queries, queries.count(), n_samples, self._width
        )
        hit_counts = Counter(
            map(tuple, self._true_neighbours(sample_queries, n_best).collect())
        )
        hit_steps = []
        for query_index, cells in enumerate(self._tree.value.visits(sample_queries)):
            for step, cell in enumerate(filter(self._sizes.get, cells), start=1):
                hit_steps += [step] * hit_counts[query_index, cell]
        steps = np.array(hit_steps or [1])
        n_visits = int(np.quantile(steps, recall, method="higher"))
        return n_visits, float(np.mean(steps <= n_visits))

    def route(self, queries: DataFrame, n_visits: int, n_best: int) -> DataFrame:
        """Return one row per query and ``cell`` for each query's top ``n_visits`` cells.

        More cells are added until they contain at least ``n_best`` candidates in total.
        """
        tree = self._tree
        width = self._width
        cell_sizes = self._sizes

        def select_cells(cells: Iterator[int]) -> list[int]:
            selected, n_candidates = [], 0
            for cell in filter(cell_sizes.get, cells):
                selected.append(cell)
                n_candidates += cell_sizes[cell]
                if len(selected) >= n_visits and n_candidates >= n_best:
                    break
            return selected

        def route_batch(vectors: pa.Array) -> pa.Array:
            visits = tree.value.visits(to_padded_matrix(vectors, width))
            return pa.array(map(select_cells, visits), pa.list_(pa.int32()))

        routed = queries.withColumn(
            "cell", arrow_udf(route_batch, "array<int>")("vector")
        )
        return checkpoint(routed).withColumn("cell", explode("cell"))

    def _true_neighbours(self, sample_queries: np.ndarray, n_best: int) -> DataFrame:
        """Return ``probe`` (the query index) and ``cell`` for each query's exact top candidates."""

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = to_padded_matrix(batch["vector"], sample_queries.shape[1])
                for query_index, scores in enumerate(sample_queries @ vectors.T):
                    indices = top_n_indices(scores, n_best)
                    score_cols = {
                        "probe": np.full(len(indices), query_index),
                        "score": scores[indices],
                    }
                    id_cols = {
                        name: batch[name].take(indices) for name in ("vec_id", "cell")
                    }
                    yield pa.record_batch(score_cols | id_cols)

        output_schema = "probe bigint, score double, vec_id bigint, cell int"
        rank_window = Window.partitionBy("probe").orderBy(desc("score"), "vec_id")
        return (
            self.candidates.mapInArrow(search_batches, output_schema)
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= n_best)
            .select("probe", "cell")
        )


def _sample_vectors(
    vectors: DataFrame, n_rows: int, n_samples: int, width: int
) -> np.ndarray:
    """Deterministically sample up to ``n_samples`` vectors, sorting only about twice as many."""
    bucket = pmod(xxhash64("vec_id"), lit(n_rows))
    sample = (
        vectors.filter(bucket < 2 * n_samples)
        .orderBy(bucket, "vec_id")
        .limit(n_samples)
    )
    return to_padded_matrix(sample.toArrow()["vector"].combine_chunks(), width)
