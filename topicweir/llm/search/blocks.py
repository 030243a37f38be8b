"""Blocked top-k search that processes one pair of bounded query and candidate blocks per call.

Neither side is broadcast or collected, as both grow with the corpus. A query is searched against
all candidates in its *cell*. Within a cell, rows are hash-partitioned by id into as many blocks as
needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    nullifzero,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from topicweir.operators.joins import LookupTable
from topicweir.storage import checkpoint

# Takes a query block and a candidate block, both sorted by ``vec_id``, and yields the row indices
# and scores of each query's top candidates.
BlockSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]

# Target number of vector components per block, e.g. 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 20


def filter_finite_vectors(
    embeddings: DataFrame, column: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector``, cast to doubles, for the rows that are valid for search.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the vector that sorts first.
    """

    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    vectors = embeddings.select(
        col("vec_id").cast("bigint"), col(column).cast("array<double>").alias("vector")
    )
    valid_vectors = vectors.where(isnotnull("vec_id") & forall("vector", is_finite))
    return limit_per_key(valid_vectors, "vec_id", "vector", 1)


def limit_per_key(vectors: DataFrame, key: str, order_by: str, n: int) -> DataFrame:
    """Keep the first ``n`` rows for each ``key``, ordered by ``order_by``.

    Keys over the limit are detected by counting their hashes, and only their rows are shuffled.
    Spark applies the rank limit within each task first, so a skewed key is never shuffled in full.
    """
    hashed = vectors.withColumn("hash", xxhash64(key))
    over_limit = LookupTable(
        hashed.groupBy("hash").count().where(col("count") > n), ["hash"]
    )
    if not over_limit.n_rows:
        return vectors
    rank = row_number().over(Window.partitionBy(key).orderBy(order_by))
    top_n = (
        over_limit.join(hashed, "left_semi")
        .withColumn("place", rank)
        .where(col("place") <= n)
    )
    within_limit = over_limit.join(hashed, "left_anti").select(*vectors.columns)
    return within_limit.union(checkpoint(top_n.select(*vectors.columns)))


def assign_single_cell(vectors: DataFrame) -> DataFrame:
    """Assign all rows to one ``cell``, so that every query is searched against every candidate."""
    return vectors.withColumn("cell", lit(0))


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search: BlockSearch,
    k: int,
    score_type: DataType,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Run ``search`` on every block pair in each cell and merge the top ``k`` results per query.

    Both tables have ``vec_id``, ``cell`` and an array ``vector``, and are read twice. A candidate
    belongs to one cell, while a query may belong to several. Cell ids start at 0, and the number of
    cells is bounded.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller
    id. Self-matches are dropped here, so ``search`` must return ``k + 1`` candidates per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_query_blocks, n_candidate_blocks = (
        _count_blocks(df, block_components) for df in (queries, candidates)
    )
    left = _assign_block_pairs(
        queries, "query_block", n_query_blocks, "candidate_block", n_candidate_blocks
    )
    right = _assign_block_pairs(
        candidates, "candidate_block", n_candidate_blocks, "query_block", n_query_blocks
    )
    arrow_score_type = to_arrow_type(score_type)

    def search_block_pair(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": arrow_score_type}
        )
        if not (len(query_block) and len(candidate_block)):
            return schema.empty_table()
        query_block = query_block.sort_by("vec_id")
        candidate_block = candidate_block.sort_by("vec_id")
        indices, scores = zip(*search(query_block, candidate_block))
        query_ids = np.repeat(
            query_block["vec_id"].to_numpy(), [len(hits) for hits in indices]
        )
        vec_ids = candidate_block["vec_id"].to_numpy()[np.concatenate(indices)]
        return pa.table([query_ids, vec_ids, np.concatenate(scores)], schema=schema)

    group_keys = ("cell", "query_block", "candidate_block")
    output_schema = f"query_id bigint, vec_id bigint, score {score_type.simpleString()}"
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        left.groupBy(*group_keys)
        .cogroup(right.groupBy(*group_keys))
        .applyInArrow(search_block_pair, output_schema)
        .where("query_id != vec_id")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def top_n_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the unordered indices of the ``n`` highest scores, using a partial sort.

    Ties go to the lower index.
    """
    if len(scores) <= n:
        return np.arange(len(scores))
    threshold = np.partition(scores, -n)[-n]
    above = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [above, np.flatnonzero(scores == threshold)[: n - len(above)]]
    )


def _count_blocks(vectors: DataFrame, block_components: int) -> Column:
    """Return the block count of ``vectors`` in a row's ``cell``, or null if that cell is empty."""
    n_components = F.sum(greatest(size("vector"), lit(1)))
    blocks_by_cell = dict(
        vectors.groupBy("cell").agg(ceil(n_components / block_components)).collect()
    )
    counts = [
        blocks_by_cell.get(cell, 0)
        for cell in range(max(blocks_by_cell, default=0) + 1)
    ]
    return nullifzero(get(lit(np.array(counts, np.int32)), "cell"))


def _assign_block_pairs(
    vectors: DataFrame,
    block_col: str,
    n_blocks: Column,
    other_block_col: str,
    n_other_blocks: Column,
) -> DataFrame:
    """Hash each row to a block and replicate it for every block of the other side in its cell."""
    return vectors.select(
        "vec_id",
        "vector",
        "cell",
        pmod(xxhash64("vec_id"), n_blocks).cast("int").alias(block_col),
        explode(sequence(lit(0), n_other_blocks - 1)).alias(other_block_col),
    )
