"""Link 64-bit fingerprints within a Hamming distance, using meet-in-the-middle ball hashing.

Two fingerprints are within a distance if and only if some *variant* is within half that distance
of both. Each fingerprint therefore emits its Hamming ball of half the distance, and equal variants
are shuffled to the same task.

A ball of radius 2 has 2,081 variants, so they are shuffled in compact form. The shuffle key is a
variant's low bits, its *cell*. One row represents all variants of a fingerprint in that cell, and
the receiving task expands the remaining bits. Oversized cells are split on additional bits, down
to single variants if necessary, so skewed fingerprints cannot overload a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, explode, expr, get, lit

from topicweir.llm.batches import slice_by_size, mark_run_starts, rebatch_by_key
from topicweir.operators.joins import LookupTable
from topicweir.storage import ScratchSpace

# Maximum number of variants that a task holds in memory at once.
CELL_VARIANTS = 1 << 21

# Minimum number of bits in a cell key, and the number of bits added by each split.
_FIRST_BITS, _SPLIT_BITS = 12, 8


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: ScratchSpace,
    max_variants: int = CELL_VARIANTS,
) -> DataFrame:
    """Return edges that connect distinct ``fingerprint`` values within ``max_distance``.

    The edges give the same connected components as the full set of matching pairs. Fingerprints
    that share a variant are linked to one representative, and each task emits only a spanning
    forest of its verified pairs, so the output scales with fingerprints rather than with pairs.
    """
    if max_distance < 0:
        raise ValueError("max_distance must not be negative")
    radius = (max_distance + 1) // 2
    # Start with cells that are at most a quarter full on average.
    n_cells = 4 * fingerprints.count() * _hamming_ball_size(64, radius) // max_variants
    n_bits = min(64, max(_FIRST_BITS, n_cells.bit_length()))
    balls_df = fingerprints.select(
        "fingerprint",
        lit(0).cast("bigint").alias("cell"),
        lit(radius).alias("flips_left"),
    )
    # Expansion multiplies the row count, so use more partitions than the input size suggests.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cells_df = _split_cells(
        balls_df.repartition(n_partitions, "fingerprint"), 0, n_bits, radius
    )

    finalized_dfs = []
    while n_bits < 64:
        ball_sizes = lit(
            [_hamming_ball_size(64 - n_bits, flips) for flips in range(radius + 1)]
        )
        loads_df = cells_df.groupBy("cell").agg(
            F.sum(get(ball_sizes, "flips_left")).alias("load")
        )
        oversized = LookupTable(
            loads_df.filter(col("load") > max_variants).select("cell"), ["cell"]
        )
        if not oversized.n_rows:
            break
        finalized_dfs.append(oversized.join(cells_df, "left_anti"))
        n_bits, prev_bits = min(64, n_bits + _SPLIT_BITS), n_bits
        cells_df = _split_cells(
            scratch.table(oversized.join(cells_df, "left_semi")),
            prev_bits,
            n_bits,
            radius,
        )

    link_partition = partial(
        _link_within_cells, max_distance=max_distance, max_variants=max_variants
    )
    return (
        reduce(DataFrame.unionByName, finalized_dfs, cells_df)
        .repartition(n_partitions, "cell")
        .sortWithinPartitions("cell")
        .mapInArrow(link_partition, "one bigint, other bigint")
    )


def _split_cells(df: DataFrame, start: int, stop: int, radius: int) -> DataFrame:
    """Extend cell keys from ``start`` to ``stop`` bits, with one row per allowed bit-flip mask."""
    masks_by_budget = [
        _generate_flip_masks(start, stop, flips) for flips in range(radius + 1)
    ]
    range_mask = int(np.bitwise_or.reduce(_generate_flip_masks(start, stop, 1)))
    literals = (
        f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in masks_by_budget
    )
    mask = explode(expr(f"array({', '.join(literals)})[flips_left]"))
    new_bits = col("fingerprint").bitwiseAND(range_mask).bitwiseXOR(col("flip"))
    return df.withColumn("flip", mask).select(
        "fingerprint",
        col("cell").bitwiseOR(new_bits).alias("cell"),
        (col("flips_left") - bit_count("flip")).alias("flips_left"),
        lit(stop).alias("n_bits"),
    )


def _link_within_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int, max_variants: int
) -> Iterator[pa.RecordBatch]:
    @cache
    def get_flip_masks(key: int) -> np.ndarray:
        return _generate_flip_masks(key >> 8, 64, key & 255)

    for batch in rebatch_by_key(batches, "cell"):
        fingerprints, cells = batch["fingerprint"].to_numpy(), batch["cell"].to_numpy()
        n_bits = batch["n_bits"].to_numpy().astype(np.int64)
        base_variants = cells | (fingerprints >> n_bits << n_bits)
        mask_keys, group_ids = np.unique(
            n_bits << 8 | batch["flips_left"].to_numpy(), return_inverse=True
        )
        group_masks = [get_flip_masks(key) for key in mask_keys.tolist()]

        bounds = np.append(np.flatnonzero(mark_run_starts(cells)), len(cells))
        cell_sizes = np.add.reduceat(
            np.array([len(masks) for masks in group_masks])[group_ids], bounds[:-1]
        )
        for cell_slice in slice_by_size(cell_sizes, max_variants):
            indices = np.arange(bounds[cell_slice.start], bounds[cell_slice.stop])
            groups = [
                (indices[group_ids[indices] == i], masks)
                for i, masks in enumerate(group_masks)
            ]
            variants = np.concatenate(
                [(base_variants[idx, None] ^ masks).ravel() for idx, masks in groups]
            )
            sources = np.concatenate(
                [np.repeat(fingerprints[idx], len(masks)) for idx, masks in groups]
            )
            src, dst = _build_spanning_forest(
                *_find_collision_pairs(variants, sources, max_distance)
            )
            yield pa.record_batch({"one": src, "other": dst})


def _find_collision_pairs(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair the source fingerprints of each variant with the one nearest to that variant.

    Only pairs within ``max_distance`` are kept. For an odd distance, two fingerprints on the ball's
    boundary may be too far apart. However, a matching pair also collides at a variant where one is
    strictly inside the ball, and the nearest fingerprint is then within range of both.
    """
    order = np.argsort(variants)
    is_first = mark_run_starts(variants[order])
    collisions = order[~(is_first & np.append(is_first[1:], True))]
    variants = variants[collisions]
    sources = sources[collisions]

    order = np.lexsort((sources, _hamming_distance(variants, sources), variants))
    is_first = mark_run_starts(variants[order])
    sources = sources[order]
    nearest = sources[is_first][np.cumsum(is_first) - 1]
    is_link = ~is_first & (_hamming_distance(sources, nearest) <= max_distance)
    return sources[is_link], nearest[is_link]


def _build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_linked = roots != np.arange(len(nodes))
    return nodes[is_linked], nodes[roots[is_linked]]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def _generate_flip_masks(start: int, stop: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` bits set, at positions in ``[start, stop)``."""
    bits = [1 << bit for bit in range(start, stop)]
    masks = [
        sum(subset) for n in range(max_flips + 1) for subset in combinations(bits, n)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, flips) for flips in range(radius + 1))
