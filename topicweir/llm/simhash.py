"""Group near-duplicate documents by their SimHash fingerprints."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from topicweir.llm.batches import normalize_texts, text_udf
from topicweir.llm.corpus import get_unused_column_name, text_or_empty
from topicweir.llm.hamming import find_hamming_links
from topicweir.operators.graphs import connected_components
from topicweir.operators.joins import LookupTable, lookup_join
from topicweir.storage import ScratchSpace, checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42

# Small enough that the per-batch bit counts fit in 16 bits.
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the ``text`` column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Shingles are
    space-joined word n-grams with A-Z lowercased, and every occurrence counts. A text with fewer
    than ``shingle_words`` words is a single shingle. Null text or text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    return text_udf(partial(_compute_fingerprints, width=shingle_words), "bigint")(
        text_or_empty()
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the document's connected component. Null and empty texts
    are linked like any others. ``component_id`` is null only if all ids in the group are null.
    Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = checkpoint(
        documents.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    grouped = lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, "doc_id", max_distance),
        ["fingerprint"],
        "left",
    )
    return grouped.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from :func:`find_near_duplicate_groups`, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept, exactly once even if that id or row is duplicated.
    """
    key = get_unused_column_name(documents, "row_key")
    key_expr = struct(isnull("doc_id"), "doc_id", xxhash64("text")).alias(key)
    fingerprints = checkpoint(
        documents.select(key_expr, fingerprint(shingle_words).alias("fingerprint"))
    )
    grouped = lookup_join(
        fingerprints,
        _find_group_representatives(fingerprints, key, max_distance),
        ["fingerprint"],
    )
    key_counts = grouped.groupBy(
        key, (col(key) == col("leader")).alias("leads")
    ).count()

    keyed = documents.withColumn(key, key_expr)
    keys_to_drop = key_counts.filter("NOT leads OR count > 1").select(key)
    deduplicated = lookup_join(keyed, keys_to_drop, [key], "left_anti")
    tied_representatives = LookupTable(
        key_counts.filter("leads AND count > 1").select(key), [key]
    )
    if tied_representatives.n_rows:
        deduplicated = deduplicated.unionByName(
            tied_representatives.join(keyed, "left_semi").dropDuplicates([key])
        )
    return deduplicated.drop(key)


def _find_group_representatives(
    fingerprints: DataFrame, key: str, max_distance: int
) -> DataFrame:
    """Map each fingerprint in a multi-row group to the group's smallest ``key``, as ``leader``.

    Fingerprints are deduplicated first, so that the Hamming search processes each only once.
    """
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(key).alias("least"), count("*").alias("n_rows")
        )
    )
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        links = find_hamming_links(
            distinct.select("fingerprint"), max_distance, scratch
        )
        components = connected_components(links).toDF("fingerprint", "component")
    grouped = checkpoint(
        distinct.join(components, "fingerprint", "left")
        .filter("n_rows > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = grouped.groupBy("component").agg(F.min("least").alias("leader"))
    return lookup_join(grouped, representatives, ["component"]).select(
        "fingerprint", "leader"
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    normalized = normalize_texts(texts).cast(pa.binary()).to_pylist()
    majority_bits = np.array(
        [_compute_majority_bits(text, width) for text in normalized]
    )
    return pa.array(np.packbits(majority_bits, axis=1).view(np.int64).reshape(-1))


def _compute_majority_bits(text: bytes, width: int) -> np.ndarray:
    """Return the bitwise majority of the shingle hashes of ``text``.

    Words must be separated by single spaces, so that each shingle is a slice of ``text``.
    """
    bit_counts = np.zeros(64, np.int64)
    if not text:
        return bit_counts > 0
    boundaries = np.flatnonzero(np.frombuffer(b" " + text + b" ", np.uint8) == ord(" "))
    width = min(width, len(boundaries) - 1)
    starts = boundaries[:-width]
    ends = boundaries[width:] - 1
    for batch_start in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = [xxh64_intdigest(text[start:end], _HASH_SEED) for start, end in spans]
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(starts)
