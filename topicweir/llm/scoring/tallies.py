"""Count the keys extracted from texts, and sum per-key values for each text.

Keys such as words are heavily skewed, and their cardinality grows with the corpus. Tasks therefore
pre-aggregate counts before the shuffle, and only the values of the most frequent keys are
broadcast, up to a byte limit. The remaining keys are all rare and are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from topicweir.llm.batches import build_list_array, iter_text_slices
from topicweir.storage import ScratchSpace

# Maximum broadcast size per lookup table.
BROADCAST_BYTES = 20 << 20

# Splitting needs about 50 bytes of working memory per byte of text.
_SLICE_BYTES = 512 << 10

# A task merges its buffered counts at this many rows, and flushes them if at least half remain.
MAX_BUFFERED_COUNTS = 400_000


class KeyOccurrences(NamedTuple):
    """The ``distinct`` keys in a batch of texts, with each occurrence's key and text indices."""

    distinct: pa.Array
    picks: np.ndarray
    owners: np.ndarray


Splitter = Callable[[pa.Array], KeyOccurrences]


@dataclass(frozen=True)
class KeyValueLookup:
    """A lookup ``table`` with each ``key`` from ``split``, its count ``n_all`` and value columns."""

    split: Splitter
    table: DataFrame
    names: Sequence[str]


def count_keys(
    texts: DataFrame,
    splitter: Splitter,
    key_type: str,
    max_buffered_counts: int = MAX_BUFFERED_COUNTS,
) -> DataFrame:
    """Compute ``n_all`` and ``n_training`` per ``key`` from ``text`` and ``is_training``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for counts in _count_keys_by_slice(batches, splitter):
            buffer.append(counts)
            if sum(map(len, buffer)) >= max_buffered_counts:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0]) >= max_buffered_counts:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    return (
        texts.select("text", "is_training")
        .mapInArrow(count_partition, f"key {key_type}, n_all bigint, n_training bigint")
        .groupBy("key")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_training").alias("n_training"))
    )


def sum_values(
    texts: DataFrame,
    lookups: Sequence[KeyValueLookup],
    scratch: ScratchSpace,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace ``text`` with the sum of each value column over its keys, scanning the texts once."""
    sc = texts.sparkSession.sparkContext
    passthrough_schema = texts.drop("text").schema
    fields = list(passthrough_schema)
    broadcast_lookups = []
    for i, lookup in enumerate(lookups):
        fields += [StructField(name, DoubleType()) for name in lookup.names]
        fields.append(
            StructField(f"rare_{i}", ArrayType(lookup.table.schema["key"].dataType))
        )
        broadcast_lookups.append(
            (
                lookup.split,
                sc.broadcast(_collect_frequent_keys(lookup, broadcast_bytes)),
            )
        )
    schema = StructType(fields)

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = []
        for batch in batches:
            indexes = indexes or [
                pd.Index(broadcast.value["key"].to_numpy())
                for _, broadcast in broadcast_lookups
            ]
            for text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                chunk = batch["text"][text_slice]
                columns = batch[text_slice].drop_columns("text").columns
                for (splitter, broadcast), index in zip(broadcast_lookups, indexes):
                    columns += _compute_partial_sums(
                        splitter(chunk), len(chunk), broadcast.value, index
                    )
                yield pa.record_batch(columns, schema.names)

    partial_sums = texts.mapInArrow(sum_frequent_values, schema)
    partial_sums = scratch.table(
        partial_sums.withColumn("row_no", monotonically_increasing_id())
    )
    value_cols = [name for lookup in lookups for name in lookup.names]
    contributions = partial_sums.select("row_no", *value_cols)
    for i, lookup in enumerate(lookups):
        rare_keys = partial_sums.select("row_no", explode(f"rare_{i}").alias("key"))
        rare_values = rare_keys.join(lookup.table.hint("merge"), "key").select(
            "row_no", *lookup.names
        )
        contributions = contributions.unionByName(rare_values, allowMissingColumns=True)
    sums = contributions.groupBy("row_no").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    return (
        partial_sums.select("row_no", *passthrough_schema.names)
        .join(sums, "row_no")
        .drop("row_no")
    )


def _count_keys_by_slice(
    batches: Iterator[pa.RecordBatch], splitter: Splitter
) -> Iterator[pa.Table]:
    for batch in batches:
        for is_training in (False, True):
            texts = batch["text"].filter(pc.equal(batch["is_training"], is_training))
            for text_slice in iter_text_slices(texts, _SLICE_BYTES):
                keys, key_indices, _ = splitter(texts[text_slice])
                counts = np.bincount(key_indices)
                yield pa.table(
                    {"key": keys, "n_all": counts, "n_training": counts * is_training}
                )


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    by_key = pa.concat_tables(counts).group_by("key", use_threads=False)
    sums = by_key.aggregate([("n_all", "sum"), ("n_training", "sum")])
    reordered = sums.select(["key", "n_all_sum", "n_training_sum"])
    return reordered.rename_columns(counts[0].column_names)


def _collect_frequent_keys(lookup: KeyValueLookup, max_bytes: int) -> pa.Table:
    """Collect keys and values from the top frequency buckets that together fit in ``max_bytes``."""
    frequency_bucket = floor(4 * log2("n_all")).alias("band")
    key_bytes = (
        octet_length("key") + 4 if dict(lookup.table.dtypes)["key"] == "string" else 8
    )
    row_bytes = lit(8 * len(lookup.names)) + key_bytes
    min_bucket = float("inf")
    for bucket, bucket_bytes in sorted(
        lookup.table.groupBy(frequency_bucket).agg(F.sum(row_bytes)).collect()
    )[::-1]:
        max_bytes -= bucket_bytes
        if max_bytes >= 0:
            min_bucket = bucket
    frequent_df = lookup.table.where(frequency_bucket >= min_bucket).select(
        "key", *lookup.names
    )
    return frequent_df.toArrow().combine_chunks()


def _compute_partial_sums(
    keys: KeyOccurrences, n_texts: int, frequent_table: pa.Table, index: pd.Index
) -> list[pa.Array]:
    """Return each text's value sums over the keys in ``frequent_table``, and its unmatched keys."""
    positions = index.get_indexer(keys.distinct.to_numpy(zero_copy_only=False))
    values = frequent_table.drop_columns("key").take(
        pa.array(positions, mask=positions < 0)
    )
    sums = [
        pa.array(
            np.bincount(
                keys.owners, column.fill_null(0).to_numpy()[keys.picks], n_texts
            )
        )
        for column in values.columns
    ]
    unmatched = np.flatnonzero((positions < 0)[keys.picks])
    unmatched = unmatched[np.argsort(keys.owners[unmatched], kind="stable")]
    n_unmatched = np.bincount(keys.owners[unmatched], minlength=n_texts)
    return [
        *sums,
        build_list_array(keys.distinct.take(keys.picks[unmatched]), n_unmatched),
    ]
