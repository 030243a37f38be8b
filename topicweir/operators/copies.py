"""Deduplicate records, shuffling only the payloads of candidate duplicates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    count,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from topicweir.functions.bitmaps import bit_mask, word_index
from topicweir.functions.measures import Measure
from topicweir.functions.records import RECORD_ID_COLUMNS, SOURCE_COLUMNS
from topicweir.operators.counting import build_offset_bitmaps

# Maximum number of rows (two integers each) in the duplicate filter, regardless of input size.
FILTER_SLOTS = 1 << 22


def build_duplicate_bitmaps(records: DataFrame, **measures: Measure) -> DataFrame:
    """Return :func:`build_offset_bitmaps` plus ``repeats``, a superset of the duplicate offsets."""
    duplicates = Measure(_duplicate_bits, bit_mask("record_offset"))
    return build_offset_bitmaps(records, **measures, repeats=duplicates)


def deduplicate_records(
    records: DataFrame,
    n_slots: int = FILTER_SLOTS,
    *,
    by: Sequence[str] = (),
    bitmaps: DataFrame | None = None,
    store: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per record and ``by`` group, keeping all columns.

    A scan of the ids flags duplicate records in a fixed-size hashed bitmap. Unflagged rows skip
    the shuffle, and flagged rows are shuffled by id. A false positive only causes a row to be
    shuffled unnecessarily; these become common beyond roughly 50 million duplicates.

    To skip the id scan, pass ``bitmaps``: the :func:`build_duplicate_bitmaps` of these rows or a
    superset. If the result is used more than once, pass a ``store`` that materializes the filter
    and the shuffled rows; each use then scans ``records`` only once.
    """

    def hash_slot(word_no: Column | str) -> Column:
        return pmod(xxhash64(*SOURCE_COLUMNS, word_no), lit(n_slots)).alias("_slot")

    if bitmaps is None:
        bitmaps = build_duplicate_bitmaps(records)
    by_slot = bitmaps.filter("repeats != 0").groupBy(hash_slot("word_no"))
    duplicate_filter = store(by_slot.agg(bit_or("repeats").alias("_marks")))
    with_slot = records.select("*", hash_slot(word_index("record_offset")))
    joined = with_slot.join(broadcast(duplicate_filter), "_slot", "left")
    is_candidate = zeroifnull("_marks").bitwiseAND(bit_mask("record_offset")) != 0
    unique_records = joined.filter(~is_candidate).select(*records.columns)
    candidates = joined.filter(is_candidate).select(*records.columns)
    return unique_records.union(
        store(candidates.dropDuplicates([*RECORD_ID_COLUMNS, *by]))
    )


def _duplicate_bits(bit: Column) -> Column:
    present_bits = bit_or(bit)
    even_count_bits = bit_or(bit).bitwiseXOR(bit_xor(bit))
    # Parity detects offsets that occur twice. If any occurs more often, flag the whole word.
    at_most_twice = count("*") == bit_count(present_bits) + bit_count(even_count_bits)
    return when(at_most_twice, even_count_bits).otherwise(present_bits)
