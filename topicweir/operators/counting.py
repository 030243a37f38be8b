"""Count distinct records in archives or streams that may contain duplicate rows.

A record is identified by its source and offset, and the offsets of a source are nearly
consecutive, so records are first aggregated into bitmaps of 64 offsets. This deduplicates them and
shrinks a high-volume source by up to 64x before the shuffle. Adding a row to a bitmap is
idempotent, which also makes bitmaps well suited to streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_set,
    count,
    explode,
    lit,
)

from topicweir.functions.bitmaps import (
    bit_mask,
    pack,
    unpack_amount,
    unpack_member,
    word_index,
)
from topicweir.functions.measures import Measure, to_agg_columns, to_merge_measures
from topicweir.functions.records import RECORD_ID_COLUMNS, SOURCE_COLUMNS, payload_bytes


def distinct_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per record, keeping only its id and ``columns`` to reduce shuffle size."""
    return records.select(*RECORD_ID_COLUMNS, *columns).distinct()


def select_distinct_values(
    records: DataFrame, output_col: str, value: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record with its id, the ``by`` columns and ``value`` as ``output_col``.

    ``value`` must be a non-null integer. Adjacent records with the same ``by`` values are packed
    together for the shuffle, at eight bytes each.
    """
    keys = list(dict.fromkeys([*SOURCE_COLUMNS, *by]))
    packed = col("packed")
    return (
        records.groupBy(*keys, word_index("record_offset").alias("word_no"))
        .agg(collect_set(pack(value, "record_offset")).alias("packed"))
        .withColumn("packed", explode(packed))
        .withColumn("record_offset", unpack_member(col("word_no"), packed))
        .select(*keys, "record_offset", unpack_amount(packed).alias(output_col))
    )


def with_offset_bit(records: DataFrame) -> DataFrame:
    """Add ``word_no`` and ``bits``, a bitmap with only the record's own offset set."""
    return records.withColumns(
        {"word_no": word_index("record_offset"), "bits": bit_mask("record_offset")}
    )


def build_offset_bitmaps(
    records: DataFrame, by: Sequence[str] = (), **measures: Measure
) -> DataFrame:
    """Return one row per source, group and ``word_no``, with the offsets present as ``bits``."""
    keys = dict.fromkeys([*SOURCE_COLUMNS, *by, "word_no"])
    grouped = with_offset_bit(records).groupBy(*keys)
    return grouped.agg(bit_or("bits").alias("bits"), *to_agg_columns(measures))


def subtract_bitmaps(
    bitmaps: DataFrame, seen: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Merge bitmaps into one row per group and ``word_no``, excluding the offsets in ``seen``."""
    keys = [*by, "word_no"]
    combined = bitmaps.select(*keys, "bits", lit(0).cast("bigint").alias("known"))
    if seen is not None:
        combined = combined.union(seen.select(*keys, lit(0), "bits"))
    new_bits = bit_or("bits").bitwiseAND(bitwise_not(bit_or("known")))
    return combined.groupBy(*keys).agg(new_bits.alias("bits")).filter("bits != 0")


def count_bits(
    bitmaps: DataFrame,
    by: Sequence[str],
    output_col: str = "n_records",
    **measures: Measure,
) -> DataFrame:
    """Count the offsets in each group's bitmaps, which must not overlap."""
    return bitmaps.groupBy(*by).agg(
        F.sum(bit_count("bits")).alias(output_col), *to_agg_columns(measures)
    )


def count_records(
    records: DataFrame,
    by: Sequence[str],
    output_col: str = "n_records",
    **measures: Measure,
) -> DataFrame:
    """Count distinct records per group. Measures aggregate all rows, including duplicates."""
    return count_bits(
        build_offset_bitmaps(records, by, **measures),
        by,
        output_col,
        **to_merge_measures(measures),
    )


def count_with_bytes(
    records: DataFrame, by: Sequence[str], size: Column | None = None
) -> DataFrame:
    """Return distinct ``n_records`` and their ``n_bytes`` (payload or ``size``) per group."""
    size = payload_bytes() if size is None else size
    sizes = select_distinct_values(records, "n_bytes", size, by).groupBy(*by)
    return sizes.agg(count("*").alias("n_records"), F.sum("n_bytes").alias("n_bytes"))
