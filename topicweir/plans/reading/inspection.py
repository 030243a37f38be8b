"""Sample and profile source payloads, since new topics have no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    row_number,
    sha2,
)

from topicweir.functions.bitmaps import bitmap_to_array
from topicweir.functions.measures import (
    to_agg_columns,
    max_measure,
    min_measure,
    to_merge_measures,
)
from topicweir.functions.payloads import json_shape, may_be_json_object, parse_shape
from topicweir.functions.records import (
    SOURCE_COLUMNS,
    is_committed,
    source_key,
    value_text,
)
from topicweir.operators.counting import (
    count_bits,
    count_records,
    distinct_records,
    build_offset_bitmaps,
)
from topicweir.operators.joins import lookup_join
from topicweir.sources.archive import Archive

SAMPLE_SIZE = 5


def sample_sources(records: DataFrame, size: int = SAMPLE_SIZE) -> DataFrame:
    """Sample the ``size`` records per source whose IDs have the smallest SHA-256 digests.

    Sampling uses only record IDs (source key and offset); payloads are fetched only for the
    selected records. ``n_source`` is the source's record count before sampling.
    """
    bitmaps = build_offset_bitmaps(records)
    record_id = concat(source_key(), lit(":"), col("record_offset").cast("string"))
    hash_order_window = Window.partitionBy(*SOURCE_COLUMNS).orderBy("ticket")
    # Spark applies the rank limit within each task first, so a high-volume source is never
    # shuffled in full to a single task.
    sampled_offsets = (
        bitmaps.withColumn(
            "record_offset", explode(bitmap_to_array(col("word_no"), col("bits")))
        )
        .withColumn("ticket", sha2(record_id, 256))
        .withColumn("place", row_number().over(hash_order_window))
        .filter(col("place") <= size)
        .groupBy(*SOURCE_COLUMNS)
        .agg(collect_list("record_offset").alias("drawn"))
        .join(count_bits(bitmaps, SOURCE_COLUMNS, "n_source"), list(SOURCE_COLUMNS))
    )
    is_sampled = array_contains("drawn", col("record_offset"))
    sampled_records = lookup_join(records, sampled_offsets, SOURCE_COLUMNS).filter(
        is_sampled
    )
    return distinct_records(sampled_records, value_text(), "n_source")


def profile_fields(records: DataFrame) -> DataFrame:
    """Return record counts and first/last append times per topic, top-level JSON field and type.

    Values that are not exactly one well-formed JSON object in valid UTF-8 are skipped. Payloads
    are reduced to their JSON shape map-side, and shapes are aggregated before being exploded into
    fields.
    """
    time_range_measures = {
        "first_appended_at": min_measure("appended_at"),
        "last_appended_at": max_measure("appended_at"),
    }
    json_candidates = records.filter(may_be_json_object("record_value"))
    records_with_shape = json_candidates.withColumn("shape", json_shape("record_value"))
    return (
        count_records(records_with_shape, ["topic", "shape"], **time_range_measures)
        .select("*", inline(parse_shape("shape")))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("n_records").alias("n_records"),
            *to_agg_columns(to_merge_measures(time_range_measures)),
        )
    )


def source_record_sample(
    spark: SparkSession, data_dir: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a small, deterministic sample of committed records from every source."""
    return sample_sources(
        Archive(spark, data_dir).records().filter(is_committed()), size
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields in each topic's committed values, with types and first-seen times."""
    return profile_fields(Archive(spark, data_dir).records().filter(is_committed()))
