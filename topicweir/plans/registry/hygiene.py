"""Validate the manually maintained registry and suggest fixes, as one bad name can fail a poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from topicweir.functions.names import ascii_lower, is_valid_name
from topicweir.functions.records import OK
from topicweir.operators.discovery import get_current_entries
from topicweir.operators.joins import lookup_join
from topicweir.operators.matching import match_by_edit_distance
from topicweir.sinks.quarantine import Quarantine
from topicweir.sinks.tables import SnapshotTable
from topicweir.sources.archive import Archive
from topicweir.storage import checkpoint, resolve_output_folder

MAX_EDITS = 2


def validate_entries(registry: DataFrame, partitions: DataFrame) -> DataFrame:
    """Validate each current registry entry and assign the first matching ``verdict``.

    In order of precedence: ``null_name``, ``illegal_name``, ``repeat`` (duplicate of an entry with
    a lower ID), ``unknown_topic`` (not in the catalog) and ``ok``.
    """
    entries = get_current_entries(registry)
    name = col("topic_name")
    known_topics = partitions.select(
        col("topic").alias("topic_name"), lit(True).alias("is_known")
    )
    name_lookup = (
        entries.groupBy(name)
        .agg(F.min("entry_id").alias("first_id"))
        .join(known_topics.distinct(), "topic_name", "left")
    )
    verdict = (
        when(name.isNull(), "null_name")
        .when(~is_valid_name(name), "illegal_name")
        .when(col("entry_id") > col("first_id"), "repeat")
        .when(isnull("is_known"), "unknown_topic")
        .otherwise(OK)
    )
    enriched_entries = lookup_join(entries, name_lookup, ["topic_name"], "left")
    return enriched_entries.select("entry_id", "topic_name", verdict.alias("verdict"))


def suggest_names(
    registry: DataFrame, partitions: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the closest topic within ``max_edits``, if any, for each unmatched current name.

    Edit distance ignores ASCII case. Ties resolve to the lexicographically smallest topic.
    """
    names = get_current_entries(registry).select("topic_name").dropna().distinct()
    topics = partitions.select("topic").distinct()
    unmatched_names = checkpoint(
        names.join(topics, col("topic_name") == col("topic"), "left_anti").select(
            "topic_name", ascii_lower("topic_name").alias("typed")
        )
    )
    normalised_topic = ascii_lower("topic").alias("meant")
    candidates = topics.groupBy(normalised_topic).agg(F.min("topic").alias("topic"))
    best_matches = (
        match_by_edit_distance(unmatched_names, "typed", candidates, "meant", max_edits)
        .join(candidates, "meant")
        .groupBy("typed")
        .agg(F.min(struct("n_edits", "topic")).alias("best"))
    )
    return unmatched_names.join(best_matches, "typed", "left").select(
        "topic_name", col("best.topic").alias("suggested_topic"), "best.n_edits"
    )


def registry_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate current registry entries, write the valid names and quarantine invalid entries."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    validated_entries = validate_entries(archive.registry(), archive.partitions())
    is_valid = col("verdict") == OK
    Quarantine(output, strict).reject(
        "registry", validated_entries.filter(~is_valid), col("verdict")
    )
    SnapshotTable(output / "clean_topics").replace(
        validated_entries.filter(is_valid).select("topic_name")
    )
    return validated_entries


def registry_name_suggestions(
    spark: SparkSession, data_dir: str, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Suggest the closest existing topic for each misspelt registry name."""
    archive = Archive(spark, data_dir)
    return suggest_names(archive.registry(), archive.partitions(), max_edits)
