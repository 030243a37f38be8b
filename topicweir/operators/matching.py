"""Glob and fuzzy name matching using equi-joins instead of cross joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    levenshtein,
    lit,
    overlay,
    pmod,
    regexp_extract,
    reverse,
    rlike,
    sequence,
    substring,
    when,
    xxhash64,
)

from topicweir.functions.names import glob_to_regex
from topicweir.storage import checkpoint

# Salt the join key to avoid skew: many names share a short prefix, and all share the empty one.
_N_SALT_BUCKETS = 32


def match_globs(
    names: DataFrame, name_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each name to the glob patterns (wildcards ``*`` and ``?``) that fully match it.

    A pattern's join key is its literal prefix or suffix, whichever is longer, so it is evaluated
    only against names with that prefix or suffix.
    """
    prefix = regexp_extract(pattern_col, r"\A[^*?]*", 0)
    suffix = reverse(regexp_extract(reverse(pattern_col), r"\A[^*?]*", 0))
    anchor = when(F.length(prefix) >= F.length(suffix), _prefix_key(prefix)).otherwise(
        _suffix_key(suffix)
    )
    anchored = patterns.withColumns(
        {"_anchor": anchor, "_regex": glob_to_regex(pattern_col)}
    )
    salted = anchored.withColumn(
        "_salt", explode(sequence(lit(0), lit(_N_SALT_BUCKETS - 1)))
    )

    name_anchors = array(
        _prefix_key(F.left(name_col, "_length")),
        _suffix_key(F.right(name_col, "_length")),
    )
    return (
        names.withColumn("_length", explode(sequence(lit(0), F.length(name_col))))
        .withColumn("_anchor", explode(name_anchors))
        .withColumn("_salt", pmod(F.hash(name_col), lit(_N_SALT_BUCKETS)))
        .join(salted, ["_anchor", "_salt"])
        .filter(rlike(name_col, "_regex"))
        .select(*names.columns, *patterns.columns)
    )


def match_by_edit_distance(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str, max_edits: int
) -> DataFrame:
    """Return distinct string pairs whose Levenshtein distance ``n_edits`` is at most ``max_edits``.

    Uses the symmetric delete algorithm: matching strings become equal after up to ``max_edits``
    deletions from each, so the deletion variants serve as join keys. Only near-identical strings
    share a variant, regardless of how many have a common prefix or suffix.
    """
    left_candidates = _filter_candidates_by_length(
        left, left_col, right, right_col, max_edits
    )
    right_candidates = _filter_candidates_by_length(
        right, right_col, left, left_col, max_edits
    )
    left_variants = _hash_deletion_variants(left_candidates, max_edits).toDF(
        "_left", "_form"
    )
    right_variants = _hash_deletion_variants(right_candidates, max_edits).toDF(
        "_right", "_form"
    )
    return (
        # The planner assumes the variants are as small as their input and would broadcast them.
        left_variants.hint("merge")
        .join(right_variants, "_form")
        .select("_left", "_right")
        .distinct()
        .join(left_candidates, col("_left") == xxhash64(left_col))
        .join(right_candidates, col("_right") == xxhash64(right_col))
        .select(left_col, right_col, levenshtein(left_col, right_col).alias("n_edits"))
        .filter(col("n_edits") <= max_edits)
    )


def _prefix_key(prefix: Column) -> Column:
    return concat(lit("^"), prefix)


def _suffix_key(suffix: Column) -> Column:
    return concat(lit("$"), suffix)


def _filter_candidates_by_length(
    df: DataFrame, text_col: str, other_df: DataFrame, other_col: str, max_edits: int
) -> DataFrame:
    """Return distinct strings whose length is within ``max_edits`` of one in ``other_df``."""
    length = F.length(other_col)
    valid_lengths = other_df.select(
        explode(sequence(length - max_edits, length + max_edits)).alias("_n")
    )
    matched = df.join(
        valid_lengths.distinct(), F.length(text_col) == col("_n"), "left_semi"
    )
    return checkpoint(matched.select(text_col).distinct())


def _hash_deletion_variants(df: DataFrame, max_edits: int) -> DataFrame:
    """Pair each string's hash with the hash of each variant with up to ``max_edits`` deletions."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variant = col("form")
    pos = col("at")
    start_pos = col("first")
    variants = df.toDF("form").select(
        xxhash64(variant).alias("id"), variant, lit(1).alias("first")
    )
    # Deleting past the end is a no-op. In a run of equal characters, deleting the first suffices.
    is_run_start = (pos == start_pos) | (
        substring(variant, pos, 1) != substring(variant, pos - 1, 1)
    )
    for _ in range(max_edits):
        variants = (
            variants.repartition(n_partitions, "id", "first")
            .withColumn("at", explode(sequence(start_pos, F.length(variant) + 1)))
            .filter(is_run_start)
            .select(
                "id",
                overlay(variant, lit(""), pos, 1).alias("form"),
                pos.alias("first"),
            )
        )
    return variants.select("id", xxhash64(variant))
