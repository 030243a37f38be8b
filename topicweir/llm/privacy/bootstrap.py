"""Bootstrap context patterns from known identifiers in order to detect new ones.

Patterns and instances form a bipartite graph, with an edge where an instance occurs in a pattern.
Confidence propagates iteratively from the seeds, as in Agichtein and Gravano, "Snowball" (2000).
Edges are deduplicated, so repeated copies of a passage add no evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    zeroifnull,
)

from topicweir.operators.joins import LookupTable
from topicweir.storage import ScratchSpace

# Pseudocount of unlabelled instances added to every pattern, to penalize those with low support.
_CONFIDENCE_SMOOTHING = 2

# Stop early when no pattern's confidence increases by more than this in an iteration.
_CONVERGENCE_TOLERANCE = 0.05


@dataclass(frozen=True)
class Bootstrapping:
    """Learns patterns from seeds, given a confidence threshold and an iteration limit."""

    min_confidence: float = 0.7
    max_steps: int = 4

    def __post_init__(self) -> None:
        if self.max_steps < 1 or not 0 < self.min_confidence <= 1:
            raise ValueError(
                "max_steps must be positive, and min_confidence above 0 and at most 1"
            )

    def learn(self, mentions: DataFrame, scratch: ScratchSpace) -> LookupTable:
        """Return the patterns that meet ``min_confidence``, with their ``kind`` and ``confidence``.

        A pattern's confidence is the smoothed mean of its instances' confidences for its most
        likely kind. Seeds have confidence 1; other instances inherit their best accepted pattern's.
        """
        edges = mentions.select("instance", explode("patterns").alias("pattern"))
        edges = scratch.table(edges.distinct())
        seeds = mentions.filter(isnotnull("seed_kind")).select(
            "instance", lit(1.0).alias("confidence"), col("seed_kind").alias("kind")
        )
        patterns = self._confident_patterns(edges, _build_best_match_lookup(seeds))
        for _ in range(self.max_steps - 1 if patterns.n_rows else 0):
            known_instances = _build_best_match_lookup(
                seeds.union(patterns.join(edges).select(*seeds.columns))
            )
            previous_df = patterns.table.select(
                "pattern", col("confidence").alias("before")
            )
            patterns = self._confident_patterns(edges, known_instances)
            gain = col("confidence") - zeroifnull("before")
            if (
                patterns.table.join(previous_df, "pattern", "left")
                .filter(gain > _CONVERGENCE_TOLERANCE)
                .isEmpty()
            ):
                break
        return patterns

    def _confident_patterns(
        self, edges: DataFrame, known_instances: LookupTable
    ) -> LookupTable:
        scored_df = (
            known_instances.join(edges, "left")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"), count("*").alias("n_instances"))
            .groupBy("pattern")
            .agg(
                F.max(struct("support", "kind"))["kind"].alias("kind"),
                (
                    F.max("support") / (F.sum("n_instances") + _CONFIDENCE_SMOOTHING)
                ).alias("confidence"),
            )
            # Round so that floating-point summation order does not affect the threshold check.
            .withColumn("confidence", F.round("confidence", 9))
        )
        return LookupTable(
            scored_df.filter(col("confidence") >= self.min_confidence), ["pattern"]
        )


def _build_best_match_lookup(candidates: DataFrame) -> LookupTable:
    best_matches = candidates.groupBy("instance").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return LookupTable(best_matches.select("instance", "best.*"), ["instance"])
