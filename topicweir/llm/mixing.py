"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On Sampling with Probability Proportional to Size" (1997). A source upsampled 1.4
times contributes one guaranteed copy of every document, plus a sample for the remaining 0.4. The
sample ranks each document by random odds divided by its inclusion odds and selects the lowest
ranks. Mixes are measured in words, so the sample size is also a word count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    lag,
    least,
    lit,
    log,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from topicweir.functions.measures import total
from topicweir.llm.corpus import get_unused_column_name, word_count
from topicweir.operators.joins import lookup_join
from topicweir.operators.ordered import with_running_aggregates, with_position
from topicweir.storage import checkpoint

# Bands and steps per unit of log-scale rank. With these values, a band holds at most about 1/64
# of its source, and an ordered scan splits a band into 256 blocks.
_RANK_BANDS, _RANK_STEPS = 16, 1 << 26


def favour_substance(size: Column) -> Column:
    """Return inclusion odds that are logarithmic in size: 500 words have twice the odds of 20."""
    return log(size + 2)


class SourceMix:
    """A sampling plan that sets how many copies of each document a mix includes.

    A budget of ``volume`` times the total word count is allocated to sources by ``weights``: either
    a DataFrame of ``source`` and ``weight``, or numbers assigned round-robin to sources in code
    point order, nulls last. Each source's target is capped at ``max_copies`` times its word count,
    and the excess is redistributed to the others. A source's sampled word count is within half a
    document of its target. ``odds`` maps a document's word count to its positive inclusion odds;
    only their ratios within a source matter.

    The random draw depends only on ``seed``, ``doc_id`` and size, so it is reproducible. Rows that
    match on these and on source, such as duplicates, are sampled together as one document. Null is
    treated as a regular source. Sources without a positive weight are excluded, and multiple
    weights for one source are summed. Null and empty texts have no words and are never sampled.
    Empty input produces an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame | Sequence[float],
        volume: float = 1.0,
        max_copies: int = 2,
        odds: Callable[[Column], Column] = favour_substance,
        seed: int = 0,
    ):
        if volume < 0 or max_copies < 1:
            raise ValueError(
                "volume must not be negative, and max_copies must be at least 1"
            )
        self._documents = documents
        self._odds = odds
        self._seed = seed
        self._sizes = checkpoint(
            documents.select("doc_id", _stratum_key(), word_count().alias("size"))
        )
        sources = self._sizes.groupBy("stratum").agg(F.sum("size").alias("source_size"))
        targets = _allocate_targets(
            checkpoint(_with_weights(sources, weights)), volume, max_copies
        )
        self._plan = self._with_cuts(targets)

    def allocation(self) -> DataFrame:
        """Return the allocation for each input row, with its ``doc_id`` and ``source``.

        ``size`` and ``source_size`` are the document and source word counts, and ``target`` is the
        source's target word count. The document appears ``copies`` times, totalling ``taken`` words.
        """
        planned_df = lookup_join(self._sizes, self._plan, ["stratum"])
        copies = self._copies(col("size"), col("plan"))
        return planned_df.select(
            "doc_id",
            "size",
            "plan.source_size",
            "plan.target",
            (copies * col("size")).alias("taken"),
            copies.alias("copies"),
            "stratum.source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents, with one row per copy and all columns unchanged."""
        df = self._documents
        stratum_col = get_unused_column_name(df, "stratum")
        plan_col = get_unused_column_name(df, "plan")
        size_col = get_unused_column_name(df, "size")
        copy_col = get_unused_column_name(df, "copy")
        planned_df = lookup_join(
            df.withColumn(stratum_col, _stratum_key()),
            self._plan.toDF(stratum_col, plan_col),
            [stratum_col],
        ).withColumn(size_col, word_count())
        copies = array_repeat(
            lit(True), self._copies(col(size_col), col(plan_col)).cast("int")
        )
        return planned_df.withColumn(copy_col, explode(copies)).drop(
            stratum_col, plan_col, size_col, copy_col
        )

    def _rank(self, size: Column) -> Column:
        """Return the sampling rank, ``log(random odds / inclusion odds)``."""
        hash_bits = shiftrightunsigned(xxhash64("doc_id", size, lit(self._seed)), 12)
        uniform = (hash_bits + 0.5) / 2.0**52
        return log(uniform / (1 - uniform) / self._odds(size))

    def _copies(self, size: Column, plan: Column) -> Column:
        is_sampled = (self._rank(size) <= plan["cut"]).eqNullSafe(True)
        return when(size > 0, plan["certain"] + is_sampled.cast("bigint")).otherwise(0)

    def _with_cuts(self, targets: DataFrame) -> DataFrame:
        """Build each stratum's ``plan``, with its guaranteed copies and inclusive rank cutoff."""
        rank = self._rank(col("size")).alias("rank")
        ranked_df = self._sizes.filter("size > 0").select("stratum", "size", rank)
        guaranteed_copies = zeroifnull(floor(try_divide("target", "source_size")))
        remainder = (col("target") - guaranteed_copies * col("source_size")).alias(
            "wanted"
        )
        cutoffs = _find_rank_cutoffs(ranked_df, targets.select("stratum", remainder))
        plan = struct(
            "source_size", "target", guaranteed_copies.alias("certain"), "cut"
        )
        return targets.join(cutoffs, "stratum", "left").select(
            "stratum", plan.alias("plan")
        )


def _find_rank_cutoffs(ranked_df: DataFrame, sample_targets: DataFrame) -> DataFrame:
    """Find each stratum's ``cut``: the rank at which the cumulative size is closest to ``wanted``.

    Totals over a few rank bands identify the band containing the cutoff, so only that one is sorted.
    """
    banded_df = ranked_df.withColumn("band", floor(col("rank") * _RANK_BANDS))
    band_window = Window.partitionBy("stratum").orderBy("band")
    cutoff_bands = (
        banded_df.groupBy("stratum", "band")
        .agg(F.sum("size").alias("size"), F.max("rank").alias("rank"))
        .withColumn("before", F.sum("size").over(band_window) - col("size"))
        .withColumn("rank_before", lag("rank").over(band_window))
        .join(sample_targets, "stratum")
        .filter("before < wanted AND wanted <= before + size")
        .selectExpr("stratum", "band", "rank_before", "wanted - before AS missing")
    )
    candidates = (
        lookup_join(banded_df, cutoff_bands, ["stratum", "band"])
        .groupBy("stratum", "rank", "rank_before", "missing")
        .agg(F.sum("size").alias("size"))
        .withColumn("step", floor(col("rank") * _RANK_STEPS))
    )
    running_totals = with_running_aggregates(
        candidates, ["stratum"], ["step", "rank"], reached=total("size")
    )
    sampled_rank = expr("if(reached - size / 2 < missing, rank, rank_before)")
    return running_totals.groupBy("stratum").agg(F.max(sampled_rank).alias("cut"))


def _stratum_key() -> Column:
    """Wrap ``source`` in a non-null join key that sorts null sources last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("is_null"), source.alias("source")).alias(
        "stratum"
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_stratum_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "stratum", "left")
    ordered_df = with_position(sources, ["stratum"])
    numbered_df = with_running_aggregates(
        ordered_df, [], ["position"], number=total(lit(1))
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return numbered_df.select(*sources.columns, weight.alias("weight"))


def _allocate_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess from capped sources."""
    weight = when(col("weight") > 0, col("weight")).otherwise(0.0)
    cap = col("source_size") * max_copies
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, cap.cast("double"))
            )
        words_per_weight = max(
            words_per_weight, (volume * total_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped
