"""A support vector machine on Naive Bayes features (NBSVM).

See Wang and Manning, "Baselines and Bigrams" (2012), for the features, and Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008), for the solver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit, octet_length, xxhash64

from topicweir.llm.batches import build_list_array, iter_text_slices, text_udf
from topicweir.llm.corpus import text_or_empty
from topicweir.llm.quality.features import (
    N_BUCKETS,
    SHAPE_ORDER,
    WORD_ORDER,
    extract_ngram_features,
)
from topicweir.operators.joins import lookup_join

# Minimum score for a text to be accepted.
THRESHOLD = 0.5

# Minimum document frequency of an n-gram in the labelled texts. Rarer ones only cause overfitting.
_MIN_TEXTS = 3

# Constant feature for the intercept, used alongside the L2-normalized features.
_BIAS = 0.5

# Log-odds per unit of margin: a text on the margin boundary scores 0.95 or 0.05.
_SLOPE = 3.0

_MAX_EPOCHS, _TOLERANCE = 20, 0.05


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size model with one log-count ratio and one weight per n-gram bucket."""

    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1, where higher means that label 1 is more likely."""
        text_indices, buckets = extract_ngram_features(texts)
        values = self.ratios[buckets]
        norms = np.sqrt(np.bincount(text_indices, values**2, len(texts)))
        dot_products = np.bincount(
            text_indices, values * self.weights[buckets], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.intercept
        return pa.array((1 + np.tanh(_SLOPE * margins / 2)) / 2)


def join_labels(documents: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``text`` and ``label`` for documents whose ``doc_id`` has a 0 or 1 in ``labels``.

    If a document has multiple labels, the lowest is used.
    """
    valid_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    return lookup_join(
        documents.select("doc_id", "text"), valid_labels, ["doc_id"]
    ).drop("doc_id")


def train_classifier(
    examples: DataFrame,
    cost: float = 1.0,
    sample_rows: int = 20_000,
    sample_features: int = 32_000_000,
) -> QualityModel:
    """Train a model on ``text`` and ``label``, ignoring rows whose label is not 0 or 1.

    The log-count ratios use all examples. The hinge-loss weights are fitted on a deterministic
    sample of distinct, untruncated examples, capped at ``sample_rows`` rows and a worst-case total
    of ``sample_features`` indicator features. ``cost`` is the penalty for a margin violation.

    Null text is treated as empty. Without examples, the model scores every text 0.5.
    """
    examples = examples.filter("label IN (0, 1)").select(
        text_or_empty(), col("label").cast("int")
    )
    ratios = _compute_log_count_ratios(examples)
    sample = _sample_examples(examples, sample_rows, sample_features)
    rows = [buckets.values.to_numpy() for buckets in sample["buckets"]]
    signs = [2 * label - 1 for label in sample["label"].to_pylist()]
    return QualityModel(ratios, *fit_hinge_loss(rows, signs, ratios, cost))


def quality_score(spark: SparkSession, model: QualityModel) -> Column:
    """Return a column that scores ``text`` without truncation. Null text is scored as empty."""
    broadcast_model = spark.sparkContext.broadcast(
        (model.ratios, model.weights, model.intercept)
    )
    score_udf = text_udf(
        lambda texts: QualityModel(*broadcast_model.value).score(texts), "double"
    )
    return score_udf(text_or_empty())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score`` and ``predicted`` (1 or 0) on every row, including duplicates."""
    scored = documents.withColumn("score", quality_score(documents.sparkSession, model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def filter_by_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that score at least ``THRESHOLD``, with their columns unchanged."""
    return documents.filter(quality_score(documents.sparkSession, model) >= THRESHOLD)


def fit_hinge_loss(
    rows: Sequence[np.ndarray], signs: Sequence[int], ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and intercept by dual coordinate descent.

    Each row holds bucket indices, and its features are their L2-normalized ``ratios``. Each step
    solves for one row's multiplier exactly and clips it to the range from 0 to ``cost``.
    """
    weights, bias_weight = np.zeros(len(ratios)), 0.0
    norms = [float(np.linalg.norm(ratios[row])) for row in rows]
    multipliers = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            row = rows[i].astype(np.intp)
            features = ratios[row] / (norms[i] or 1)
            gradient = signs[i] * (weights[row] @ features + bias_weight * _BIAS) - 1
            curvature = (norms[i] > 0) + _BIAS**2
            step = (
                min(max(multipliers[i] - gradient / curvature, 0), cost)
                - multipliers[i]
            )
            if step:
                multipliers[i] += step
                weights[row] += step * signs[i] * features
                bias_weight += step * signs[i] * _BIAS
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE * min(cost, 1):
            break
    return weights, float(bias_weight * _BIAS)


def _compute_log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio of label 1 to label 0."""
    totals = (
        examples.mapInArrow(
            _count_buckets, "bucket bigint, n_bad bigint, n_good bigint"
        )
        .groupBy("bucket")
        .agg(F.sum("n_bad").alias("n_bad"), F.sum("n_good").alias("n_good"))
        .toArrow()
    )
    counts = np.zeros((2, N_BUCKETS))
    counts[:, totals["bucket"].to_numpy()] = (
        totals["n_bad"].to_numpy(),
        totals["n_good"].to_numpy(),
    )
    label_totals = counts.sum(axis=1, keepdims=True) + 1
    # Apply the same additive smoothing to both labels so that rare n-grams favour neither.
    p_bad, p_good = counts / label_totals + 1 / label_totals.min()
    return np.where(counts.sum(axis=0) >= _MIN_TEXTS, np.log(p_good / p_bad), 0.0)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, N_BUCKETS), np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            text_indices, buckets = extract_ngram_features(batch["text"][text_slice])
            labels = batch["label"][text_slice].to_numpy()
            np.add.at(counts.reshape(-1), labels[text_indices] * N_BUCKETS + buckets, 1)
    used_buckets = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": used_buckets,
            "n_bad": counts[0, used_buckets],
            "n_good": counts[1, used_buckets],
        }
    )


def _sample_examples(examples: DataFrame, max_rows: int, max_features: int) -> pa.Table:
    """Collect ``label`` and ``buckets`` for the distinct examples with the lowest hashes."""
    hashed_df = examples.withColumn("draw", xxhash64("text", "label"))
    word_count_bound = floor(octet_length("text") / 2) + 1
    feature_count_bound = least(
        word_count_bound * (WORD_ORDER + SHAPE_ORDER), lit(N_BUCKETS)
    )
    sizes = hashed_df.groupBy("draw").agg(F.max(feature_count_bound).alias("size"))
    candidates = sizes.orderBy("draw").limit(max_rows).toArrow()
    sampled_hashes = candidates["draw"].to_numpy()[
        np.cumsum(candidates["size"].to_numpy()) <= max_features
    ]
    is_sampled = (
        col("draw") <= int(sampled_hashes[-1]) if len(sampled_hashes) else lit(False)
    )
    buckets = text_udf(_extract_bucket_lists, "array<int>")("text").alias("buckets")
    sample_df = (
        hashed_df.filter(is_sampled)
        .dropDuplicates(["draw"])
        .select("draw", "label", buckets)
    )
    return sample_df.toArrow().sort_by("draw")


def _extract_bucket_lists(texts: pa.Array) -> pa.Array:
    text_indices, buckets = extract_ngram_features(texts)
    return build_list_array(
        buckets.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
    )
