"""Compute each text's likelihood under a byte-level model and a word unigram baseline."""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, zeroifnull

from topicweir.llm.corpus import text_or_empty
from topicweir.llm.scoring.context_tree import (
    MAX_DEPTH,
    byte_events,
    compute_event_probabilities,
)
from topicweir.llm.scoring.tallies import (
    BROADCAST_BYTES,
    KeyOccurrences,
    KeyValueLookup,
    count_keys,
    sum_values,
)
from topicweir.storage import ScratchSpace, checkpoint


def score_likelihood(
    documents: DataFrame,
    is_training: Column,
    depth: int = MAX_DEPTH,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Score every full text with models trained on all rows where ``is_training`` is true.

    Each text is normalized to its words, with A-Z lowercased, plus an end marker. In addition to
    ``doc_id`` and ``is_training``, each output row has:

    - ``score``: the log10 probability of its ``n_bytes`` bytes (the space-joined words and the
      end marker) under context-tree weighting over the last ``depth`` bytes;
      and ``bits_per_byte``, the corresponding code length.
    - ``base_score``: the log10 probability of its ``n_tokens`` tokens (the words and the end
      marker) under a unigram model with add-0.5 smoothing; ``n_known``, the number of those tokens
      seen in training; and ``train_tokens``, the size of the training set.

    Null text is treated as empty, and empty text has only the end marker. A null ``is_training``
    is treated as false. Duplicate rows and rows with null IDs are trained on and returned like any
    others. Other columns are ignored. Without training data, each byte takes 8 bits and
    ``base_score`` is 0. ``broadcast_bytes`` affects performance but not the result.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 1 to {MAX_DEPTH}")
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    texts = documents.select("doc_id", training_flag, text_or_empty())
    with ScratchSpace(documents.sparkSession) as scratch:
        word_model, train_tokens = _train_word_model(texts, scratch)
        models = [word_model, _train_byte_model(texts, depth, scratch)]
        sums = checkpoint(sum_values(texts, models, scratch, broadcast_bytes))
    return sums.select(
        "doc_id",
        "is_training",
        col("n_tokens").cast("bigint"),
        col("n_known").cast("bigint"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        col("n_bytes").cast("bigint"),
        (-col("score") / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
    )


def _train_word_model(
    texts: DataFrame, scratch: ScratchSpace
) -> tuple[KeyValueLookup, int]:
    counts = scratch.table(count_keys(texts, _tokenize_with_end_marker, "string"))
    n_training = col("n_training")
    n_tokens, n_distinct = counts.agg(
        zeroifnull(F.sum(n_training)), count_if(n_training > 0)
    ).first()
    values = {
        "n_tokens": lit(1.0),
        "n_known": (n_training > 0).cast("double"),
        "base_score": log10((n_training + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))),
    }
    return (
        KeyValueLookup(
            _tokenize_with_end_marker, counts.withColumns(values), list(values)
        ),
        n_tokens,
    )


def _train_byte_model(
    texts: DataFrame, depth: int, scratch: ScratchSpace
) -> KeyValueLookup:
    splitter = partial(byte_events, depth=depth)
    counts = scratch.table(count_keys(texts, splitter, "bigint"))
    scores = scratch.table(compute_event_probabilities(counts, depth))
    return KeyValueLookup(
        splitter, scores.withColumn("n_bytes", lit(1.0)), ["score", "n_bytes"]
    )


def _tokenize_with_end_marker(texts: pa.Array) -> KeyOccurrences:
    """Split texts into lowercase words. An appended space yields an empty end-marker token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), " ", ""
    )
    words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = words.flatten().dictionary_encode()
    text_indices = pc.list_parent_indices(words).to_numpy()
    return KeyOccurrences(
        encoded.dictionary.cast(texts.type), encoded.indices.to_numpy(), text_indices
    )
