"""Context-tree weighting over bytes.

A byte is encoded as eight binary decisions. Each decision, conditioned on the preceding bits, has
its own tree whose nodes are contexts: the last 0 to ``depth`` bytes. A node holds the
Krichevsky-Trofimov (KT) estimate of the bits that followed it in training, weighted equally with
the product of its children. See Willems, Shtarkov and Tjalkens, "The Context-Tree
Weighting Method: Basic Properties" (1995).

An *event* packs a byte and its context into an integer, with the most recent context byte highest
and the predicted byte lowest. Sorting therefore groups events by subtree, context and leading bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from topicweir.llm.batches import (
    normalize_texts,
    get_string_buffers,
    mark_run_starts,
    rebatch_by_key,
)
from topicweir.llm.scoring.tallies import KeyOccurrences

# Each task processes whole subtrees of up to three levels, and the two levels above are broadcast.
# At this depth the alphabet bounds them to 256**3 and 256**2 events, regardless of corpus size.
MAX_DEPTH = 4

# End-of-text marker, also used to pad the initial context. Normalized text never contains it.
_END = "\n"

# Number of low-order bytes that hold the text index in an event's sort key.
_OWNER_BYTES = 7 - MAX_DEPTH

_BITS = range(8)
_EVIDENCE = [f"evidence_{bit}" for bit in _BITS]


def byte_events(texts: pa.Array, depth: int) -> KeyOccurrences:
    """Extract events from each text's lowercased, space-joined words followed by an end marker."""
    padded = pc.binary_join_element_wise(_END * depth, normalize_texts(texts), _END, "")
    data, offsets = get_string_buffers(padded)
    sort_keys = np.repeat(np.arange(len(texts), dtype="<u8"), np.diff(offsets))
    event_bytes = sort_keys.view(np.uint8).reshape(-1, 8)[:, _OWNER_BYTES:]
    event_bytes[:, 0] = data
    for distance in range(1, depth + 1):
        event_bytes[distance:, depth + 1 - distance] = data[:-distance]
    sort_keys = np.sort(np.delete(sort_keys, offsets[:-1, None] + np.arange(depth)))
    events = (sort_keys >> 8 * _OWNER_BYTES).view(np.int64)
    is_first = mark_run_starts(events)
    text_indices = sort_keys.view(np.int64) & (256**_OWNER_BYTES - 1)
    return KeyOccurrences(
        pa.array(events[is_first]), np.cumsum(is_first) - 1, text_indices
    )


def compute_event_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Return ``key``, ``n_all`` and ``score``, the log10 probability of a byte given its context.

    ``counts`` has one row per event ``key``, with ``n_training`` and ``n_all``. Events unseen in
    training are included with a count of zero, which does not affect the other events.
    """
    top_depth = max(0, depth - 3)
    subtree = shiftright("key", 8 * (depth - top_depth)).alias("subtree")
    subtrees = (
        counts.select("*", subtree).repartition("subtree").sortWithinPartitions("key")
    )

    def mix_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Table, _ContextTreeMixer]]:
        for events in rebatch_by_key(batches, "subtree"):
            mixer = _ContextTreeMixer.start(
                events["key"].to_numpy(), events["n_training"].to_numpy(), None
            )
            yield events, mixer.up(depth - top_depth)

    def summarize_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, mixer in mix_subtrees(batches):
            columns = [mixer.events, mixer.counts, *mixer.evidence]
            yield pa.record_batch(columns, ["key", "n_training", *_EVIDENCE])

    sum_cols = ["n_training", *_EVIDENCE]
    top_totals = (
        subtrees.mapInArrow(
            summarize_subtrees,
            ", ".join(["key bigint", *(f"{x} double" for x in sum_cols)]),
        )
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .toArrow()
        .sort_by("key")
    )
    keys, n_training, *evidence = (column.to_numpy() for column in top_totals.columns)
    root = _ContextTreeMixer.start(keys, n_training, np.array(evidence)).up(
        top_depth + 1
    )
    broadcast_top_levels = counts.sparkSession.sparkContext.broadcast(
        (keys, root.settled, root.open)
    )

    def score_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_keys, top_partial_probs, top_remaining_weights = broadcast_top_levels.value
        for events, mixer in mix_subtrees(batches):
            top_indices = np.searchsorted(top_keys, mixer.events)[mixer.origins]
            bit_probs = (
                top_partial_probs[:, top_indices]
                + top_remaining_weights[:, top_indices] * mixer.settled
            )
            score = pa.array(np.log10(bit_probs).sum(axis=0))
            yield from events.select(["key", "n_all"]).append_column(
                "score", score
            ).to_batches()

    return subtrees.mapInArrow(score_events, "key bigint, n_all bigint, score double")


@dataclass(frozen=True)
class _ContextTreeMixer:
    """State of a bottom-up pass over the context tree that mixes in each level's estimates.

    ``events`` and ``counts`` describe the next level to process. Summed over a node's events,
    ``evidence`` is the log probability that its children assign to the training bits; it is None
    for leaves. ``origins`` maps each initial event to its ancestor's index in ``events``. Each bit
    of an initial event currently has probability ``settled + open * p``, where p is the prediction
    from the levels below the starting level. Two-dimensional arrays have one row per bit.
    """

    events: np.ndarray
    counts: np.ndarray
    evidence: np.ndarray | None
    origins: np.ndarray
    settled: np.ndarray
    open: np.ndarray

    @classmethod
    def start(
        cls, events: np.ndarray, counts: np.ndarray, evidence: np.ndarray | None
    ) -> _ContextTreeMixer:
        shape = (8, len(events))
        origins = np.arange(len(events))
        return cls(
            events,
            counts.astype(float),
            evidence,
            origins,
            np.zeros(shape),
            np.ones(shape),
        )

    def up(self, n_levels: int) -> _ContextTreeMixer:
        mixer = self
        for _ in range(n_levels):
            mixer = mixer._step()
        return mixer

    def _step(self) -> _ContextTreeMixer:
        truncated_events = (self.events >> 16 << 8) | (self.events & 255)
        parents, parent_indices = np.unique(truncated_events, return_inverse=True)
        evidence = np.zeros((8, len(parents)))
        partial_probs = np.empty_like(self.settled)
        remaining_weights = np.empty_like(self.open)
        for bit in _BITS:
            node_starts, weighted_log_probs, posterior, estimate = self._weigh(bit)
            evidence[bit] = np.bincount(
                parent_indices[node_starts], weighted_log_probs, len(parents)
            )
            posterior = posterior[self.origins]
            estimate = estimate[self.origins]
            partial_probs[bit] = (
                posterior * estimate + (1 - posterior) * self.settled[bit]
            )
            remaining_weights[bit] = (1 - posterior) * self.open[bit]
        counts = np.bincount(parent_indices, self.counts, len(parents))
        return _ContextTreeMixer(
            parents,
            counts,
            evidence,
            parent_indices[self.origins],
            partial_probs,
            remaining_weights,
        )

    def _weigh(self, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Compute this level's node weights for one bit of the byte.

        Returns each node's first event index and weighted log probability, and for each event the
        posterior weight of its node's KT estimate and the KT estimate of its bit.
        """
        is_first = mark_run_starts(self.events >> (8 - bit))
        node_starts = np.flatnonzero(is_first)
        node_indices = np.cumsum(is_first) - 1
        outcome = 2 * node_indices + (self.events >> (7 - bit) & 1)
        outcome_counts = np.bincount(outcome, self.counts, 2 * len(node_starts))
        zeros = outcome_counts[0::2]
        ones = outcome_counts[1::2]
        log_kt = (
            _log_rising_factorial(0.5, zeros)
            + _log_rising_factorial(0.5, ones)
            - _log_rising_factorial(1, zeros + ones)
        )
        estimate = (outcome_counts[outcome] + 0.5) / ((zeros + ones)[node_indices] + 1)
        if self.evidence is None:
            return node_starts, log_kt, np.ones(len(node_indices)), estimate
        log_total = np.logaddexp(
            log_kt, np.bincount(node_indices, self.evidence[bit], len(node_starts))
        )
        return (
            node_starts,
            log_total - math.log(2),
            np.exp(log_kt - log_total)[node_indices],
            estimate,
        )


def _log_rising_factorial(start: float, lengths: np.ndarray) -> np.ndarray:
    """Return the log of ``start * (start + 1) * ...`` for each factor count in ``lengths``."""
    unique_lengths = np.unique(lengths)
    logs = [
        math.lgamma(start + length) - math.lgamma(start)
        for length in unique_lengths.tolist()
    ]
    return np.array(logs)[np.searchsorted(unique_lengths, lengths)]
