"""Extract hashed n-gram indicator features from full texts.

Each word is encoded twice: as the word itself and as its *word shape*, which ignores the exact
spelling. Shapes generalize to words and languages that are absent from the labelled texts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicweir.llm.batches import get_string_buffers, mark_run_starts

BUCKET_BITS = 18
N_BUCKETS = 1 << BUCKET_BITS

# Maximum n-gram order for words and for shapes.
WORD_ORDER = 2
SHAPE_ORDER = 3

# Odd multipliers of the SplitMix64 generator.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram bucket) pairs as two parallel arrays.

    A text without words is treated as one empty word.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    text_indices = pc.list_parent_indices(word_lists).to_numpy().astype(np.uint64)
    encoded = word_lists.flatten().dictionary_encode()
    word_indices = encoded.indices.to_numpy()
    word_hashes, shape_hashes = (
        hashes[word_indices] for hashes in _hash_word_features(encoded.dictionary)
    )
    shape_hashes = _mix_hash(
        shape_hashes + _mark_repeated_bigrams(word_hashes, text_indices)
    )

    packed_pairs = []
    for tokens, order in ((word_hashes, WORD_ORDER), (shape_hashes, SHAPE_ORDER)):
        ngrams = tokens
        for offset in range(order):
            if offset:
                ngrams = _mix_hash(ngrams[:-1] * _STEP + tokens[offset:])
            end_text_indices = text_indices[offset:]
            keys = (end_text_indices << BUCKET_BITS) | (ngrams >> (64 - BUCKET_BITS))
            packed_pairs.append(
                keys[end_text_indices == text_indices[: len(end_text_indices)]]
            )
    keys = np.sort(np.concatenate(packed_pairs)).view(np.int64)
    keys = keys[mark_run_starts(keys)]
    return keys >> BUCKET_BITS, keys & (N_BUCKETS - 1)


def _hash_word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word's bytes and its shape (log length, case, and first and last byte class)."""
    data, offsets = get_string_buffers(pc.if_else(pc.equal(words, ""), " ", words))
    starts, lengths = offsets[:-1], np.diff(offsets)
    positions = np.arange(len(data)) - np.repeat(starts, lengths)
    word_hashes = np.add.reduceat(
        _mix_hash((positions << 8 | data).view(np.uint64)), starts
    )

    classes = _byte_classes()[data]
    shape_features = (
        classes[starts],
        classes[offsets[1:] - 1],
        np.logical_or.reduceat(classes == ord("a"), starts),
        np.log2(lengths),
    )
    shape_hashes = np.zeros(len(words), np.uint64)
    for feature in shape_features:
        shape_hashes = _mix_hash(shape_hashes + feature.astype(np.uint64))
    return _mix_hash(word_hashes), shape_hashes


def _byte_classes() -> np.ndarray:
    """Map lowercase, uppercase, digit and non-ASCII bytes to one class each, leaving the rest."""
    classes = np.minimum(np.arange(256), 128).astype(np.uint8)
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        classes[list(chars.encode())] = ord(chars[0])
    return classes


def _mark_repeated_bigrams(
    word_hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Flag each word that ends a bigram seen earlier in the same text.

    Indicator features carry no counts, so they could not otherwise detect repetitive text.
    """
    previous_hashes = np.where(
        mark_run_starts(text_indices), 0, np.roll(word_hashes, 1)
    )
    bigram_ids = (
        pa.array(_mix_hash(previous_hashes + text_indices) + word_hashes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    # Dictionary encoding assigns IDs in order of first occurrence.
    return ~mark_run_starts(np.maximum.accumulate(bigram_ids))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values + _STEP) * _SCRAMBLE
    return (values ^ (values >> 31)) * _STEP
