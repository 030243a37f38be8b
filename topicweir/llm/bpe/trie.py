"""Encode a batch of words with a single depth-first traversal of their trie.

Removing the last token from a BPE encoding gives the encoding of the remaining prefix. That last
token is the only suffix of the word that BPE would keep separate from the prefix's last token.
Storing one token per trie node therefore encodes every prefix of every word, and each node's
token can be derived from its ancestors. Shared prefixes are computed only once.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Hashable
from functools import partial

import numpy as np
import pyarrow as pa

from topicweir.llm.batches import build_list_array, get_string_buffers
from topicweir.llm.bpe.vocabulary import Vocabulary

# Sentinel for the trie root and for the missing previous token at the start of a word.
_NONE = -1

# The token pair cache is cleared once it exceeds this many entries.
_PAIR_CACHE_SIZE = 500_000


class _Memo(dict):
    """A dictionary that computes and caches values for missing keys."""

    __slots__ = ("_work_out", "endings")

    def __init__(self, compute: Callable):
        self._work_out = compute

    def __missing__(self, key: Hashable) -> object:
        value = self[key] = self._work_out(key)
        return value


class TrieEncoder:
    """BPE encoder that uses an Aho-Corasick automaton to find tokens ending at each trie node."""

    def __init__(self, vocabulary: Vocabulary):
        self._ids = {
            token: i for i, token in enumerate(vocabulary.tokens) if len(token) == 1
        }
        if len(self._ids) < 256:
            raise ValueError("the vocabulary must have a token for every byte")
        self._ranks: dict[tuple[int, int], int] = {}
        # Maps each reachable token to the merge that produces it: (rank, left, right).
        self._origins = dict.fromkeys(self._ids.values(), (_NONE, _NONE, _NONE))
        known_ids = set(self._origins)
        for rank, (left, right, merged) in enumerate(vocabulary.merges):
            if not {left, right} <= known_ids:
                raise ValueError(
                    f"merge {rank} uses a token that no earlier merge makes"
                )
            known_ids.add(merged)
            if (
                left in self._origins
                and right in self._origins
                and self._follows(right, left)
            ):
                self._origins[merged] = (rank, left, right)
                self._ids[vocabulary.tokens[merged]] = merged
            self._ranks.setdefault((left, right), rank)
        self._prefixes = {
            token[:n] for token in self._ids for n in range(len(token) + 1)
        }
        self._may_follow = _Memo(lambda token: _Memo(partial(self._follows, token)))
        self._states = _Memo(self._new_state)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct, non-empty byte strings sorted in ascending order."""
        if sum(map(len, self._may_follow.values())) > _PAIR_CACHE_SIZE:
            for cache in self._may_follow.values():
                cache.clear()
        depths, labels, end_nodes = build_trie(words)
        tokens, backpointers = self._walk(depths, labels)
        return _backtrack_tokens(end_nodes, tokens, backpointers)

    def _walk(
        self, depths: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's last token and a backpointer to the ancestor where it starts."""
        height = int(depths.max(initial=0)) + 1
        # State for the path from the root to the current node, indexed by depth.
        states = [self._states[b""]] * height
        last_tokens = [_NONE] * height
        nodes = [_NONE] * height
        tokens, backpointers = array("i"), array("i")
        for node, (depth, byte) in enumerate(
            zip(memoryview(depths), memoryview(labels))
        ):
            state = states[depth] = states[depth - 1][byte]
            for token, length, may_follow in state.endings:
                if may_follow[last_tokens[depth - length]]:
                    break
            last_tokens[depth], nodes[depth] = token, node
            tokens.append(token)
            backpointers.append(nodes[depth - length])
        return np.array(tokens, np.int32), np.array(backpointers, np.int32)

    def _new_state(self, matched: bytes) -> _Memo:
        """Build the Aho-Corasick state for the longest input suffix that is also a token prefix.

        The state maps each byte to the next state and lists the tokens ending here, longest first.
        """

        def get_next_state(byte: int) -> _Memo:
            candidate = matched + bytes([byte])
            while candidate not in self._prefixes:
                candidate = candidate[1:]
            return self._states[candidate]

        state = _Memo(get_next_state)
        suffixes = (matched[start:] for start in range(len(matched)))
        tokens = (
            (self._ids[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self._ids
        )
        state.endings = [
            (token, length, self._may_follow[token]) for token, length in tokens
        ]
        return state

    def _follows(self, right: int, left: int) -> bool:
        """Check whether BPE encodes the tokens' concatenated bytes as exactly ``[left, right]``.

        Undoes their merges in reverse rank order. The pair is invalid if, at any step, the
        subtokens on either side of the boundary would have merged before the merge just undone.
        """
        rank_limit = math.inf
        while left != _NONE:
            if self._ranks.get((left, right), math.inf) < rank_limit:
                return False
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank or right_rank == _NONE:
                rank_limit, left = left_rank, left_suffix
            else:
                # Ties go to the leftmost merge, so an equal-rank merge across the boundary wins.
                rank_limit, right = right_rank + 1, right_prefix
        return True


def build_trie(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a trie from sorted, distinct words, storing its nodes in depth-first order.

    Each word adds one node per byte after its common prefix with the previous word. Returns the
    node depths, the node byte labels and the end node of each word.
    """
    data, offsets = get_string_buffers(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    positions = np.arange(len(data))
    depths = positions - np.repeat(starts, lengths) + 1
    previous_lengths = np.repeat(np.append(0, lengths)[:-1], lengths)
    is_mismatch = (depths > previous_lengths) | (
        data != data[positions - previous_lengths]
    )
    is_new = (
        np.maximum.accumulate(np.where(is_mismatch, positions, 0)) > positions - depths
    )
    return depths[is_new], data[is_new], np.cumsum(is_new)[offsets[1:] - 1] - 1


def _backtrack_tokens(
    end_nodes: np.ndarray, tokens: np.ndarray, backpointers: np.ndarray
) -> pa.ListArray:
    """Follow each word's backpointers in two passes: one to count its tokens, one to copy them."""

    def iter_steps():
        word_indices = np.arange(len(end_nodes))
        nodes = end_nodes
        while len(nodes):
            yield word_indices, nodes
            nodes = backpointers[nodes]
            word_indices = word_indices[nodes != _NONE]
            nodes = nodes[nodes != _NONE]

    counts = np.zeros(len(end_nodes), np.int64)
    for word_indices, _ in iter_steps():
        counts[word_indices] += 1
    ids = np.empty(counts.sum(), np.int32)
    end_offsets = np.cumsum(counts)
    for step, (word_indices, nodes) in enumerate(iter_steps(), start=1):
        ids[end_offsets[word_indices] - step] = tokens[nodes]
    return build_list_array(ids, counts)
