r"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

After special tokens are extracted, words are the matches of this pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A word boundary depends only on the neighbouring characters, so all boundaries are found with
vectorized array operations, without creating a Python object per word.
"""

from __future__ import annotations

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from topicweir.llm.batches import (
    from_string_buffers,
    build_list_array,
    get_string_buffers,
    mark_run_starts,
)

# Contraction suffixes that form a single word with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)


class WordSplitter:
    """Splits texts into words, caching the class of each character seen."""

    def __init__(self, special_tokens: Collection[bytes]):
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        self._classify(np.arange(128))

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words and special tokens, as bytes that concatenate to the input."""
        data, offsets = get_string_buffers(texts)
        special_spans = self._special_spans(texts, data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[
            [pos for span in special_spans for pos in span]
        ] = True

        classes = self._byte_classes(data)
        is_space = classes == _SPACE
        is_start = is_boundary.copy()
        is_start[:-1] |= mark_run_starts(classes)
        # Split off the last whitespace character before a word. A plain space prefixes the word.
        last_space = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        is_start[last_space[data[last_space] == ord(" ")] + 1] = False
        while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation
        is_start[last_space] = True

        _join_contractions(data, is_start, is_boundary)
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        starts = np.flatnonzero(is_start)
        return build_list_array(
            from_string_buffers(data, starts), np.diff(np.searchsorted(starts, offsets))
        )

    def _special_spans(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not self._specials:
            return []
        pattern = re.compile(b"|".join(map(re.escape, self._specials)))
        matching_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.pattern.decode())
        )
        return [
            match.span()
            for row in matching_rows.to_pylist()
            for match in pattern.finditer(data.data, offsets[row], offsets[row + 1])
        ]

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._classes[data]
        is_multibyte = data >= 0x80
        code_points = np.frombuffer(
            data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[is_multibyte] = np.repeat(
            self._classify(code_points),
            2 + (code_points > 0x7FF) + (code_points > 0xFFFF),
        )
        return classes

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points using ``tokenizers``, since classes vary by Unicode version."""
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {"a": _LETTER, "0": _NUMBER, "!": _OTHER}
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNKNOWN]
        ).tolist():
            matches = (
                kind
                for char, kind in probes.items()
                if len(split(char + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes[code_points]


def _join_contractions(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
