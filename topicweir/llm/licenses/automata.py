"""Compile licence templates into word-level automata.

Templates use the markup of the SPDX License List. Text between ``<<beginOptional>>`` and
``<<endOptional>>`` may be omitted. ``<<var;name="holder";match=".{1,80}">>`` matches any words
within that character range, and ``<<var;name="verb";match="is|are">>`` matches one of the choices.
All other text is required. Matching ignores case, punctuation and layout.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import zip_longest

_MARKUP = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_MATCH = re.compile(r';\s*match="(.*?)"', re.DOTALL)
_ANY_TEXT = re.compile(r"\.\{(\d+),(\d*)\}")
_CHOICES = re.compile(r"[\w\s|.'/-]*")

# Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# Active NFA threads: (state, characters consumed by a wildcard) -> index of the match's first word.
_Threads = dict[tuple[int, int], int]


def tokenize_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters only."""
    return text.lower().translate(_TO_SPACES).split()


class TemplateAutomaton:
    """A nondeterministic finite automaton (NFA) that accepts word sequences matching a template.

    ``required`` holds the words that every match must contain.
    """

    def __init__(self, template: str):
        self.required: set[bytes] = set()
        # Word transitions and epsilon transitions, indexed by state.
        self._moves: list[dict[bytes, int]] = []
        self._skips: list[list[int]] = []
        # Wildcard states, mapped to (min characters, max characters, next state).
        self._gaps: dict[int, tuple[int, float, int]] = {}

        state, optional_stack = self._new_state(), []
        parts = _MARKUP.split(template)
        for text, tag, attributes in zip_longest(parts[::3], parts[1::3], parts[2::3]):
            state = self._add_words(state, text)
            if not optional_stack:
                self.required.update(tokenize_words(text.encode()))
            if tag == "beginOptional":
                optional_stack.append(state)
                state = self._new_state(state)
            elif tag == "endOptional":
                if not optional_stack:
                    raise ValueError("an optional region ends that never began")
                state = self._new_state(state, optional_stack.pop())
            elif tag == "var":
                state = self._add_variable(state, attributes)
        if optional_stack or not self.required:
            raise ValueError(
                "a template needs mandatory words, and must end its optional regions"
            )
        self._final = state
        start_states = [start for start, _ in self._closure({(0, 0): 0})]
        self._first_words = {
            word for start in start_states for word in self._moves[start]
        }
        self._starts_with_gap = any(start in self._gaps for start in start_states)

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """Yield ``(start, end)`` word spans, with the earliest start for each exclusive end.

        All paths through the NFA are simulated together, so each word is read once.
        """
        threads: _Threads = {}
        for position, word in enumerate(words):
            if self._starts_with_gap or word in self._first_words:
                threads = self._closure({**threads, (0, 0): position})
            if threads:
                threads = self._closure(self._step(threads, word))
                if (self._final, 0) in threads:
                    yield threads[self._final, 0], position + 1

    def _step(self, threads: _Threads, word: bytes) -> _Threads:
        next_threads: _Threads = {}
        for (state, n_chars), start in threads.items():
            if word in self._moves[state]:
                _add_thread(next_threads, (self._moves[state][word], 0), start)
            elif state in self._gaps:
                min_chars, max_chars, _ = self._gaps[state]
                n_chars += len(word.decode()) + (n_chars > 0)
                if n_chars <= max_chars:
                    # Without an upper bound, all lengths at or above the minimum are equivalent.
                    _add_thread(
                        next_threads,
                        (
                            state,
                            (
                                min(n_chars, min_chars)
                                if max_chars == math.inf
                                else n_chars
                            ),
                        ),
                        start,
                    )
        return next_threads

    def _closure(self, threads: _Threads) -> _Threads:
        pending = list(threads)
        while pending:
            state, n_chars = thread = pending.pop()
            min_chars, _, next_state = self._gaps.get(state, (math.inf, 0, 0))
            for target in [next_state] if n_chars >= min_chars else self._skips[state]:
                if _add_thread(threads, (target, 0), threads[thread]):
                    pending.append((target, 0))
        return threads

    def _new_state(self, *predecessors: int) -> int:
        self._moves.append({})
        self._skips.append([])
        for state in predecessors:
            self._skips[state].append(len(self._moves) - 1)
        return len(self._moves) - 1

    def _add_words(self, state: int, text: str) -> int:
        for word in tokenize_words(text.encode()):
            self._moves[state][word] = self._new_state()
            state = self._moves[state][word]
        return state

    def _add_variable(self, state: int, attributes: str) -> int:
        match_attr = _MATCH.search(attributes)
        pattern = match_attr[1] if match_attr else ""
        if bounds := _ANY_TEXT.fullmatch(
            {".*": ".{0,}", ".+": ".{1,}"}.get(pattern, pattern)
        ):
            wildcard_state = self._new_state(state)
            next_state = self._new_state()
            self._gaps[wildcard_state] = (
                int(bounds[1]),
                float(bounds[2] or math.inf),
                next_state,
            )
            return next_state
        if not (pattern and _CHOICES.fullmatch(pattern)):
            raise ValueError(
                f"a variable must match any text or a list of choices: {attributes}"
            )
        end_states = [
            self._add_words(self._new_state(state), choice)
            for choice in pattern.split("|")
        ]
        return self._new_state(*end_states)


def _add_thread(threads: _Threads, thread: tuple[int, int], start: int) -> bool:
    """Add or update a thread, keeping its earliest start. Return whether ``threads`` changed."""
    is_earlier = start < threads.get(thread, math.inf)
    if is_earlier:
        threads[thread] = start
    return is_earlier
