"""Extract candidate identifiers and their context patterns from text."""

from __future__ import annotations

import re
from collections.abc import Iterator

from xxhash import xxh3_128_digest

from topicweir.llm.privacy.rules import may_contain_identifier, find_rule_spans

MENTION_FIELDS = (
    "start: int, end: int, seed_kind: string, instance: binary, patterns: array<string>"
)

# A quoted string of 32 or more hexadecimal digits, a common format for access tokens.
_SECRET = re.compile(r"""["']([0-9a-f]{32,}+)["']""")

# A token with a digit or an at sign. It may span internal punctuation and multiple digit groups.
_CANDIDATE = re.compile(
    r"(?<![\w.%+-])[A-Za-z_.%+-]*+[0-9@]"
    r"(?:[\w@]|[.%+/-](?=\w)|(?<=[0-9])[ ()]{1,2}(?=[0-9]))*+"
)
_MIN_CANDIDATE_LENGTH = 6

# One or two words, each with its leading punctuation.
_NEXT_WORDS = re.compile(r"(\W*+\w++)(\W*+\w++)?")
_CONTEXT_CHARS = 80


def find_mentions(text: str) -> Iterator[tuple[int, int, str | None, bytes, list[str]]]:
    """Yield the text's seed and candidate mentions as tuples matching ``MENTION_FIELDS``.

    Seeds are rule matches and secrets in their most common format. ``instance`` is a digest of
    the identifier.
    """
    if not may_contain_identifier(text):
        return
    spans = find_rule_spans(text) + [
        ("secret", *match.span(1)) for match in _SECRET.finditer(text)
    ]
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        if (
            len(match[0]) >= _MIN_CANDIDATE_LENGTH
            and seed_mask.find(1, *match.span()) < 0
        ):
            spans.append((None, *match.span()))
    for kind, start, end in spans:
        instance = xxh3_128_digest(text[start:end].encode())
        yield start, end, kind, instance, _extract_context_patterns(text, start, end)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a span's patterns: one word before, two before, one on each side, and two after."""
    before = [
        part[::-1]
        for part in _normalize_context(
            text[max(0, start - _CONTEXT_CHARS) : start][::-1]
        )
    ]
    after = _normalize_context(text[end : end + _CONTEXT_CHARS])
    contexts = [*((left, "") for left in before), *zip(before[:1], after)]
    contexts += [("", right) for right in after[1:]]
    return [f"{left}<_>{right}" for left, right in contexts]


def _normalize_context(context: str) -> list[str]:
    """Return the one- and two-word prefixes, lowercased and with digits replaced by 0."""
    normalized = re.sub(r"\s+", " ", re.sub(r"[0-9]", "0", context.lower()))
    match = _NEXT_WORDS.match(normalized)
    return [normalized[: match.end(n)] for n in (1, 2) if match[n]] if match else []
