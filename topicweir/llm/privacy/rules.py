"""Rule-based detection of PII by format alone. All searches run in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# (kind, start, end), with offsets in code points and the end exclusive.
Span = tuple[str, int, int]

# The kinds that have a rule, in span output order.
RULE_KINDS = ("email", "ip", "card", "phone")

# Characters allowed in an email's local part, and patterns for its domain and the other kinds.
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_IDENTIFIER_PREFILTER = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]")


def may_contain_identifier(text: str) -> bool:
    """Check for a digit or an at sign, which every identifier has and most prose lacks."""
    return _IDENTIFIER_PREFILTER.search(text) is not None


def find_rule_spans(text: str) -> list[Span]:
    """Return the valid leftmost, non-overlapping matches of each kind, sorted by kind and start.

    A match that fails validation is dropped entirely. Spans of different kinds may overlap.
    """
    if not may_contain_identifier(text):
        return []
    spans = list(_find_emails(text))
    rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in rules:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward search is quadratic on long words."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_LOCAL_PART)
        )
        lower_bound = domain.start()
        if start < domain.start():
            yield "email", start, domain.end()
            lower_bound = domain.end()


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = _NOT_DIGIT.sub("", match)
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match)) <= 15
