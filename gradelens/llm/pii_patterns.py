"""Regex-based PII detection with validation. Every search is linear in the length of the text."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = f"{string.ascii_letters}{string.digits}._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The dotted parts are optional so that a plain number is consumed in one match instead of being retried at every digit.
_IP_CANDIDATE = re.compile(r"[0-9][0-9]*+(?:(?:\.[0-9]++){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")
_LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A labelled range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not retried."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_CANDIDATE, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(text: str) -> str:
    return _NOT_DIGITS.sub("", text)


def luhn_sum(digits: str) -> int:
    """Return the Luhn sum, which is a multiple of ten for a valid number."""
    return sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLED)))


def is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0")
    return (len(significant_digits), significant_digits) <= (3, "255")


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, scanning backwards from each domain to avoid quadratic rescans of long words without one."""
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(prev_end, text.rfind("@", prev_end, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            prev_end = domain.end()
            yield Span("email", start, prev_end)


def _is_ip(match: str) -> bool:
    return "." in match and all(map(is_octet, match.split(".")))


def _is_card(match: str) -> bool:
    return (
        len(match) >= 14
        and 14 <= len(digits := extract_digits(match)) <= 19
        and luhn_sum(digits) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 10 <= len(extract_digits(match)) <= 15
