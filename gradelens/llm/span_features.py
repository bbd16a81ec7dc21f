"""Candidate segment generation and hashed segment-level features for PII detection.

A token is a run of alphanumeric characters or any other single non-whitespace character. Segment aggregates are
computed from prefix sums, so the cost of a feature does not depend on the segment length.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Sequence
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np

from gradelens.llm.hashing import GOLDEN_GAMMA, mix64
from gradelens.llm.pii_patterns import extract_digits, is_octet, luhn_sum
from gradelens.llm.words import bounds_of

N_FEATURES = 2**16
# Maximum number of tokens and of internal whitespace gaps in an entity.
MAX_TOKENS, MAX_GAPS = 20, 8

# Honorifics and street types in English, French, German and Spanish.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Mme", "Mlle", "Herr", "Frau", "Sr", "Sra")
STREET_TYPES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "rue",
    "Straße",
    "Calle",
)
# Every entity must contain an anchor: a digit, an at sign, an obfuscated email marker or an honorific.
ANCHOR_PATTERN = re.compile(
    rf"[0-9@]|[\[(](?:at|AT)[\])]|\b(?:dot (?:com|org|net|edu|gov)|{'|'.join(TITLES)})\b",
    re.ASCII,
)

_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_SHAPES = (
    dict.fromkeys(TITLES, "title")
    | dict.fromkeys(STREET_TYPES, "street")
    | {"at": "at", "AT": "at", "dot": "dot"}
)


class _TokenAttributes(NamedTuple):
    """Attributes of one token, or arrays of them for all tokens.

    `shape` encodes case and length, while `sort` is a coarser token type that only distinguishes letters from digits.
    """

    word: int
    shape: int
    sort: int
    is_line_end: int
    is_alphabetic: int
    is_alphanumeric: int
    may_open: int
    digits: int
    letters: int
    luhn_last: int
    luhn_shifted: int
    octets: int
    dots: int
    at_signs: int
    odd_signs: int
    lower_words: int
    streets: int


class TokenizedLines:
    """The concatenated tokens of a batch of lines. Each line ends with a newline token that no segment includes."""

    def __init__(self, lines: Sequence[str]) -> None:
        text = "\n".join([*lines, ""])
        matches = list(_TOKEN.finditer(text))
        get_attributes = cache(_get_token_attributes)
        starts, ends = np.array([match.span() for match in matches]).T
        self._traits = _TokenAttributes(
            *np.array([get_attributes(match[0]) for match in matches], np.int64).T
        )
        self._totals = _TokenAttributes(*map(bounds_of, self._traits))
        self._spaced = starts > np.append(0, ends[:-1])
        anchors = np.searchsorted(
            ends,
            [match.start() for match in ANCHOR_PATTERN.finditer(text)],
            side="right",
        )
        self._anchors, self._gaps = bounds_of(
            np.bincount(anchors, minlength=len(ends))
        ), bounds_of(self._spaced)

        self.line = self._totals.is_line_end[:-1]
        line_starts = bounds_of([len(line) + 1 for line in lines])[self.line]
        self.starts = starts - line_starts
        self.ends = ends - line_starts
        is_context = (self._traits.is_alphabetic | self._traits.is_line_end) > 0
        self._word_before = np.append(
            -1,
            np.maximum.accumulate(np.where(is_context, np.arange(len(ends)), -1))[:-1],
        )
        self._patterns = [
            _RollingHash(2 * codes + self._spaced)
            for codes in (self._traits.shape, self._traits.sort)
        ]

    def __len__(self) -> int:
        return len(self.line)

    def segments(self, first_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open token ranges of all candidate segments that start at one of `first_tokens`."""
        valid_starts = first_tokens[self._traits.may_open[first_tokens] > 0]
        first = np.repeat(valid_starts, MAX_TOKENS)
        stop = (valid_starts[:, None] + np.arange(1, MAX_TOKENS + 1)).ravel()
        first = first[stop < len(self)]
        stop = stop[stop < len(self)]
        is_candidate = (self.line[first] == self.line[stop]) & (
            self._traits.is_alphanumeric[stop - 1] > 0
        )
        is_candidate &= self._anchors[stop] > self._anchors[first]
        is_candidate &= self._gaps[stop] - self._gaps[first + 1] <= MAX_GAPS
        return first[is_candidate], stop[is_candidate]

    def features(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return hashed feature ids below N_FEATURES, with one row per feature template and one column per segment."""

        def capped_sum(attribute: str, cap: int) -> np.ndarray:
            prefix_sums = getattr(self._totals, attribute)
            return np.minimum(prefix_sums[stop] - prefix_sums[first], cap)

        word = self._traits.word
        shape = self._traits.shape
        token_type = self._traits.sort
        has_space = self._spaced
        last = stop - 1
        after = self._next(stop)
        prev_word = self._word_before[first]
        second = np.minimum(first + 1, last)
        second_last = np.maximum(last - 1, first)
        second_prev_word = np.where(
            self._traits.is_line_end[prev_word], prev_word, self._word_before[prev_word]
        )
        before = first - 2 + self._traits.is_line_end[first - 1]
        n_digits = capped_sum("digits", 24)
        has_letters = capped_sum("letters", 1)
        n_at_signs = capped_sum("at_signs", 2)
        n_gaps = self._gaps[stop] - self._gaps[first + 1]
        shape_hash, type_hash = (
            rolling_hash.of(first + 1, stop) for rolling_hash in self._patterns
        )
        templates = [
            # Pattern and composition of the whole segment.
            (shape[first], shape_hash),
            (token_type[first], type_hash),
            (stop - first, n_gaps),
            (n_digits, has_letters),
            (n_digits, has_letters, self._passes_luhn(first, stop)),
            (capped_sum("octets", 5), capped_sum("dots", 4), stop - first == 7),
            (
                n_at_signs,
                n_gaps > 0,
                capped_sum("odd_signs", 1),
                token_type[second_last],
            ),
            (
                capped_sum("lower_words", 3),
                capped_sum("streets", 1),
                capped_sum("odd_signs", 1),
                shape[first],
            ),
            # Boundary features, including whether the segment starts or ends inside a longer string.
            (shape[first], has_space[second], shape[second]),
            (shape[second_last], has_space[last], shape[last]),
            (token_type[first - 1], has_space[first], shape[first]),
            (shape[last], has_space[stop], shape[stop]),
            (
                has_space[first],
                has_space[first - 1] & (before < first - 1),
                token_type[first - 1],
                token_type[before],
            ),
            (
                has_space[stop],
                has_space[after] & (after > stop),
                token_type[stop],
                token_type[after],
            ),
            (word[first],),
            (word[last],),
            # Preceding context words.
            (word[prev_word],),
            (word[prev_word], token_type[first]),
            (word[second_prev_word],),
        ]
        return np.stack(
            [
                _hash_feature(template_id, values)
                for template_id, values in enumerate(templates)
            ]
        )

    def _next(self, tokens: np.ndarray) -> np.ndarray:
        return tokens + 1 - self._traits.is_line_end[tokens]

    def _passes_luhn(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Check each segment's Luhn checksum.

        A token's contribution depends only on the parity of the number of digits that follow it in the segment.
        """
        parity = self._totals.digits[stop] % 2
        return (
            self._luhn_sums[parity, stop] - self._luhn_sums[parity, first]
        ) % 10 == 0

    @cached_property
    def _luhn_sums(self) -> np.ndarray:
        parity = self._totals.digits[1:] % 2
        attrs = self._traits
        return np.stack(
            [
                bounds_of(np.where(parity == end, attrs.luhn_last, attrs.luhn_shifted))
                for end in (0, 1)
            ]
        )


class _RollingHash:
    """A polynomial hash, modulo 2**64, of any range of a sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._undo = np.append(np.uint64(1), np.full(len(symbols), inverse).cumprod())
        terms = (
            mix64(symbols.astype(np.uint64))
            * np.full(len(symbols), GOLDEN_GAMMA).cumprod()
        )
        self._sums = np.append(np.uint64(0), terms.cumsum())

    def of(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self._sums[stop] - self._sums[first]) * self._undo[first]


def _hash_feature(template_id: int, values: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(values[0]), template_id + 1, np.uint64)
    for value in values:
        hashes = hashes * GOLDEN_GAMMA + value.astype(np.uint64)
    return (mix64(hashes) % N_FEATURES).astype(np.intp)


def _get_token_attributes(token: str) -> _TokenAttributes:
    digits = extract_digits(token)
    is_number = token.isascii() and token.isdigit()
    if is_number:
        token_type, shape = "9", f"9*{min(len(token), 20)}"
    elif token.isalpha():
        token_type, shape = "a", _SHAPES.get(token) or (
            "a" if token.islower() else "A" if token.isupper() else "Aa"
        )
    elif token.isalnum():
        is_hexadecimal = len(token) > 8 and not token.strip(string.hexdigits)
        token_type, shape = (
            "a9",
            f"a9*{min(len(token), 64).bit_length()} {is_hexadecimal} {token.isupper()}",
        )
    else:
        token_type = shape = token
    return _TokenAttributes(
        *(
            zlib.crc32(value.encode(errors="replace"))
            for value in (token.lower(), shape, token_type)
        ),
        is_line_end=token == "\n",
        is_alphabetic=token.isalpha(),
        is_alphanumeric=token.isalnum(),
        may_open=token.isalnum() or token in "+(",
        digits=len(digits),
        letters=token.isalnum() and not is_number,
        luhn_last=luhn_sum(digits),
        luhn_shifted=luhn_sum(f"{digits}0"),
        octets=is_number and is_octet(token),
        dots=token == ".",
        at_signs=token == "@",
        odd_signs=not (token.isalnum() or token in "._-+@"),
        lower_words=shape == "a",
        streets=shape == "street",
    )
