"""Match a weighted lexicon against texts that may use obfuscated spelling."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Maps lowercase Cyrillic and Greek letters to the Latin letter that they, or their uppercase forms, resemble.
_HOMOGLYPHS = dict(zip("авеѕіјкмнорстухԁԛԝ", "abesijkmhopctyxdqw")) | dict(
    zip("αβεηικμνορτυχ", "abenikmvoptux")
)
# Uppercase Greek letters that resemble a different Latin letter than their lowercase forms do.
_HOMOGLYPHS |= dict(zip("ΖΗΝΥ", "zhny"))
# Leetspeak digits and symbols that substitute for letters.
_LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_LEET_SYMBOL_TABLE = str.maketrans({"!": "i", "$": "s", "@": "a"})

_IN_WORD_SYMBOL_RE = re.compile(r"[!$@](?=[!$@]?[^\W_])")
_NON_LATIN_RE = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_ASCII_NORMALIZATION_TABLE = bytes.maketrans(
    "".join(_LEET_DIGITS).encode() + _SEPARATORS,
    "".join(_LEET_DIGITS.values()).encode() + b" " * len(_SEPARATORS),
)


def normalize_and_tokenize(text: bytes) -> list[str]:
    """Split a text into lowercase words, replacing homoglyphs and leetspeak with the corresponding Latin letters.

    Invisible characters are dropped and punctuation separates words. Accents are kept because they distinguish words.
    """
    normalized = unicodedata.normalize("NFKC", text.decode(errors="replace"))
    if not normalized.isascii():
        normalized = _NON_LATIN_RE.sub(_normalize_character, normalized)
    normalized = _IN_WORD_SYMBOL_RE.sub(
        lambda match: match[0].translate(_LEET_SYMBOL_TABLE), normalized.lower()
    )
    return normalized.encode().translate(_ASCII_NORMALIZATION_TABLE).decode().split()


class Lexicon:
    """Weighted words, phrases and stems (`idiot*`) compiled into one Aho-Corasick automaton.

    `exceptions` is an allowlist of harmless phrases; matches inside them are ignored. Terms are normalized in the same
    way as texts.
    """

    def __init__(
        self, weights: Mapping[str, float], exceptions: Iterable[str] = ()
    ) -> None:
        self.weights = dict(weights)
        self._automaton = ahocorasick.Automaton()
        term_patterns = [
            (_term_to_pattern(term), term)
            for term in sorted(weights, key=lambda term: (weights[term], term))
        ]
        for pattern, term in [
            *term_patterns,
            *((_term_to_pattern(phrase), None) for phrase in exceptions),
        ]:
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> list[list[str]]:
        """Return the matched terms, grouped by the word at which they start."""
        if not len(self._automaton):
            return []
        hits = [
            (end - length, end, term)
            for end, (length, term) in self._automaton.iter(f" {' '.join(words)} ")
        ]
        terms_by_start: dict[int, list[str]] = {}
        exception_end = -1
        for start, end, term in sorted(
            hits, key=lambda hit: (hit[0], hit[2] is not None)
        ):
            if term is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                terms_by_start.setdefault(start, []).append(term)
        return list(terms_by_start.values())


def _normalize_character(match: re.Match[str]) -> str:
    character = match[0]
    category = unicodedata.category(match[0])
    if category == "Cf":
        return ""
    if category[0] not in "LMN":
        return " "
    return _HOMOGLYPHS.get(character) or _HOMOGLYPHS.get(character.lower(), character)


def _term_to_pattern(term: str) -> str:
    """Normalize a term and pad it with spaces to mark word boundaries. Stems omit the trailing space to match as prefixes."""
    return f" {' '.join(normalize_and_tokenize(term.encode()))}{'' if term.endswith('*') else ' '}"
