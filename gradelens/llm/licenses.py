"""Detect license notices in texts, even when they are rewrapped, commented out or partly reworded."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gradelens.llm.documents import with_text_analysis
from gradelens.llm.license_texts import BASE_PHRASES, TEMPLATES
from gradelens.llm.suffix_automaton import SuffixAutomaton

LabelledTexts = Sequence[tuple[str, str]]

_SCHEMA = """n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string,
    score double, spans array<struct<label: string, first_word: bigint, last_word: bigint, coverage: double>>"""
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_SEPARATOR_TO_SPACE_TABLE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


class _MatchChain(NamedTuple):
    """A sequence of matches that occur in the same order in the text and a template, covering `covered` words of each."""

    covered: int
    first_word: int
    last_word: int
    last_in_template: int


class _LicenseSpan(NamedTuple):
    label: str
    first_word: int
    last_word: int
    coverage: float


class LicenseScanner:
    """Detect licenses by chaining exact word matches against templates.

    Matches of at least `min_match` words, or of a whole template, are chained across gaps of up to `max_gap` words.
    A chain is reported with its template's label if it covers the whole template, or at least `min_covered` words and
    a `min_coverage` fraction of it. When chains overlap, as happens with related licenses, the one covering the most
    words is kept.
    """

    def __init__(
        self,
        templates: LabelledTexts = TEMPLATES,
        base_phrases: LabelledTexts = BASE_PHRASES,
        min_match: int = 3,
        max_gap: int = 12,
        min_covered: int = 10,
        min_coverage: float = 0.35,
    ) -> None:
        tokenized_templates = [
            _words(text.encode()) for _, text in (*base_phrases, *templates)
        ]
        self._labels = [label for label, _ in (*base_phrases, *templates)]
        self._sizes = [len(words) for words in tokenized_templates]
        self._base_count = len(base_phrases)
        self._automaton = SuffixAutomaton(tokenized_templates)
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_covered = min_covered
        self._min_coverage = min_coverage

    def scan(self, text: bytes) -> tuple:
        words = _words(text)
        base_spans, candidate_spans = [], []
        for template_id, matches in self._matches(words).items():
            label, size = self._labels[template_id], self._sizes[template_id]
            if template_id < self._base_count:
                base_spans += [
                    _LicenseSpan(label, match.first_word, match.last_word, 1.0)
                    for match in matches
                    if match.covered == size
                ]
                continue
            required_words = min(
                size, max(self._min_covered, self._min_coverage * size)
            )
            for covered, first, last, _ in self._chains(matches):
                if covered >= required_words:
                    candidate_spans.append(
                        (covered, _LicenseSpan(label, first, last, covered / size))
                    )

        spans = sorted(
            [*base_spans, *_remove_overlapping_spans(candidate_spans, len(words))],
            key=lambda span: span[1:],
        )
        base_starts = [span.first_word for span in base_spans]
        base_stats = (
            len(base_spans),
            min(base_starts, default=None),
            max(base_starts, default=None),
            _join_labels(base_spans),
        )
        return (
            len(words),
            *base_stats,
            _join_labels(spans),
            max((span.coverage for span in spans), default=0.0),
            spans,
        )

    def _matches(self, words: list[bytes]) -> dict[int, list[_MatchChain]]:
        """Return each template's maximal exact matches that meet the minimum length, sorted by end position."""
        automaton = self._automaton
        min_length = min([self._min_match, *filter(None, self._sizes)])
        longest_by_start: dict[tuple[int, int, int], _MatchChain] = {}
        for position, state, length in automaton.matching_statistics(words):
            seen_ends: Sequence[tuple[int, int]] = ()
            while length >= min_length:
                for template_id, end in set(automaton.ends[state]).difference(
                    seen_ends
                ):
                    if length >= min(self._min_match, self._sizes[template_id]):
                        start = position - length + 1
                        longest_by_start[template_id, start, end - length] = (
                            _MatchChain(length, start, position, end)
                        )
                seen_ends = automaton.ends[state]
                state = automaton.link[state]
                length = automaton.longest[state]

        matches = defaultdict(list)
        for (template_id, _, _), match in sorted(
            longest_by_start.items(), key=lambda item: (item[1].last_word, item[0])
        ):
            matches[template_id].append(match)
        return matches

    def _chains(self, matches: list[_MatchChain]) -> list[_MatchChain]:
        """Return the best chain ending at each match. Words shared by overlapping matches are counted once."""
        chains: list[_MatchChain] = []
        for match in matches:
            best = match
            for prev_chain in reversed(chains):
                text_distance = match.last_word - prev_chain.last_word
                template_distance = match.last_in_template - prev_chain.last_in_template
                if text_distance - match.covered > self._max_gap:
                    break
                added_words = min(match.covered, text_distance, template_distance)
                if (
                    added_words > 0
                    and template_distance - match.covered <= self._max_gap
                ):
                    best = max(
                        best,
                        match._replace(
                            covered=prev_chain.covered + added_words,
                            first_word=prev_chain.first_word,
                        ),
                    )
            chains.append(best)
        return chains


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add columns describing the licenses found in each text, in one pass over its words and without a shuffle.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, and are indexed from 0.
    `n_base` counts base phrase occurrences, `first_word` and `last_word` are the start positions of the first and last
    occurrence, and `base_labels` lists their labels. `spans` contains both base phrase and template matches, `labels`
    lists all their labels, and `score` is the highest coverage of any span. If nothing matches, as for an empty or
    null text, the labels are empty, both positions are null and the score is 0.
    """
    return with_text_analysis(docs, (scanner or LicenseScanner()).scan, _SCHEMA)


def _words(text: bytes) -> list[bytes]:
    return text.lower().translate(_SEPARATOR_TO_SPACE_TABLE).split()


def _remove_overlapping_spans(
    spans: list[tuple[int, _LicenseSpan]], n_words: int
) -> Iterator[_LicenseSpan]:
    covered_mask = bytearray(n_words)
    for _, span in sorted(
        spans, key=lambda item: (-item[0], -item[1].coverage, item[1])
    ):
        if covered_mask.find(1, span.first_word, span.last_word + 1) < 0:
            covered_mask[span.first_word : span.last_word + 1] = b"\1" * (
                span.last_word + 1 - span.first_word
            )
            yield span


def _join_labels(spans: list[_LicenseSpan]) -> str:
    return ",".join(sorted({span.label for span in spans}))
