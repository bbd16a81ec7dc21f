from __future__ import annotations

import re
import textwrap
from itertools import product
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradelens.llm import queries
from gradelens.llm.license_texts import BASE_PHRASES, TEMPLATES
from gradelens.llm.licenses import LicenseScanner, scan_licenses
from gradelens.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_documents,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, get_single_row

SCANNER = LicenseScanner()


def reference_license_scan(doc_id: int | None, text: str | None) -> dict:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(label, phrase.split()) for label, phrase in BASE_PHRASES]
    matches = [
        (pos, label)
        for label, phrase_words in phrases
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min(matches)[0] if matches else None,
        "last_word": max(matches)[0] if matches else None,
        "base_labels": ",".join(sorted({label for _, label in matches})),
    }


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=15))
def test_matching_statistics_and_end_positions_match_brute_force(templates, text):
    automaton = SuffixAutomaton(templates)
    actual = {
        end: (length, automaton.ends[state])
        for end, state, length in automaton.matching_statistics(text)
    }
    prefixes = {
        (template_index, pos): template[: pos + 1]
        for template_index, template in enumerate(templates)
        for pos in range(len(template))
    }
    for end in range(len(text)):
        suffixes = (text[start : end + 1] for start in range(end + 1))
        longest = next(
            (
                suffix
                for suffix in suffixes
                if any(suffix in template for template in templates)
            ),
            "",
        )
        end_positions = [
            position
            for position, prefix in prefixes.items()
            if prefix.endswith(longest)
        ]
        assert actual.get(end) == ((len(longest), end_positions) if longest else None)


def reference_max_coverage(
    template: str, text: str, min_match: int, max_gap: int
) -> int:
    """Return the most words covered by any chain of maximal matches, by brute force. Each character is one word."""
    matches = []
    for text_pos, template_pos in product(range(len(text)), range(len(template))):
        length = len(commonprefix([text[text_pos:], template[template_pos:]]))
        if length >= min_match and not (
            text_pos
            and template_pos
            and text[text_pos - 1] == template[template_pos - 1]
        ):
            matches.append((length, text_pos + length, template_pos + length))

    def max_extension(prev_text_end: int, prev_template_end: int) -> int:
        candidates = [
            (
                length,
                text_end - prev_text_end,
                template_end - prev_template_end,
                text_end,
                template_end,
            )
            for length, text_end, template_end in matches
        ]
        coverages = (
            min(length, text_delta, template_delta)
            + max_extension(text_end, template_end)
            for length, text_delta, template_delta, text_end, template_end in candidates
            if min(text_delta, template_delta) > 0
            and max(text_delta, template_delta) - length <= max_gap
        )
        return max(coverages, default=0)

    return max(
        (
            length + max_extension(text_end, template_end)
            for length, text_end, template_end in matches
        ),
        default=0,
    )


@settings(deadline=None, max_examples=500)
@given(
    st.text("abc", min_size=3, max_size=10),
    st.text("abcd", max_size=16),
    st.integers(2, 3),
    st.integers(0, 3),
)
def test_score_equals_coverage_of_best_chain(template, text, min_match, max_gap):
    scanner = LicenseScanner(
        [("own", " ".join(template))],
        [],
        min_match,
        max_gap,
        min_covered=1,
        min_coverage=0,
    )
    *_, score, _ = scanner.scan(" ".join(text).encode())
    assert score == reference_max_coverage(template, text, min_match, max_gap) / len(
        template
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "MIT apache license License, general public gnu lesser the under é \n".split(
                " "
            )
        )
    )
)
def test_counts_base_phrases_nested_in_longer_matches(words):
    text = " ".join(words)
    assert (
        list(SCANNER.scan(text.encode())[:5])
        == list(reference_license_scan(None, text).values())[1:]
    )


@pytest.mark.parametrize(
    ("label", "wording"), TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_each_template_is_detected_without_matching_similar_licenses(label, wording):
    text = textwrap.indent(textwrap.fill(wording.upper(), 40), " * ")
    *_, base_labels, labels, score, _ = SCANNER.scan(
        f"{generate_text(1, 20)}\n{text}\n{generate_text(2, 20)}".encode()
    )
    assert (
        set(labels.split(",")) == {label, *filter(None, base_labels.split(","))}
        and score == 1
    )


def test_chains_matches_across_small_edits_but_not_large_gaps(spark):
    mit_template = TEMPLATES[0][1]
    reworded = mit_template.replace("any person", "whoever is now").replace(
        "merge, publish,", ""
    )
    row = get_single_row(
        scan_licenses(
            documents(
                spark,
                [(1, f"{generate_text(1, 100)} {reworded} {generate_text(2, 100)}")],
            )
        )
    )
    [span] = row["spans"]
    assert (row["labels"], span["first_word"], span["last_word"]) == (
        "mit",
        100,
        row["n_words"] - 101,
    )
    assert 0.9 < row["score"] < 1

    fragmented = f" {generate_text(3, 30)} ".join(textwrap.wrap(mit_template, 60))
    assert SCANNER.scan(fragmented.encode())[5:] == ("", 0.0, [])


def test_handles_edge_cases_and_empty_table(spark):
    rows = [
        *make_edge_case_rows(),
        (20, "mit_license émit license"),
        (21, "MIT License " * 5000),
    ]
    expected = [reference_license_scan(*row) for row in rows]
    assert_same_rows(
        scan_licenses(add_conflicting_columns(documents(spark, rows), "n_base")).select(
            *expected[0]
        ),
        expected,
    )
    assert scan_licenses(documents(spark, [])).count() == 0


def test_job_matches_reference(spark):
    actual = queries.license_scan(spark, get_sample_dir()).drop("labels", "score")
    assert_same_rows(
        actual, [reference_license_scan(*row) for row in read_sample_documents()]
    )
