"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradelens.llm import queries
from gradelens.llm.pii import (
    PII_KINDS,
    detect_pii,
    train_pii_model,
    mask_pii,
    detect_pii_spans,
)
from gradelens.llm.pii_examples import (
    EXAMPLE_SCHEMA,
    example,
    generate_synthetic_examples,
)
from gradelens.llm.pii_patterns import find_pattern_spans
from gradelens.llm.semi_markov import (
    OUTSIDE_LABEL,
    Entity,
    SemiMarkovCRF,
    viterbi_decode,
    compute_marginals,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_documents,
    add_conflicting_columns,
)
from tests.support.frames import create_df, to_records


def digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 14 <= len(digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 10 <= len(digits(text)) <= 15),
}
TEXT_FRAGMENTS = [
    *"a.@-+ (é\n01",
    "b.c",
    "@d.e",
    "1.2.",
    "0255",
    "256",
    "4111 1111",
    "+1555",
]


def reference_pii_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def enumerate_segmentations(
    start: int, end: int, entities: list[Entity]
) -> list[list[Entity]]:
    if start == end:
        return [[]]
    candidates = [
        Entity(start, start + 1, OUTSIDE_LABEL, 0.0),
        *(entity for entity in entities if entity.first == start),
    ]
    return [
        [segment, *rest]
        for segment in candidates
        for rest in enumerate_segmentations(segment.stop, end, entities)
    ]


@pytest.fixture(scope="module")
def field(spark) -> SemiMarkovCRF:
    return train_pii_model(
        generate_synthetic_examples(documents(spark, read_sample_documents()))
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25))
def test_linear_time_pattern_search_matches_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    line_ids = np.repeat([0, 1], [6, 3])
    segments = [(0, 1), (0, 3), (1, 3), (1, 4), (3, 4), (3, 5), (6, 7), (6, 8), (7, 8)]
    scores = rng.normal(-1, 2, (len(segments), 2))
    transitions = rng.normal(size=(3, 3))
    transitions[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    entities = [
        Entity(*segments[row], label, score)
        for (row, label), score in np.ndenumerate(scores)
    ]
    segment_marginals = np.zeros_like(scores)
    transition_marginals = np.zeros_like(transitions)
    for start, end in pairwise([0, 6, 9]):
        paths = enumerate_segmentations(start, end, entities)
        transition_indices = [
            tuple(zip(*pairwise([OUTSIDE_LABEL, *(segment.label for segment in path)])))
            for path in paths
        ]
        path_scores = np.array(
            [
                sum(segment.score for segment in path) + transitions[indices].sum()
                for path, indices in zip(paths, transition_indices)
            ]
        )
        for path, indices, probability in zip(
            paths, transition_indices, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            np.add.at(transition_marginals, indices, probability)
            for segment in (
                segment for segment in path if segment.label != OUTSIDE_LABEL
            ):
                segment_marginals[
                    segments.index(segment[:2]), segment.label
                ] += probability
        min_scores = SemiMarkovCRF(scores, transitions).least_scores()
        candidates = [
            entity
            for entity in entities
            if start <= entity.first < end and entity.score > min_scores[entity.label]
        ]
        assert viterbi_decode(candidates, transitions) == [
            segment
            for segment in paths[path_scores.argmax()]
            if segment.label != OUTSIDE_LABEL
        ]
    actual = compute_marginals(line_ids, *np.array(segments).T, scores, transitions)
    assert actual == (
        pytest.approx(segment_marginals),
        pytest.approx(transition_marginals),
    )


def test_detects_held_out_entities_with_exact_boundaries_and_kinds(field):
    words = "When the committee met again, nobody had read the minutes. It rained all week and we stayed inside".split()
    examples = [example(Random(seed), words) for seed in range(1500)]
    detected = detect_pii_spans([record["text"] for record in examples], field)
    true_spans = {
        (row, *span.values())
        for row, record in enumerate(examples)
        for span in record["spans"]
    }
    pattern_spans = {
        (row, *span)
        for row, spans in enumerate(detected)
        for *span, by_pattern in spans
        if by_pattern
    }
    model_spans = {
        (row, *span)
        for row, spans in enumerate(detected)
        for *span, by_pattern in spans
        if not by_pattern
    }
    assert {kind for _, kind, _, _ in model_spans} >= set(PII_KINDS) - {"card"}
    assert len(model_spans & true_spans) >= 0.95 * max(
        len(model_spans), len(true_spans - pattern_spans)
    )


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        (
            "Ask Dr. Ada Example or ring (202) 555-0143.",
            [("name", "Dr. Ada Example"), ("phone", "(202) 555-0143")],
        ),
        (
            "😀 reach me: ada [at] example [dot] org, thanks",
            [("email", "ada [at] example [dot] org")],
        ),
        (
            "first\nshe moved to 12 Sample Road last May\nher SSN is 000-12-3456",
            [("address", "12 Sample Road"), ("national_id", "000-12-3456")],
        ),
        (
            f"password = '{'0a1b2c3d' * 4}' since commit {'4e5f6a7b' * 5}",
            [("secret", "0a1b2c3d" * 4)],
        ),
        (
            "use 4111 1111 1111 1111, not 4111 1111 1111 1112",
            [("card", "4111 1111 1111 1111"), ("account", "4111 1111 1111 1112")],
        ),
        (
            "On 2021-03-04 at 10:30, version 2.0 cost $1,299.00 (see pp. 101-117), up 12.5% since 1998.",
            [],
        ),
    ],
)
def test_detects_expected_spans_in_handwritten_sentences(field, text, wanted):
    assert [
        (kind, text[start:end])
        for kind, start, end, _ in detect_pii_spans([text], field)[0]
    ] == wanted


def test_batch_detection_matches_single_text_detection(field):
    texts = [example(Random(seed), ["a", "Word."])["text"] for seed in range(200)]
    assert detect_pii_spans(texts, field) == [
        detect_pii_spans([text], field)[0] for text in texts
    ]


def test_masks_edge_case_and_very_long_rows_and_preserves_other_columns(spark, field):
    long_words = f"{'x' * 300_000} {'7' * 300_000} {'@' * 50_000}"
    masked_by_text = {
        "from a@b.cc and 10.0.0.1@c.de\n": "from [EMAIL] and [EMAIL]\n",
        "well, call 202-555-0143 and " * 3000: "well, call [PHONE] and " * 3000,
        f"{long_words} a@b.cc": f"{long_words} [EMAIL]",
    }
    rows = [
        *make_edge_case_rows()[:6],
        (None, None),
        (6, "again"),
        (6, "again"),
        *enumerate(masked_by_text, 100),
    ]
    result = to_records(
        mask_pii(
            detect_pii(add_conflicting_columns(documents(spark, rows), "SPANS"), field)
        )
    )
    assert [(row["doc_id"], row["text"]) for row in result] == [
        (doc_id, masked_by_text.get(text, text)) for doc_id, text in rows
    ]
    assert result[0]["spans"] == [] and {
        row[name] for row in result for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}


def test_falls_back_to_patterns_without_valid_training_examples(spark):
    invalid_examples = [
        (None, None),
        ("no anchor", [None, {"kind": "planet", "start": None, "end": 2}]),
    ]
    for rows in ([], invalid_examples):
        untrained_model = train_pii_model(
            create_df(spark, EXAMPLE_SCHEMA, rows), rounds=1
        )
        assert detect_pii_spans(["Dr. Ada, a@b.cc"], untrained_model) == [
            [("email", 9, 15, True)]
        ]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        detect_pii(
            docs, train_pii_model(generate_synthetic_examples(docs, 50), rounds=1)
        ).collect()
        == []
    )


def test_personal_data_job_reports_every_pattern_span_and_ignores_plain_prose(spark):
    results_by_id = {
        row["doc_id"]: row
        for row in to_records(queries.personal_data(spark, get_sample_dir()))
    }
    assert len(results_by_id) == len(read_sample_documents())
    for doc_id, text in read_sample_documents():
        row, pattern_spans = results_by_id[doc_id], sorted(
            reference_pii_spans(text), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row["spans"].split(",")) and (
            digits(text) or not row["spans"]
        )
        secret_spans = {
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'token = "(\w{40})"', text)
        }
        assert secret_spans <= set(row["spans"].split(","))
