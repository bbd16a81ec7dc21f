"""Tests for toxicity scoring. All insults and obfuscated spellings are synthetic."""

from __future__ import annotations

import math
import random
import zlib
from fnmatch import fnmatchcase

import pandas as pd
import pytest

from gradelens.llm import queries
from gradelens.llm.lexicon import Lexicon, normalize_and_tokenize
from gradelens.llm.toxicity import (
    ALLOWED_PHRASES,
    SEED_TERMS,
    ToxicityModel,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support.frames import assert_same_rows, create_df

LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOT!! Idiots.", ["idiot*", "idiot*"]),
        ("1d10t, id!ot, $tupid, 5tup1d$$$", ["idiot*", "idiot*", "stupid", "stupid"]),
        ("mоrοn “ｓｃｕｍ” sc\u200bum", ["moron*", "scum", "scum"]),
        (
            "MORO\u039d UGL\u03a5 TRAS\u0397 S\u0421U\u041c",
            ["moron*", "ugly", "trash", "scum"],
        ),
        ("go\nto   HELL", ["go to hell"]),
        ("oxymoron scumble Scunthorpe go to hello", []),
        ("the trash can, soap scum and an idiot-proof garbage collector", []),
        ("trash can trash", ["trash"]),
    ],
)
def test_lexicon_matches_obfuscated_terms_but_not_substrings_or_allowed_phrases(
    text, terms
):
    assert Lexicon(SEED_TERMS, ALLOWED_PHRASES).find(
        normalize_and_tokenize(text.encode())
    ) == [[term] for term in terms]


def test_scores_edge_case_rows_by_seed_term_density_without_labels(spark):
    insults = "stupid idiot, worthless 1oser"
    rows = [
        *make_edge_case_rows(),
        (100, f"{insults} {generate_text(1, 30)}"),
        (101, f"{generate_text(1, 5000)} {insults}"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "score")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, []))
    ).collect()
    *clean_scores, dense_score, sparse_score = [row.score for row in scored]
    assert (
        len(set(clean_scores)) == 1
        and 0 < clean_scores[0] < sparse_score < 0.1
        and 0.7 < dense_score <= 1
    )
    assert [row.doc_id for row in scored if row.predicted] == [100] and len(
        scored[-1].terms
    ) == 4


def test_learns_terms_of_another_language_from_labels(spark):
    rng = random.Random(0)

    def make_text(doc_id: int) -> str:
        slurs = [
            f"grolk{rng.choice('abcdefgh')}{rng.choice('nmpr')}"
            for _ in range(3 * (doc_id % 8 == 0))
        ]
        return " ".join([generate_text(doc_id, rng.randrange(20, 200)), *slurs])

    docs = documents(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(100, 700)),
            *make_edge_case_rows(),
        ],
    )
    labels = create_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in (1, 2, 7, *range(100, 400))],
    )
    scored = (
        score_toxicity(docs, train_toxicity_model(docs, labels))
        .where("doc_id BETWEEN 400 AND 700")
        .collect()
    )
    assert [row.doc_id for row in scored if row.predicted] == list(range(400, 700, 8))


def test_scores_match_brute_force_term_search(spark):
    def find_spans(words: list[str], term: str) -> list[range]:
        *head, last = term.split()
        return [
            range(end - len(head), end + 1)
            for end, word in enumerate(words)
            if end >= len(head)
            and words[end - len(head) : end] == head
            and fnmatchcase(word, last)
        ]

    def reference_score(words: list[str]) -> float:
        allowed_spans = [
            set(span)
            for phrase in ALLOWED_PHRASES
            for span in find_spans(words, phrase)
        ]
        weights = {}
        for term, weight in SEED_TERMS.items():
            for span in find_spans(words, term):
                if not any(set(span) <= allowed_span for allowed_span in allowed_spans):
                    weights[span.start] = max(weight, weights.get(span.start, 0))
        return 1 / (
            1
            + math.exp(
                5 - 10 * math.log1p(100 * sum(weights.values()) / (len(words) + 200))
            )
        )

    rng = random.Random(1)
    fragments = [
        *SEED_TERMS,
        *ALLOWED_PHRASES,
        *"can proof go to hello oxymoron shut".split(),
        *["and so on"] * 30,
    ]
    texts = [
        " ".join(rng.choices(fragments, k=rng.randrange(12))).replace(
            "*", rng.choice(["", "s"])
        )
        for _ in range(300)
    ]
    scored = score_toxicity(
        documents(spark, list(enumerate(texts))),
        ToxicityModel(Lexicon(SEED_TERMS, ALLOWED_PHRASES)),
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [reference_score(text.split()) for text in texts]
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(200)
    }
    docs = documents(
        spark, [(n, generate_text(n, 40) + " grolk" * (n % 5 == 0)) for n in held_out]
    )
    results = []
    for flipped in (False, True):
        labels = [
            (doc_id, int((doc_id % 5 == 0) ^ (flipped and is_held_out)))
            for doc_id, is_held_out in held_out.items()
        ]
        docs.write.parquet(f"{tmp_path}/{flipped}/documents.parquet")
        create_df(spark, LABEL_SCHEMA, labels).write.parquet(
            f"{tmp_path}/{flipped}/labels.parquet"
        )
        results.append(queries.toxicity_scores(spark, f"{tmp_path}/{flipped}"))
    assert_same_rows(*results, tolerance=0)
    assert dict(results[0].select("doc_id", "held_out").collect()) == held_out


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        score_toxicity(
            docs, train_toxicity_model(docs, create_df(spark, LABEL_SCHEMA, [(1, 1)]))
        ).count()
        == 0
    )


def test_toxicity_scores_job_is_accurate_on_held_out_labels(spark):
    scored = queries.toxicity_scores(spark, get_sample_dir()).toPandas()
    assert (
        len(scored) == len(read_sample_table("documents"))
        and (scored.predicted == (scored.score >= 0.7)).all()
    )
    held_out = scored[scored.held_out].merge(pd.DataFrame(read_sample_table("labels")))
    positive_rate = held_out.groupby("toxic").predicted.mean()
    assert positive_rate[0] < 0.02 and positive_rate[1] > 0.7
