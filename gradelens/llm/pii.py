"""PII detection and masking.

Regex patterns with validation detect standard email addresses, IP addresses, card numbers and international phone
numbers. A semi-Markov conditional random field (CRF) detects what they miss: obfuscated and national formats of those,
other account numbers, national IDs, secrets, names with titles and street addresses.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.llm.documents import unpack_row, pack_row
from gradelens.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from gradelens.llm.plans import bottom_k_by_hash, store
from gradelens.llm.semi_markov import (
    OUTSIDE_LABEL,
    TrainingBatch,
    Entity,
    SemiMarkovCRF,
    viterbi_decode,
    train_crf,
)
from gradelens.llm.span_features import ANCHOR_PATTERN, N_FEATURES, TokenizedLines
from gradelens.llm.words import iter_chunk_slices
from gradelens.plans.groups import solve_groups

PII_KINDS = (*PATTERN_KINDS, "account", "national_id", "secret", "name", "address")

_NUM_SHARDS = 8
_EPOCHS_PER_ROUND = 2
_LINES_PER_BATCH = 32
_MAX_CHARS_PER_BATCH = 2**18
_TOKENS_AT_ONCE = 2**13
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def train_pii_model(
    examples: DataFrame, max_examples: int = 20_000, rounds: int = 2
) -> SemiMarkovCRF:
    """Train a CRF on at most `max_examples` distinct rows of `text` and `spans` (structs of `kind`, `start`, `end`).

    Examples are hash-partitioned into shards. Each round trains every shard in its own task and averages the parameters
    (McDonald et al., 2010), so the model does not depend on the cluster. Spans are ignored if their kind is not in
    PII_KINDS or they match no candidate segment. A model trained on no examples detects nothing.
    """
    labelled_df = store(examples.select("text", "spans"))
    row_hash = F.xxhash64("text", "spans")
    sample_df = bottom_k_by_hash(
        labelled_df, row_hash, max_examples, labelled_df.count()
    )
    sharded_df = store(
        sample_df.withColumns(
            {"ticket": row_hash, "shard": F.pmod(row_hash, F.lit(_NUM_SHARDS))}
        )
    )
    model = SemiMarkovCRF.untrained(N_FEATURES, len(PII_KINDS))

    def train_shard(shard: dict[str, np.ndarray]) -> list[dict]:
        order = shard["ticket"].argsort()
        trained = train_crf(
            model,
            _build_training_batches(shard["text"][order], shard["spans"][order]),
            _EPOCHS_PER_ROUND,
        )
        return [{name: param.tobytes() for name, param in trained._asdict().items()}]

    for _ in range(rounds):
        if shards := sorted(
            solve_groups(
                sharded_df, ["shard"], train_shard, "weights binary, transitions binary"
            ).collect()
        ):
            params = (
                [np.frombuffer(row[name], np.float32) for row in shards]
                for name in SemiMarkovCRF._fields
            )
            model = SemiMarkovCRF(
                *(
                    np.mean(arrays, axis=0).reshape(previous.shape)
                    for arrays, previous in zip(params, model)
                )
            )
    return model


def detect_pii(docs: DataFrame, model: SemiMarkovCRF) -> DataFrame:
    """Add a `spans` column of detected PII: `kind`, `start`, `end` (in code points, exclusive) and `by_pattern`.

    Spans are sorted by start, then in PII_KINDS order. All pattern matches are kept, even if they overlap; a model
    prediction contained in a pattern match is dropped. Null or empty text has no spans. No shuffle is required.
    """

    @F.arrow_udf(
        "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
    )
    def detect_spans(texts: pa.Array) -> pa.Array:
        candidates = pc.indices_nonzero(
            pc.match_substring_regex(texts, ANCHOR_PATTERN.pattern)
        ).to_pylist()
        spans_by_row = dict(
            zip(
                candidates,
                detect_pii_spans(
                    [texts[row].as_py().decode(errors="replace") for row in candidates],
                    model,
                ),
            )
        )
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    return unpack_row(
        pack_row(docs, spans=detect_spans(F.col("text").cast("binary"))),
        {"spans": F.col("spans")},
    )


def mask_pii(detected_df: DataFrame) -> DataFrame:
    """Replace each span from `detect_pii` in `text` with a placeholder for its kind, such as `[EMAIL]`. Nulls are preserved.

    Overlapping spans are merged and masked with the kind of the first. `spans` offsets still refer to the original text.
    """

    def mask_text(encoded: bytes, spans: list[dict]) -> str:
        text = encoded.decode(errors="replace")
        parts = []
        cursor = 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("binary")
    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                mask_text(text, row_spans) if row_spans else text
                for text, row_spans in pairs
            ],
            pa.binary(),
        )

    return unpack_row(
        pack_row(detected_df, text=mask_batch(F.col("text").cast("binary"), "spans")),
        {"text": F.col("text").cast("string")},
    )


def detect_pii_spans(
    texts: Sequence[str], model: SemiMarkovCRF
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the same spans as `detect_pii` for in-memory texts."""
    lines = [
        (row, start, line)
        for row, text in enumerate(texts)
        for start, line in _iter_candidate_lines(text)
    ]
    model_spans = defaultdict(list)
    for chunk in iter_chunk_slices(
        np.array([len(line) for _, _, line in lines], np.int64), _MAX_CHARS_PER_BATCH
    ):
        rows, offsets, chunk_lines = zip(*lines[chunk])
        for line_idx, (kind, start, end) in _decode_spans(
            TokenizedLines(chunk_lines), model
        ):
            model_spans[rows[line_idx]].append(
                Span(kind, offsets[line_idx] + start, offsets[line_idx] + end)
            )
    return [
        _merge_spans(find_pattern_spans(text), model_spans[row])
        for row, text in enumerate(texts)
    ]


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (start offset, line) for lines that may contain an entity. All tokens in other lines have the outside label."""
    start = 0
    for line in text.split("\n"):
        if ANCHOR_PATTERN.search(line):
            yield start, line
        start += len(line) + 1


def _decode_spans(
    tokens: TokenizedLines, model: SemiMarkovCRF
) -> Iterator[tuple[int, Span]]:
    candidates = defaultdict(list)
    min_scores = model.least_scores()
    for start in range(0, len(tokens), _TOKENS_AT_ONCE):
        first, stop = tokens.segments(
            np.arange(start, min(start + _TOKENS_AT_ONCE, len(tokens)))
        )
        scores = model.scores(tokens.features(first, stop))
        rows, labels = np.nonzero(scores > min_scores)
        for entity in map(
            Entity,
            *(
                array.tolist()
                for array in (first[rows], stop[rows], labels, scores[rows, labels])
            ),
        ):
            candidates[tokens.line[entity.first]].append(entity)
    transitions = model.transitions.tolist()
    for line_idx, line_candidates in candidates.items():
        for first, stop, label, _ in viterbi_decode(line_candidates, transitions):
            yield line_idx, Span(
                PII_KINDS[label], int(tokens.starts[first]), int(tokens.ends[stop - 1])
            )


def _merge_spans(
    pattern_spans: list[Span], model_spans: list[Span]
) -> list[tuple[str, int, int, bool]]:
    tagged_spans = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in model_spans
    ]
    merged, max_end = [], 0
    for kind, start, end, by_pattern in sorted(tagged_spans, key=lambda span: span[1]):
        if by_pattern or end > max_end:
            merged.append((kind, start, end, by_pattern))
            max_end = max(max_end, end)
    return sorted(merged, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))


def _build_training_batches(
    texts: Sequence[str | None], labels: Sequence[Sequence[dict] | None]
) -> list[TrainingBatch]:
    lines = []
    for text, spans in zip(texts, labels):
        valid_spans = (
            span
            for span in ([] if spans is None else spans)
            if span and span["kind"] in PII_KINDS
        )
        label_by_span = {
            (span["start"], span["end"]): PII_KINDS.index(span["kind"])
            for span in valid_spans
        }
        lines += [
            (line, start, label_by_span)
            for start, line in _iter_candidate_lines(text or "")
        ]

    def build_batch(
        batch_lines: Sequence[str], offsets: Sequence[int], label_maps: Sequence[dict]
    ) -> TrainingBatch:
        tokens = TokenizedLines(batch_lines)
        first, stop = tokens.segments(np.arange(len(tokens)))
        line_indices = tokens.line[first]
        starts, ends = (
            np.array(offsets)[line_indices]
            + (tokens.starts[first], tokens.ends[stop - 1])
        ).tolist()
        gold_labels = [
            label_maps[i].get(span, OUTSIDE_LABEL)
            for i, span in zip(line_indices.tolist(), zip(starts, ends))
        ]
        return TrainingBatch(
            tokens.line,
            first,
            stop,
            tokens.features(first, stop),
            np.array(gold_labels, np.int64),
        )

    return [build_batch(*zip(*chunk)) for chunk in batched(lines, _LINES_PER_BATCH)]
