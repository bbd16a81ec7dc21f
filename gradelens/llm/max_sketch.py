"""Upper bounds on sparse inner products from hashed max-sketches (Bruch et al., 2023), and exact rescoring.

Each term in a document is hashed to a few buckets of the document's sketch. A bucket stores the maximum impact hashed
to it, quantized to one byte by rounding up. The minimum over a term's buckets is therefore an upper bound on its impact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gradelens.llm.hashing import mix64
from gradelens.llm.words import bounds_of

MAX_IMPACT = 1_000_000

_IMPACT_PER_LEVEL = -(-MAX_IMPACT // 255)
# Sketch width scales with the document's term count, keeping the false positive rate for absent terms within 1 in 16.
_COORDINATES_PER_TERM, _WIDTH_PER_TERM = 3, 6
_LOOKUP_BATCH_SIZE = 2**18


class DocumentVectors(NamedTuple):
    """Sparse document vectors in CSR layout.

    Document i's sorted `terms` and their `impacts` span `bounds[i]:bounds[i + 1]`. Each document has at least one term.
    """

    terms: np.ndarray
    impacts: np.ndarray
    bounds: np.ndarray

    def sketch_widths(self) -> np.ndarray:
        return 2 ** np.ceil(np.log2(_WIDTH_PER_TERM * np.diff(self.bounds))).astype(
            np.int64
        )

    def sketches(self) -> np.ndarray:
        """Return the sketches of all documents, concatenated into one array."""
        widths = self.sketch_widths()
        sizes = np.diff(self.bounds)
        starts = np.repeat(bounds_of(widths)[:-1], sizes)
        masks = np.repeat(widths - 1, sizes)
        quantized_impacts = (-(-self.impacts // _IMPACT_PER_LEVEL)).astype(np.uint8)
        sketches = np.zeros(widths.sum(), np.uint8)
        for hashes in _sketch_indices(self.terms):
            np.maximum.at(sketches, starts + (hashes & masks), quantized_impacts)
        return sketches

    def scores(
        self, doc_indices: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute one query's exact inner products with the given documents, using a vectorized binary search."""
        last_positions = self.bounds[doc_indices + 1, None] - 1
        positions = np.repeat(self.bounds[doc_indices, None], len(terms), axis=1)
        for power in reversed(
            range(int((last_positions - positions).max(initial=0)).bit_length())
        ):
            probes = np.minimum(positions + 2**power, last_positions)
            positions = np.where(self.terms[probes] <= terms, probes, positions)
        return (
            np.where(self.terms[positions] == terms, self.impacts[positions], 0)
            @ weights
        )


class QueryVectors(NamedTuple):
    """Sparse query vectors with dictionary-encoded terms and non-negative weights.

    Query i has the terms `terms[codes[bounds[i]:bounds[i + 1]]]`. Each query has at least one term.
    """

    terms: np.ndarray
    weights: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray

    def vector(self, query_index: int) -> tuple[np.ndarray, np.ndarray]:
        query_codes = self.codes[
            self.bounds[query_index] : self.bounds[query_index + 1]
        ]
        return self.terms[query_codes], self.weights[query_codes]


def score_upper_bounds(
    sketches: np.ndarray, widths: np.ndarray, queries: QueryVectors
) -> np.ndarray:
    """Return a (queries, documents) matrix of score upper bounds. Terms shared by several queries are looked up once."""
    hashes = np.array(_sketch_indices(queries.terms))
    weights = queries.weights[queries.codes]
    offsets = bounds_of(widths)
    batch_size = max(1, _LOOKUP_BATCH_SIZE // len(queries.codes))
    upper_bounds = np.empty((len(queries.bounds) - 1, len(widths)), np.int64)
    for width in np.unique(widths):
        same_width_docs = np.flatnonzero(widths == width)
        buckets = hashes & width - 1
        for doc_indices in np.split(
            same_width_docs, range(batch_size, len(same_width_docs), batch_size)
        ):
            sketch_matrix = np.stack(
                [sketches[start : start + width] for start in offsets[doc_indices]]
            )
            quantized_impacts = (
                sketch_matrix.take(buckets, axis=1)
                .min(axis=1)
                .take(queries.codes, axis=1)
            )
            upper_bounds[:, doc_indices] = np.add.reduceat(
                quantized_impacts * weights, queries.bounds[:-1], axis=1
            ).T
    return upper_bounds * _IMPACT_PER_LEVEL


def update_top_k(
    top_k: np.ndarray,
    doc_vectors: DocumentVectors,
    tie_breakers: np.ndarray,
    upper_bounds: np.ndarray,
    query_vector: tuple,
    k: int,
) -> tuple[np.ndarray, int]:
    """Merge `doc_vectors` into one query's `top_k`, and return the result with the number of documents scored exactly.

    Each row of `top_k` is a negated score followed by the document's `tie_breakers`; the first `k` rows in ascending
    order are kept. Documents are scored in descending order of upper bound, stopping once no remaining document can
    reach the k-th score, or a positive score while there are fewer than `k` results.
    """

    def get_threshold() -> int:
        return -top_k[-1, 0] if len(top_k) == k else 1

    candidates = np.flatnonzero(upper_bounds >= get_threshold())
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    n_scored = 0
    while len(candidates):
        doc_indices, candidates = np.split(candidates, [k + n_scored])
        scores = doc_vectors.scores(doc_indices, *query_vector)
        n_scored = n_scored + len(doc_indices)
        top_k = np.vstack(
            [
                top_k,
                np.column_stack([-scores, tie_breakers[doc_indices]])[
                    scores >= get_threshold()
                ],
            ]
        )
        top_k = top_k[np.lexsort(top_k.T[::-1])[:k]]
        candidates = candidates[upper_bounds[candidates] >= get_threshold()]
    return top_k, n_scored


def _sketch_indices(terms: np.ndarray) -> list[np.ndarray]:
    """Return each term's unmasked bucket indices, using double hashing with an odd step."""
    start = terms.view(np.int64)
    step = mix64(terms.view(np.uint64)).view(np.int64) | 1
    return [start + i * step for i in range(_COORDINATES_PER_TERM)]
