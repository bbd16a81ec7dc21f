"""Exact BM25 ranking of all documents for a table of queries.

The index is partitioned by document, so frequent terms produce no long posting lists and building it needs no shuffle.
Each query batch is sent to every partition, where document sketches give upper bounds on the scores and only documents
that could reach the top k are scored exactly. Terms come from `split_terms` and are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gradelens.llm.max_sketch import (
    MAX_IMPACT,
    DocumentVectors,
    QueryVectors,
    update_top_k,
    score_upper_bounds,
)
from gradelens.llm.plans import store
from gradelens.llm.words import (
    bounds_of,
    count_terms,
    pack_arrays,
    words_to_bytes,
    split_terms,
    rebatch_by_text_size,
    unpack_arrays,
)
from gradelens.plans.groups import union_all
from gradelens.plans.lineage import create_local_df

_TERM_TYPE = np.dtype("<i8")
_IMPACT_TYPE = np.dtype("<i4")
_HITS_SCHEMA = "query_id bigint, doc_id bigint, score bigint"
_BOUNDS_AT_ONCE = 2**20
# Pre-merge the top-k results in groups of this many tasks, so a query's final merge stays small on large clusters.
_TASKS_PER_MERGE = 1024


@dataclass(frozen=True)
class LexicalIndex:
    """BM25 index over the `n_documents` documents that contain at least one term.

    `entries` has one row per document, with columns `doc_id`, `terms`, `impacts` and `sketch`.
    """

    entries: DataFrame
    n_documents: int


def index_documents(docs: DataFrame, k1: float = 2.0, b: float = 0.5) -> LexicalIndex:
    """Index every row with at least one term, skipping null and empty texts. Duplicate rows are counted separately.

    `k1` is rounded to tenths and `b` to hundredths to keep all arithmetic in integers. A term's impact is
    tf / (tf + k1 * m) in millionths, where m is 1 - b + b * length / average length, rounded down to hundredths.
    """
    if k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k1 must not be negative, and b must lie between 0 and 1")
    k1_tenths = round(10 * k1)
    b_percent = round(100 * b)
    lengths = docs.select(F.arrow_udf(count_terms, "bigint")("text").alias("length"))
    n_documents, n_terms = lengths.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            row_indices, terms, term_freqs = _compute_term_frequencies(chunk["text"])
            nonempty_rows, starts, sizes = np.unique(
                row_indices, return_index=True, return_counts=True
            )
            scaled_lengths = [
                b_percent * n * n_documents // n_terms
                for n in np.add.reduceat(term_freqs, starts).tolist()
            ]
            length_norms = np.repeat(
                k1_tenths * (100 - b_percent + np.array(scaled_lengths, np.int64)),
                sizes,
            )
            impacts = (
                1000 * MAX_IMPACT * term_freqs // (1000 * term_freqs + length_norms)
            ).astype(_IMPACT_TYPE)
            doc_vectors = DocumentVectors(terms, impacts, bounds_of(sizes))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(nonempty_rows),
                    "terms": pack_arrays(terms, doc_vectors.bounds),
                    "impacts": pack_arrays(impacts, doc_vectors.bounds),
                    "sketch": pack_arrays(
                        doc_vectors.sketches(), bounds_of(doc_vectors.sketch_widths())
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    entries = store(
        texts.mapInArrow(
            index_partition,
            "doc_id bigint, terms binary, impacts binary, sketch binary",
        )
    )
    return LexicalIndex(entries, n_documents)


def rank_documents(
    index: LexicalIndex, queries: DataFrame, k: int, terms_per_batch: int = 2**16
) -> DataFrame:
    """Return the top `k` documents with a positive `score` for each query (`query_id`, `text`), with a 1-based `rank`.

    The score is the sum of weight times impact over the query's distinct terms, where the weight is the term's inverse
    document frequency in thousandths. Ties are broken by ascending `doc_id`, nulls last. Rows with the same `query_id`,
    including null, form a single query. A query with no indexed terms returns no rows.

    Queries are collected to the driver in batches of about `terms_per_batch` terms. Each batch scans the index twice:
    once to compute document frequencies and once to score.
    """

    def extract_query_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_size(batches):
            row_indices, terms, _ = _compute_term_frequencies(chunk["text"])
            yield pa.record_batch(
                {"query_id": chunk["query_id"].take(row_indices), "term": terms}
            )

    texts = queries.select(F.col("query_id").cast("bigint"), "text")
    query_terms = store(
        texts.mapInArrow(extract_query_terms, "query_id bigint, term bigint").distinct()
    )
    n_batches = math.ceil(query_terms.count() / terms_per_batch)
    results = [create_local_df(queries.sparkSession, [], f"{_HITS_SCHEMA}, rank int")]
    for batch_index in range(n_batches):
        batch = query_terms.filter(
            F.pmod(F.xxhash64("query_id"), F.lit(n_batches)) == batch_index
        ).toArrow()
        if vectorized := _vectorize_queries(index, batch):
            hits = index.entries.mapInArrow(
                partial(_top_k_in_partition, *vectorized, k), _HITS_SCHEMA
            )
            hits = hits.withColumn(
                "merge", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
            )
            results.append(
                store(_rank_top_k(_rank_top_k(hits, k, "merge").drop("merge"), k))
            )
    return union_all(results).select("query_id", "rank", "doc_id", "score")


def _compute_term_frequencies(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of row index, term hash and term frequency, sorted by row and then by term hash."""
    distinct_terms, codes, offsets = split_terms(texts)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words_to_bytes(distinct_terms)), np.uint64
    ).view(_TERM_TYPE)
    terms, term_indices = np.unique(hashes, return_inverse=True)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs, counts = np.unique(
        row_indices << 32 | term_indices[codes], return_counts=True
    )
    return pairs >> 32, terms[pairs & 2**32 - 1], counts


def _vectorize_queries(
    index: LexicalIndex, batch: pa.Table
) -> tuple[pa.Array, QueryVectors] | None:
    """Return the batch's query IDs and vectors, dropping unindexed and zero-weight terms, or None if no terms remain."""
    terms = pc.unique(batch["term"])

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(terms), np.int64)
        for entries in batches:
            doc_terms, _ = unpack_arrays(entries["terms"], _TERM_TYPE)
            counts += np.bincount(
                pc.index_in(doc_terms, terms).drop_null(), minlength=len(terms)
            )
        yield pa.record_batch({"term": terms, "count": counts}).filter(counts > 0)

    counts_by_term = (
        index.entries.select("terms")
        .mapInArrow(count_doc_freqs, "term bigint, count bigint")
        .groupBy("term")
    )
    idf = F.floor(
        1000 * F.log((2 * index.n_documents + 2) / (2 * F.sum("count") + 1))
    ).alias("weight")
    scoring_terms, weights = (
        counts_by_term.agg(idf).filter("weight > 0").toArrow().combine_chunks()
    )
    if not len(scoring_terms):
        return None
    filtered_batch = batch.filter(pc.is_in(batch["term"], scoring_terms)).sort_by(
        "query_id"
    )
    id_runs = pc.run_end_encode(filtered_batch["query_id"].combine_chunks())
    codes = pc.index_in(filtered_batch["term"], scoring_terms).to_numpy()
    offsets = np.append(0, id_runs.run_ends)
    return id_runs.values, QueryVectors(
        scoring_terms.to_numpy(), weights.to_numpy(), codes, offsets
    )


def _top_k_in_partition(
    ids: pa.Array, queries: QueryVectors, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` hits in one partition.

    Each query's score threshold carries over between blocks, so later blocks are pruned more aggressively.
    """
    top_k = [np.empty((0, 3), np.int64)] * len(ids)
    block_size = max(k, _BOUNDS_AT_ONCE // len(ids))
    for block in (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    ):
        terms, sizes = unpack_arrays(block["terms"], _TERM_TYPE)
        doc_vectors = DocumentVectors(
            terms, unpack_arrays(block["impacts"], _IMPACT_TYPE)[0], bounds_of(sizes)
        )
        tie_breakers = np.column_stack(
            [block["doc_id"].is_null().cast(pa.int64()), block["doc_id"].fill_null(0)]
        )
        for query_index, upper_bounds in enumerate(
            score_upper_bounds(*unpack_arrays(block["sketch"], np.dtype("u1")), queries)
        ):
            top_k[query_index], _ = update_top_k(
                top_k[query_index],
                doc_vectors,
                tie_breakers,
                upper_bounds,
                queries.vector(query_index),
                k,
            )
    negated_scores, id_is_null, doc_ids = np.vstack(top_k).T
    query_ids = ids.take(np.repeat(np.arange(len(ids)), [len(hits) for hits in top_k]))
    yield pa.record_batch(
        {
            "query_id": query_ids,
            "doc_id": pa.array(doc_ids, mask=id_is_null > 0),
            "score": -negated_scores,
        }
    )


def _rank_top_k(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    rank_window = Window.partitionBy("query_id", *partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
