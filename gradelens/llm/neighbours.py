"""Approximate maximum inner product search using an inverted multi-index.

Input tables have `vec_id` and `embedding` columns. A row is ignored if its id is null, or its vector is null, zero or
contains a null or non-finite component.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.llm.multi_index import (
    NormBands,
    Codebooks,
    iter_cells_by_distance,
    fit_codebooks,
    compute_subspace_distances,
    split_norm_and_direction,
)
from gradelens.llm.plans import bottom_k_by_hash, store
from gradelens.llm.words import bounds_of
from gradelens.plans.limits import get_parallelism

_SCORE_BATCH_SIZE = 2**21
_PROBE_BATCH_SIZE = 256
_NUM_CALIBRATION_QUERIES = 256
_ENTRIES_PER_CELL = 16
_LEAST_CENTROIDS = 64
_MOST_CENTROIDS = 512
_LEVELS_PER_OCTAVE, _MOST_BANDS = 4, 16


@dataclass(frozen=True)
class VectorIndex:
    """`entries` holds every valid row with the `first` and `second` code of its cell; `cell_sizes` counts rows per cell.

    Each norm band has its own range of first codes. A search probes cells until they cover the fraction `search_share`
    of all entries. A fraction of 1 gives an exact search.
    """

    codebooks: Codebooks
    bands: NormBands
    entries: DataFrame
    cell_sizes: np.ndarray
    search_share: float

    @property
    def dimension(self) -> int:
        return sum(centroids.shape[1] for centroids in self.codebooks)


def build_index(
    vectors: DataFrame,
    k: int,
    recall: float = 0.97,
    centroids: int | None = None,
    sample_rows: int = 16_384,
    dimension: int | None = None,
) -> VectorIndex:
    """Build an index over all valid rows, calibrated to reach roughly `recall` on the `k` nearest neighbours.

    Collects a hash-based sample of at most `sample_rows` distinct rows to fit `centroids` centroids per half; by default
    that number grows with the table. Some sampled rows are then used as brute-force queries against all entries to
    calibrate the fraction that a search must scan. Raises ValueError if the vectors differ in dimension, unless
    `dimension` selects which ones to index.
    """
    rows = _filter_valid_vectors(vectors)
    sample_hash = F.xxhash64("vec_id", "embedding")
    vector_dim = F.size("embedding")
    rows = rows if dimension is None else rows.filter(vector_dim == dimension)
    min_dim, max_dim, n_distinct = rows.agg(
        F.min(vector_dim), F.max(vector_dim), F.approx_count_distinct(sample_hash)
    ).first()
    if min_dim != max_dim:
        raise ValueError(
            f"the vectors have from {min_dim} to {max_dim} components; choose a dimension"
        )
    sample = bottom_k_by_hash(rows, sample_hash, sample_rows, n_distinct).toArrow()
    _, directions = split_norm_and_direction(
        _to_matrix(sample["embedding"].combine_chunks())
        if max_dim
        else np.zeros((1, 0))
    )
    default_centroids = np.clip(
        math.isqrt(n_distinct // _ENTRIES_PER_CELL), _LEAST_CENTROIDS, _MOST_CENTROIDS
    )
    codebooks = fit_codebooks(directions, centroids or default_centroids)

    @F.arrow_udf("octaves double, first int, second int, error double")
    def quantise(embeddings: pa.Array) -> pa.Array:
        log_norms, batch_directions = split_norm_and_direction(_to_matrix(embeddings))
        fields = [log_norms, *codebooks.quantise(batch_directions)]
        return pa.StructArray.from_arrays(
            fields, ["octaves", "first", "second", "error"]
        )

    quantised = store(
        rows.withColumn("codes", quantise("embedding")).select(
            "vec_id", "embedding", "codes.*"
        )
    )
    bands, band = _compute_norm_bands(quantised)
    entries = quantised.withColumn(
        "first", band * len(codebooks.first) + F.col("first")
    ).drop("octaves", "error")
    first, second, counts = (
        column.to_numpy()
        for column in entries.groupBy("first", "second").count().toArrow()
    )
    cell_sizes = np.zeros(
        (len(bands.lengths) * len(codebooks.first), len(codebooks.second)), np.int64
    )
    cell_sizes[first, second] = counts
    exact_index = VectorIndex(codebooks, bands, entries, cell_sizes, search_share=1.0)
    if counts.sum() <= k + 1:
        return exact_index
    # Calibrate on the end of the sample: the first rows initialised the centroids, so they would overestimate recall.
    calibration_queries = sample.slice(max(0, len(sample) - _NUM_CALIBRATION_QUERIES))
    return replace(
        exact_index,
        search_share=_calibrate_search_fraction(
            exact_index, calibration_queries, k, recall
        ),
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, part_rows: int = 16_384
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and exact `score` of the top `k` entries in each query's probed cells.

    Ties are broken by the smaller id. Entries with the query's own id are excluded; other duplicate entries count
    separately. Queries are deduplicated by id, keeping the smallest vector. A query whose dimension differs from the
    index's returns no results.

    To handle skew, cells that share a first code are hash-partitioned into parts of about `part_rows` entries, however
    large a single cell is. Each task holds one part in memory at a time and streams the queries that probe it.
    """
    part_bounds = bounds_of(-(-index.cell_sizes.sum(axis=1) // part_rows))
    start, end = (F.lit(part_bounds)[F.col("first") + shift] for shift in (0, 1))
    entries = index.entries.withColumn(
        "part", start + F.pmod(F.xxhash64("vec_id", "embedding"), end - start)
    )

    num_partitions = get_parallelism(queries.sparkSession)
    valid_queries = _filter_valid_vectors(queries).filter(
        F.size("embedding") == index.dimension
    )
    valid_queries = valid_queries.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    # Queries are small but expensive. Partition by a hash: on the id itself Spark would skip the shuffle and coalesce them.
    valid_queries = valid_queries.repartition(num_partitions, F.xxhash64("vec_id"))
    min_candidates = max(math.ceil(index.search_share * index.cell_sizes.sum()), 4 * k)
    schema = f"vec_id bigint, embedding {dict(valid_queries.dtypes)['embedding']}, first int, visited binary"
    probes = valid_queries.mapInArrow(
        partial(
            _probe_cells, index.codebooks, index.bands, index.cell_sizes, min_candidates
        ),
        schema,
    )
    probes = probes.withColumn("part", F.explode(F.sequence(start, end - 1)))

    entries_and_probes = entries.unionByName(probes, allowMissingColumns=True).drop(
        "first"
    )
    partitioned = entries_and_probes.repartitionById(
        num_partitions, F.pmod("part", F.lit(num_partitions)).cast("int")
    )
    sorted_rows = partitioned.sortWithinPartitions("part", F.asc_nulls_last("second"))
    candidates = sorted_rows.mapInArrow(
        partial(_rerank, k), "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return the recall@k of `search` against an exhaustive search, or 1 if there are no true neighbours."""
    ground_truth = search(replace(index, search_share=1.0), queries, k)
    retrieved = (
        search(index, queries, k)
        .select("query_id", "vec_id", F.lit(1.0).alias("hit"))
        .distinct()
    )
    recall = (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0.0))))
        .first()[0]
    )
    return 1.0 if recall is None else recall


def _compute_norm_bands(quantised: DataFrame) -> tuple[NormBands, Column]:
    """Return the norm bands and a band index column. A band spans 0.25 in log2 norm, widened if there are too many."""
    level = F.rint(_LEVELS_PER_OCTAVE * F.col("octaves")).cast("int")
    level_stats = (
        quantised.groupBy(level.alias("level"))
        .agg(F.max("octaves"), F.sum("error"), F.count("*"))
        .toArrow()
    )
    levels, log_norms, errors, counts = (
        column.to_numpy() for column in level_stats.sort_by("level")
    )
    shift = next(
        bits for bits in range(32) if len(np.unique(levels >> bits)) <= _MOST_BANDS
    )
    band_keys, starts = np.unique(levels >> shift, return_index=True)
    relative_norms = 2 ** (
        np.maximum.reduceat(log_norms, starts) - log_norms.max(initial=-np.inf)
    )
    bands = NormBands(
        relative_norms,
        np.sqrt(np.add.reduceat(errors, starts) / np.add.reduceat(counts, starts)),
    )
    return (
        bands,
        F.array_position(F.lit(band_keys), F.shiftright(level, shift)).cast("int") - 1,
    )


def _calibrate_search_fraction(
    index: VectorIndex, calibration_queries: pa.Table, k: int, recall: float
) -> float:
    """Return the fraction of entries that the calibration queries must scan to reach the target `recall`."""
    ids = calibration_queries["vec_id"].to_numpy()
    queries = split_norm_and_direction(
        _to_matrix(calibration_queries["embedding"].combine_chunks())
    )[1]

    def brute_force_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scores, cells = np.empty((len(ids), 0)), np.empty((len(ids), 0), np.int32)
        for batch in _slice_batches(
            batches, _SCORE_BATCH_SIZE // _NUM_CALIBRATION_QUERIES
        ):
            batch_scores = np.where(
                ids[:, None] == batch["vec_id"].to_numpy(),
                -np.inf,
                queries @ _to_matrix(batch["embedding"]).T,
            )
            scores, cells = np.hstack([scores, batch_scores]), np.hstack(
                [cells, np.tile(batch["cell"], (len(ids), 1))]
            )
            top_k = np.argpartition(-scores, min(k, scores.shape[1]) - 1)[:, :k]
            scores, cells = (
                np.take_along_axis(matrix, top_k, axis=1) for matrix in (scores, cells)
            )
        is_valid = scores > -np.inf
        yield pa.record_batch(
            {
                "trial": is_valid.nonzero()[0],
                "cell": cells[is_valid],
                "score": scores[is_valid],
            }
        )

    with_cell_ids = index.entries.withColumn(
        "cell", F.col("first") * index.cell_sizes.shape[1] + F.col("second")
    )
    hits = with_cell_ids.mapInArrow(
        brute_force_top_k, "trial bigint, cell int, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("trial").orderBy(F.desc("score"), "cell")
    )
    neighbour_cells = (
        hits.withColumn("rank", rank)
        .filter(F.col("rank") <= k)
        .groupBy("trial")
        .agg(F.collect_list("cell"))
    )

    sizes, scan_counts = index.cell_sizes.ravel(), []
    for query_index, cells in neighbour_cells.collect():
        first, second = compute_subspace_distances(
            index.codebooks, index.bands, queries[query_index]
        )
        distances = (first[:, :, None] + second[:, None, :]).ravel()
        neighbours_reached = np.searchsorted(
            np.sort(distances[cells]), distances, side="right"
        )
        scan_counts.extend(
            np.bincount(neighbours_reached, sizes).cumsum()[: len(cells)] + 1
        )
    return (
        float(np.quantile(scan_counts, recall, method="higher") / sizes.sum())
        if scan_counts
        else 1.0
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _probe_cells(
    codebooks: Codebooks,
    bands: NormBands,
    cell_sizes: np.ndarray,
    wanted: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed first code, with a bitmask of the probed second codes."""
    sizes = [row.data for row in cell_sizes]
    for batch in _slice_batches(batches, _PROBE_BATCH_SIZE):
        rows, first_codes, masks = [], [], []
        for row, direction in enumerate(
            split_norm_and_direction(_to_matrix(batch["embedding"]))[1]
        ):
            cells = iter_cells_by_distance(
                *compute_subspace_distances(codebooks, bands, direction)
            )
            for first, second_mask in _select_cells_to_probe(
                cells, sizes, wanted
            ).items():
                rows.append(row)
                first_codes.append(first)
                masks.append(
                    second_mask.to_bytes(-(-len(codebooks.second) // 8), "little")
                )
        probes = batch.take(rows).append_column(
            "first", pa.array(first_codes, pa.int32())
        )
        yield probes.append_column("visited", pa.array(masks, pa.binary()))


def _select_cells_to_probe(
    cells: Iterator[tuple[int, int]], sizes: list[memoryview], wanted: int
) -> dict[int, int]:
    probe_masks: dict[int, int] = {}
    for first, second in cells:
        if size := sizes[first][second]:
            probe_masks[first] = probe_masks.get(first, 0) | 1 << second
            wanted -= size
            if wanted <= 0:
                break
    return probe_masks


def _rerank(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each query's top `k` entries per part. Expects each part's entries first, sorted by cell, then its queries."""
    for (_, is_query), runs in groupby(_split_batches_by_part(batches), itemgetter(0)):
        if not is_query:
            entries = pa.concat_batches([run for _, run in runs])
            find_top_k = partial(
                _top_k_neighbours,
                k,
                entries["vec_id"].to_numpy(),
                _to_matrix(entries["embedding"]),
                entries["second"],
            )
            query_batch_size = max(1, _SCORE_BATCH_SIZE // len(entries))
        else:
            yield from map(
                find_top_k, _slice_batches((run for _, run in runs), query_batch_size)
            )


def _split_batches_by_part(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    for batch in batches:
        parts = batch["part"].to_numpy()
        is_query = batch["second"].is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.diff(2 * parts + is_query, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield (parts[start], is_query[start]), batch[start:end]


def _top_k_neighbours(
    k: int,
    ids: np.ndarray,
    vectors: np.ndarray,
    seconds: pa.Array,
    queries: pa.RecordBatch,
) -> pa.RecordBatch:
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"])
    masks = np.frombuffer(b"".join(queries["visited"].to_pylist()), np.uint8).reshape(
        len(queries), -1
    )
    is_probed = np.unpackbits(masks, axis=1, bitorder="little").astype(bool)
    scores = np.full((len(queries), len(ids)), -np.inf)
    cells, starts = np.unique(seconds.to_numpy(), return_index=True)
    for cell, (start, end) in zip(cells, pairwise([*starts, len(ids)])):
        query_mask = is_probed[:, cell]
        # Unlike a BLAS product, einsum sums in the same order for every pair, so identical vectors tie exactly.
        scores[query_mask, start:end] = np.einsum(
            "qd,nd->qn", query_vectors[query_mask], vectors[start:end]
        )
    scores[np.isnan(scores) | (query_ids[:, None] == ids)] = -np.inf

    kth = max(0, len(ids) - k)
    rows, columns = np.nonzero(
        (scores >= np.partition(scores, kth, axis=1)[:, [kth]]) & (scores > -np.inf)
    )
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    rows, columns = rows[top_k], columns[top_k]
    return pa.record_batch(
        {
            "query_id": query_ids[rows],
            "vec_id": ids[columns],
            "score": scores[rows, columns],
        }
    )
