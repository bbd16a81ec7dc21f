from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradelens.llm import queries
from gradelens.llm.multi_index import iter_cells_by_distance
from gradelens.llm.neighbours import build_index, measure_recall, search
from tests.llm.corpora import get_sample_dir, read_sample_table, add_conflicting_columns
from tests.support.frames import assert_same_rows, create_df, to_records

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def reference_nearest_neighbours(rows, query_ids, k: int) -> list[dict]:
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id][0]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        for rank, i in enumerate(top_k, 1):
            neighbours.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": int(ids[i]),
                    "score": scores[i],
                }
            )
    return neighbours


def recall(actual: list[dict], expected: list[dict]) -> float:
    scores = {(row["query_id"], row["vec_id"]): row["score"] for row in actual}
    return np.mean(
        [
            scores.get((row["query_id"], row["vec_id"]))
            == pytest.approx(row["score"], 1e-12)
            for row in expected
        ]
    )


def test_cells_are_yielded_once_in_order_of_summed_distance():
    first_distances = np.array([3.0, -1.0, 3.0, 0.5])
    second_distances = np.array([2.0, 0.0, 7.0])
    cells = list(iter_cells_by_distance(first_distances, second_distances))
    assert len(set(cells)) == 12
    assert [first_distances[i] + second_distances[j] for i, j in cells] == sorted(
        np.add.outer(first_distances, second_distances).ravel()
    )


def test_exhaustive_search_is_exact_with_invalid_rows_and_a_skewed_cell(spark):
    vectors = np.random.default_rng(0).normal(size=(300, 5)).tolist()
    valid_rows = [
        (vec_id, vectors[vec_id if vec_id % 3 else 0]) for vec_id in range(300)
    ] + [(1, vectors[1])]
    invalid_vectors = [
        None,
        [],
        [0.0] * 5,
        [1.0, None, 1, 1, 1],
        [math.nan] * 5,
        [math.inf, 1, 1, 1, 1],
        [9.0] * 4,
    ]
    df = add_conflicting_columns(
        create_df(
            spark,
            SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 1000), (None, [9.0] * 5)],
        ),
        "first",
        "part",
    )
    with pytest.raises(ValueError, match="from 4 to 5 components"):
        build_index(df, k=7)
    index = replace(build_index(df, k=7, centroids=6, dimension=5), search_share=1.0)
    result_df = search(
        index,
        df.filter("vec_id < 10 OR vec_id >= 1000 OR vec_id IS NULL"),
        k=7,
        part_rows=20,
    )
    assert_same_rows(result_df, reference_nearest_neighbours(valid_rows, range(10), 7))


def test_search_of_clustered_vectors_scans_a_small_fraction_of_the_index(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    rows = list(enumerate((vectors * rng.uniform(0.8, 1.2, (6000, 1))).tolist()))
    df = create_df(spark, SCHEMA, rows)
    index = build_index(df, k=10, sample_rows=2000)
    query_df = df.filter("vec_id % 100 = 0")
    assert index.search_share < 0.1 and index.cell_sizes.sum() == 6000
    actual_recall = recall(
        to_records(search(index, query_df, 10)),
        reference_nearest_neighbours(rows, range(0, 6000, 100), 10),
    )
    assert actual_recall >= 0.95 and measure_recall(
        index, query_df, 10
    ) == pytest.approx(actual_recall)


def make_clustered_vectors(n_rows: int, n_clusters: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(n_clusters, 64)).astype("f4")
    return centres[rng.integers(n_clusters, size=n_rows)] + 0.2 * rng.standard_normal(
        (n_rows, 64), "f4"
    )


def measure_search_share_and_recall(
    spark, data_dir, vectors: np.ndarray
) -> tuple[float, float]:
    embeddings = pa.ListArray.from_arrays(
        np.arange(0, vectors.size + 1, 64, np.int32), vectors.ravel()
    )
    pq.write_table(
        pa.table({"vec_id": np.arange(len(vectors)), "embedding": embeddings}),
        data_dir / "rows",
        25_000,
    )
    df = spark.read.parquet(str(data_dir))
    index = build_index(df, k=20)
    query_ids = np.arange(0, len(vectors), 500)
    actual = {
        (row["query_id"], row["vec_id"])
        for row in to_records(search(index, df.filter("vec_id % 500 = 0"), 20))
    }
    scores = vectors[query_ids] @ vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    expected = {
        (query_id, vec_id)
        for query_id, top_k in zip(query_ids, np.argpartition(-scores, 20)[:, :20])
        for vec_id in top_k
    }
    return index.search_share, len(actual & expected) / len(expected)


def test_search_finds_high_norm_outliers_in_distant_cells(spark, tmp_path):
    vectors = make_clustered_vectors(100_000, 60)
    vectors[1:13] = 100 * np.random.default_rng(2).normal(size=(12, 64))
    search_share, actual_recall = measure_search_share_and_recall(
        spark, tmp_path, vectors
    )
    assert search_share < 0.05 and actual_recall >= 0.95


def test_search_share_stays_low_for_clusters_too_small_to_detect_in_the_sample(
    spark, tmp_path
):
    search_share, actual_recall = measure_search_share_and_recall(
        spark, tmp_path, make_clustered_vectors(200_000, 2000)
    )
    assert search_share < 0.02 and actual_recall >= 0.95


@pytest.mark.parametrize(
    "rows", [[], [(1, [2.0])], [(1, [2.0]), (2, [-1.0]), (3, [-1.0])]]
)
def test_search_returns_all_candidates_when_fewer_than_k_exist(spark, rows):
    df = create_df(spark, SCHEMA, rows)
    assert_same_rows(
        search(build_index(df, 20), df, 20),
        reference_nearest_neighbours(rows, [row[0] for row in rows], 20),
    )


def test_nearest_neighbours_job_reaches_90_percent_recall(spark):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_sample_table("embeddings")
    ]
    expected = reference_nearest_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    actual = to_records(queries.nearest_neighbours(spark, get_sample_dir()))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
