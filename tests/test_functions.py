"""Tests for the column expression functions."""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradelens.functions.distributions import (
    correlation_p_value,
    normal_survival,
    t_critical_value,
    with_normal_quantile,
)
from gradelens.functions.draws import standard_normal, uniform
from gradelens.functions.names import tokenize_name
from gradelens.functions.numeric import (
    bin_number,
    clip,
    finite_or_null,
    linspace_point,
    natural_sort_keys,
    round_half_even,
)
from gradelens.operators.synthesis import student_id, with_name_seed
from tests.support import naive
from tests.support.frames import columns


def evaluate(spark, expression, **inputs) -> list:
    return (
        columns(spark, **inputs)
        .orderBy("id")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_round_half_even_matches_numpy(spark):
    ties = [2.675, 0.125, 1.005, 2.665, 8.345]
    assert evaluate(spark, round_half_even("x", 2), x=ties) == [
        2.68,
        0.12,
        1.0,
        2.66,
        8.35,
    ]
    values = np.arange(-3000, 3000) / 1000
    assert evaluate(spark, round_half_even("x", 2), x=values) == list(values.round(2))


def test_round_half_even_never_returns_negative_zero(spark):
    assert str(evaluate(spark, round_half_even("x", 2), x=[-0.001])) == "[0.0]"


def test_finite_or_null_replaces_non_finite_values_with_null(spark):
    values = [math.nan, math.inf, -math.inf, None, -sys.float_info.max]
    assert evaluate(spark, finite_or_null("x"), x=values) == [None] * 4 + [
        -sys.float_info.max
    ]


def test_clip_preserves_null(spark):
    assert evaluate(spark, clip("x", 4.0, 19.5), x=[None, 3.0, 4.0, 20.0]) == [
        None,
        4.0,
        4.0,
        19.5,
    ]


def test_bin_number_assigns_edge_values_to_upper_bin(spark):
    values = [0.0, 0.3 - 1e-10, 0.3 - 1e-8, 1.0]
    assert evaluate(spark, bin_number(F.col("x"), 0.0, 1.0, 10), x=values) == [
        1,
        4,
        3,
        10,
    ]


def test_linspace_point_matches_numpy(spark):
    point = linspace_point(F.lit(0.523), F.lit(104.5), F.col("i"), 200)
    assert evaluate(spark, point, i=np.arange(200)) == list(
        np.linspace(0.523, 104.5, 200)
    )


def test_student_ids_sort_naturally_beyond_three_digits(spark):
    ids_df = columns(spark, number=[1000, 7, 999, 10**12]).select(
        student_id(F.col("number")).alias("key")
    )
    assert [row.key for row in ids_df.orderBy(*natural_sort_keys("key")).collect()] == [
        "E007",
        "E999",
        "E1000",
        f"E{10**12}",
    ]


def test_normal_quantile_in_all_three_regions(spark):
    p = np.concatenate(
        [np.linspace(0.001, 0.999, 200), 10.0 ** -np.arange(4, 40), [1 - 1e-13]]
    )
    actual = (
        with_normal_quantile(columns(spark, p=p), "z", F.col("p"))
        .orderBy("id")
        .toArrow()["z"]
        .to_pylist()
    )
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(value) for value in p], rel=1e-14
    )


def test_normal_survival_matches_known_values(spark):
    actual = evaluate(
        spark, normal_survival(F.col("z")), z=[0.0, 1.959963984540054, None]
    )
    assert actual == pytest.approx([0.5, 0.025, None])


@pytest.mark.parametrize("confidence", [0.5, 0.95, 0.99])
def test_t_critical_value_within_and_beyond_lookup_table(spark, confidence):
    dof = [1, 2, 3, 10, 148, 200, 201, 5000]
    expected = [naive.student_critical(value, confidence) for value in dof]
    assert evaluate(
        spark, t_critical_value(F.col("df"), confidence), df=dof
    ) == pytest.approx(expected, rel=1e-10)


def test_t_critical_value_matches_published_tables(spark):
    actual = evaluate(
        spark,
        round_half_even(t_critical_value(F.col("df")), 3),
        df=[-2, 0, 1, 3, 30, 10**12],
    )
    assert actual == [None, None, 12.706, 3.182, 2.042, 1.96]


def test_correlation_p_value_across_sample_sizes(spark):
    n = [3, 5, 150, 9_999_999, 10**12]
    t = [naive.student_critical(size - 2) for size in n[:3]] + [
        1.959964222,
        1.959963985,
    ]
    r = [-value / math.sqrt(size - 2 + value**2) for value, size in zip(t, n)]
    p = correlation_p_value(F.col("r"), F.col("n"))
    assert evaluate(spark, p, r=r, n=n) == pytest.approx([0.05] * 5, abs=1e-7)
    assert evaluate(spark, p, r=[1.0, 0.0, None, 0.5], n=[9, 9, 9, 2]) == [
        0.0,
        1.0,
        None,
        None,
    ]


def test_random_draws_are_deterministic_per_row_regardless_of_partitioning(spark):
    def draw_samples(num_partitions: int, seed: int) -> np.ndarray:
        row_key = F.lit(seed), "id"
        df = spark.range(50_000).repartition(num_partitions).orderBy("id")
        samples_df = df.select(
            uniform("a", *row_key),
            standard_normal("a", *row_key),
            standard_normal("b", *row_key),
        )
        return samples_df.toPandas().to_numpy()

    samples = draw_samples(1, 42)
    other_seed_samples = draw_samples(1, 43)
    assert (samples == draw_samples(7, 42)).all()
    assert np.sort(samples[:, 0]) == pytest.approx(np.linspace(0, 1, 50_000), abs=0.01)
    assert np.corrcoef(np.hstack([samples, other_seed_samples]).T) == pytest.approx(
        np.eye(6), abs=0.02
    )


def test_normalized_names_and_seeds_match_known_values(spark):
    expected = {
        "AB": ("AB", 2081),
        "b a": ("AB", 2081),
        "a b c": ("BCA", 65568),
        "Éloïse Dupont": ("DUPONTELOISE", naive.compute_name_seed("DUPONTELOISE")),
        "Jean-Luc Martin": ("LUCMARTINJEAN", naive.compute_name_seed("LUCMARTINJEAN")),
        "Søren": ("RENS", naive.compute_name_seed("RENS")),
        "Straße": ("STRASSE", naive.compute_name_seed("STRASSE")),
        "123": ("", None),
        None: ("", None),
    }
    seeded_df = with_name_seed(columns(spark, name=list(expected)), "name")
    assert {
        row.name: (row.normalized_name, row.seed) for row in seeded_df.collect()
    } == expected


def test_tokenize_name_matches_unicode_decomposition_for_all_characters(spark):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code <= 0xDFFF
    ]
    names = [
        "x".join(characters[start : start + 512])
        for start in range(0, len(characters), 512)
    ]
    assert evaluate(spark, tokenize_name("name"), name=names) == [
        naive.name_words(name) for name in names
    ]
