"""Queries for name normalization, seed derivation and synthetic student generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.names import with_normalized_name
from gradelens.jobs.generation import GROUP_ID, run_generation
from gradelens.operators import preparation
from gradelens.operators.synthesis import (
    sample_bivariate_normal,
    generate_cohorts,
    with_sampled_major,
    with_name_seed,
)
from gradelens.plans.lineage import new_staging_path
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MEASURES,
    STUDENT_ID,
    deduplicate_newcomers,
)
from gradelens.settings import SEED, CohortSpec
from gradelens.sources.tables import read_table


def normalize_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each newcomer's normalized name and its word count."""
    newcomers = deduplicate_newcomers(
        read_table(spark, sf_dir, "newcomers"), "full_name"
    )
    return with_normalized_name(newcomers, "full_name").drop("full_name")


def name_seed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each study group's seed from its leader's name. Names without letters are flagged as rejected."""
    seeded = with_name_seed(read_table(spark, sf_dir, "cohort_specs"), "leader_name")
    return seeded.select(
        GROUP_ID, "normalized_name", "seed", F.col("seed").isNull().alias("rejected")
    )


def synth_correlated_normal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw raw samples from each study group's bivariate normal distribution."""
    samples = sample_bivariate_normal(
        read_table(spark, sf_dir, "cohort_specs"), [F.lit(SEED), GROUP_ID]
    )
    return samples.select(GROUP_ID, "draw_no", "grade_draw", "attendance_draw")


def synth_cohort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate labelled synthetic students for each study group."""
    return generate_cohorts(
        read_table(spark, sf_dir, "cohort_specs"), [GROUP_ID], [F.lit(SEED), GROUP_ID]
    )


def noisy_score_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each student a synthetic major based on the clipped measures and per-student noise."""
    students = _clip_measures(
        preparation.filter_complete_rows(
            read_table(spark, sf_dir, "students"), MEASURES
        )
    )
    return with_sampled_major(students, [F.lit(SEED), STUDENT_ID]).select(
        STUDENT_ID, "base_score", "noise", "drawn_major"
    )


def clip_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip each student's grade and attendance to the configured bounds."""
    return _clip_measures(read_table(spark, sf_dir, "students")).select(
        STUDENT_ID, *MEASURES, "was_clipped"
    )


def generate_and_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate and export each study group's cohort, seeded by its leader's name, and profile the export."""
    profile = run_generation(
        read_table(spark, sf_dir, "cohort_specs"), new_staging_path(spark, "generation")
    )
    return profile.summary().select(
        GROUP_ID,
        "n_rows",
        "first_id",
        "last_id",
        "grade_mean",
        "attendance_mean",
        "n_scientific",
        "n_literary",
    )


def _clip_measures(students: DataFrame, spec: CohortSpec = CohortSpec()) -> DataFrame:
    distributions = {GRADE: spec.grade, ATTENDANCE: spec.attendance}
    return preparation.clip_columns(
        students,
        {name: (dist.minimum, dist.maximum) for name, dist in distributions.items()},
    )
