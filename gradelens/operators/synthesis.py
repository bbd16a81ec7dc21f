"""Synthetic cohort generation at any scale from a table of specs.

Each spec row has `n_students`, `correlation`, and the structs `grade` and `attendance` with fields `mean`, `std`,
`minimum` and `maximum`. Every sample is a deterministic function of the seed columns and the student number, so a
cohort does not depend on how its rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.draws import standard_normal
from gradelens.functions.names import seed_from_name, with_normalized_name
from gradelens.functions.numeric import clip, round_half_even
from gradelens.operators.preparation import all_finite
from gradelens.plans.expansion import explode_large_range
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MAJOR,
    STUDENT_ID,
    major_name,
    orientation_score,
)
from gradelens.settings import OrientationRule

# Number of decimal places each measure is rounded to.
MEASURE_DECIMALS = {GRADE: 2, ATTENDANCE: 1}

_DISTRIBUTION_NAMES = ("grade", "attendance")


def with_name_seed(df: DataFrame, name: str) -> DataFrame:
    """Add `normalized_name` and its `seed`, which is null for a name without letters."""
    normalized = with_normalized_name(df, F.coalesce(name, F.lit(""))).drop("n_words")
    return normalized.withColumn("seed", seed_from_name("normalized_name"))


def spec_validation_error() -> Column:
    """Return the error code of the first check a spec row fails, or null if the row is valid."""
    param_cols = [
        f"{dist}.{field}"
        for dist in _DISTRIBUTION_NAMES
        for field in ("mean", "std", "minimum", "maximum")
    ]
    grade, attendance = map(F.col, _DISTRIBUTION_NAMES)
    checks = {
        "missing_number": all_finite(["n_students", "correlation", *param_cols]),
        "size_not_positive": F.col("n_students") > 0,
        "std_not_positive": (grade.std > 0) & (attendance.std > 0),
        "limits_reversed": (grade.minimum <= grade.maximum)
        & (attendance.minimum <= attendance.maximum),
        "correlation_out_of_range": F.abs("correlation") < 1,
    }
    return F.coalesce(
        *(
            F.when(~is_valid.eqNullSafe(True), error_code)
            for error_code, is_valid in checks.items()
        )
    )


def sample_bivariate_normal(
    specs: DataFrame, seed: Sequence[Column | str]
) -> DataFrame:
    """Explode each valid spec into `n_students` rows with a 1-based `draw_no`, and sample
    `grade_draw` and `attendance_draw` from the spec's bivariate normal distribution.
    """
    rows = explode_large_range(
        specs.filter(spec_validation_error().isNull()),
        "draw_no",
        1,
        F.col("n_students"),
    )
    with_normals = rows.withColumns(
        {
            f"_{dist}": standard_normal(dist, *seed, "draw_no")
            for dist in _DISTRIBUTION_NAMES
        }
    )
    rho = F.col("correlation")
    grade_z = F.col("_grade")
    attendance_z = rho * grade_z + F.sqrt(1 - rho * rho) * F.col("_attendance")
    return with_normals.withColumns(
        {
            "grade_draw": F.col("grade.mean") + F.col("grade.std") * grade_z,
            "attendance_draw": F.col("attendance.mean")
            + F.col("attendance.std") * attendance_z,
        }
    ).drop("_grade", "_attendance")


def with_sampled_major(
    students: DataFrame,
    seed: Sequence[Column | str],
    rule: OrientationRule = OrientationRule(),
) -> DataFrame:
    """Add the rule's `base_score`, Gaussian `noise` determined by the seed columns, and the resulting `drawn_major`."""
    noise = rule.noise_std * standard_normal("noise", *seed)
    scored = students.withColumns(
        {"base_score": orientation_score(rule), "noise": noise}
    )
    return scored.withColumn(
        "drawn_major",
        major_name(F.col("base_score") + F.col("noise") >= rule.threshold),
    )


def generate_cohorts(
    specs: DataFrame,
    by: Sequence[str],
    seed: Sequence[Column | str],
    rule: OrientationRule = OrientationRule(),
) -> DataFrame:
    """Generate the students for each valid spec, returning its `by` columns, `student_no` and the student columns.

    The major is assigned from the clipped measures before they are rounded.
    """

    def clip_sample(dist: str) -> Column:
        return clip(f"{dist}_draw", F.col(f"{dist}.minimum"), F.col(f"{dist}.maximum"))

    samples = sample_bivariate_normal(specs, seed).withColumns(
        {GRADE: clip_sample("grade"), ATTENDANCE: clip_sample("attendance")}
    )
    return with_sampled_major(samples, [*seed, "draw_no"], rule).select(
        *by,
        F.col("draw_no").alias("student_no"),
        student_id(F.col("draw_no")).alias(STUDENT_ID),
        *(
            round_half_even(name, decimals)
            for name, decimals in MEASURE_DECIMALS.items()
        ),
        F.col("drawn_major").alias(MAJOR),
    )


def student_id(number: Column) -> Column:
    """Format a student ID as "E" followed by the number, zero-padded to at least three digits."""
    digits = number.cast("string")
    return F.concat(
        F.lit("E"), F.lpad(digits, F.greatest(F.length(digits), F.lit(3)), "0")
    )
