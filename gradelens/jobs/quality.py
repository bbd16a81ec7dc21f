"""Validate the student table against data quality rules before running a study."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import finite_or_null
from gradelens.plans.lookup import join_model
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    LITERARY,
    MAJOR,
    BASE_STUDENT_SCHEMA,
    SCHOOL_ID,
    SCIENTIFIC,
)
from gradelens.sources.editions import publish_parquet
from gradelens.sources.tables import require_columns

# Inclusive valid range for each measure.
VALID_GRADE_RANGE = (0.0, 20.0)
VALID_ATTENDANCE_RANGE = (0.0, 100.0)


@dataclass(frozen=True)
class ValidationResult:
    """Persisted student rows, each with its `broken_rules` and an `outcome` of 'clean' or 'quarantined'."""

    pupils: DataFrame

    def clean(self) -> DataFrame:
        return self.pupils.filter(F.col("outcome") == "clean").drop(
            "outcome", "broken_rules"
        )

    def quarantined(self) -> DataFrame:
        return self.pupils.filter(F.col("outcome") == "quarantined").drop("outcome")

    def summary(self) -> DataFrame:
        """Return the failure count for each `rule_name`, along with the total and clean row counts."""

        def count_failures(rule_name: str) -> Column:
            n_failed = F.count_if(F.array_contains("broken_rules", rule_name))
            return F.struct(
                F.lit(rule_name).alias("rule_name"), n_failed.alias("n_failed")
            )

        totals = self.pupils.agg(
            F.array(*map(count_failures, _build_validation_rules())).alias("failures"),
            F.count("*").alias("n_rows"),
            F.count_if(F.col("outcome") == "clean").alias("n_clean"),
        )
        return totals.select(F.inline("failures"), "n_rows", "n_clean")


def validate_students(
    students: DataFrame, schools: DataFrame, folder: str
) -> ValidationResult:
    """Write each student once, as clean or quarantined. Raises ValueError if a column is missing or has the wrong type."""
    require_columns(students, f"{BASE_STUDENT_SCHEMA}, {SCHOOL_ID} BIGINT")
    require_columns(schools, f"{SCHOOL_ID} BIGINT")
    known_schools = schools.filter(F.col(SCHOOL_ID).isNotNull()).select(
        SCHOOL_ID, F.lit(True).alias("_school_known")
    )
    failed_rules = F.array_remove(
        F.array(
            *(
                F.when(is_violated, rule_name).otherwise("")
                for rule_name, is_violated in _build_validation_rules().items()
            )
        ),
        "",
    )
    validated_df = (
        join_model(students, known_schools, [SCHOOL_ID], "left")
        .withColumn("broken_rules", failed_rules)
        .drop("_school_known")
    )
    outcome = F.when(F.array_size("broken_rules") == 0, "clean").otherwise(
        "quarantined"
    )
    return ValidationResult(
        publish_parquet(validated_df.withColumn("outcome", outcome), folder, "outcome")
    )


def _build_validation_rules() -> dict[str, Column]:
    grade = finite_or_null(GRADE)
    attendance = finite_or_null(ATTENDANCE)
    major = F.col(MAJOR)
    return {
        "grade_missing": grade.isNull(),
        "attendance_missing": attendance.isNull(),
        "grade_out_of_range": ~grade.between(*VALID_GRADE_RANGE),
        "attendance_out_of_range": ~attendance.between(*VALID_ATTENDANCE_RANGE),
        "major_missing": major.isNull(),
        "major_unknown": ~major.isin(SCIENTIFIC, LITERARY),
        "school_unknown": F.col("_school_known").isNull(),
    }
