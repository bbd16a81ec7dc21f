"""Column names, table schemas and shared transformations for the student data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.operators.preparation import filter_complete_rows, encode_label
from gradelens.plans.copies import deduplicate_by_key
from gradelens.settings import OrientationRule

STUDENT_ID = "student_id"
GRADE = "average_grade"
ATTENDANCE = "attendance"
MAJOR = "major"
SCHOOL_ID = "school_id"
SCHOOL_YEAR = "school_year"
NEWCOMER_ID = "newcomer_id"

MEASURES = (GRADE, ATTENDANCE)
BASE_STUDENT_COLUMNS = (STUDENT_ID, GRADE, ATTENDANCE, MAJOR)

SCIENTIFIC = "scientific"
LITERARY = "literary"

# Profile names by centroid, in order: both measures above average, both below, only grade above, all other cases.
PROFILE_NAMES = (
    "High-performing, highly attentive",
    "Struggling students",
    "Irregular high-performers",
    "Attentive but mediocre performers",
)

BASE_STUDENT_SCHEMA = (
    "student_id STRING, average_grade DOUBLE, attendance DOUBLE, major STRING"
)
STUDENT_SCHEMA = f"{BASE_STUDENT_SCHEMA}, school_id BIGINT, school_year INT"
NEWCOMER_SCHEMA = (
    "newcomer_id BIGINT, full_name STRING, average_grade DOUBLE, attendance DOUBLE, teacher_advice STRING, "
    "school_id BIGINT, enrolled_at TIMESTAMP_NTZ, sent_at TIMESTAMP_NTZ"
)
UPDATE_SCHEMA = (
    f"update_id BIGINT, {STUDENT_SCHEMA}, withdrawn BOOLEAN, changed_at TIMESTAMP_NTZ, "
    "sent_at TIMESTAMP_NTZ, remark STRING"
)
ROSTER_LINE_SCHEMA = "file_id BIGINT, line_no BIGINT, line_text STRING"
SCHOOL_SCHEMA = (
    "school_id BIGINT, school_name STRING, iqr_multiplier DOUBLE, zscore_threshold DOUBLE, "
    "residual_threshold_sigma DOUBLE, pi_half_width_alert DOUBLE"
)
ARCHIVED_REPORT_SCHEMA = (
    "report_id BIGINT, school_id BIGINT, saved_at TIMESTAMP_NTZ, report_json STRING"
)
ANCHOR_SCHEMA = "anchor_id BIGINT, average_grade DOUBLE, attendance DOUBLE"
_DISTRIBUTION_TYPE = (
    "STRUCT<mean: DOUBLE, std: DOUBLE, minimum: DOUBLE, maximum: DOUBLE>"
)
SPEC_SCHEMA = f"group_id BIGINT, leader_name STRING, n_students BIGINT, grade {_DISTRIBUTION_TYPE}, attendance {_DISTRIBUTION_TYPE}, correlation DOUBLE"


def labelled(students: DataFrame) -> DataFrame:
    """Return students with complete measures and a major for training, with `label` 1 for the scientific major."""
    complete_df = filter_complete_rows(students, MEASURES).filter(
        F.col(MAJOR).isNotNull()
    )
    return encode_label(complete_df, MAJOR, SCIENTIFIC)


def major_name(is_scientific: Column) -> Column:
    """Map a boolean column to the major name, preserving nulls."""
    return F.when(is_scientific, SCIENTIFIC).when(~is_scientific, LITERARY)


def major_counts() -> list[Column]:
    """Return the `n_scientific`, `n_literary` and `n_other` aggregates. `n_other` includes null majors."""
    n_scientific, n_literary = (
        F.count_if(F.col(MAJOR) == name) for name in (SCIENTIFIC, LITERARY)
    )
    return [
        n_scientific.alias("n_scientific"),
        n_literary.alias("n_literary"),
        (F.count("*") - n_scientific - n_literary).alias("n_other"),
    ]


def orientation_score(rule: OrientationRule = OrientationRule()) -> Column:
    """Return the rule's weighted sum of grade and attendance, without noise."""
    return rule.grade_weight * F.col(GRADE) + rule.attendance_weight * F.col(ATTENDANCE)


def rule_prediction(rule: OrientationRule = OrientationRule()) -> Column:
    """Return 1 if the rule predicts the scientific major, otherwise 0."""
    return (orientation_score(rule) >= rule.threshold).cast("int")


def with_rule_prediction(
    students: DataFrame, rule: OrientationRule = OrientationRule()
) -> DataFrame:
    """Return the labelled students with a rule-based `prediction` column."""
    return labelled(students).withColumn("prediction", rule_prediction(rule))


def deduplicate_newcomers(newcomers: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate newcomers by ID, selecting only `columns` before the shuffle. Supports streaming input."""
    return deduplicate_by_key(newcomers.select(NEWCOMER_ID, *columns), NEWCOMER_ID)
