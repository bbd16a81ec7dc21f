"""Feature preparation queries: label encoding, scaling and train/test splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.operators import preparation, sampling, scaling
from gradelens.plans.lineage import new_staging_path
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MAJOR,
    MEASURES,
    SCHOOL_ID,
    SCHOOL_YEAR,
    SCIENTIFIC,
    STUDENT_ID,
    labelled,
)
from gradelens.sources.json_files import export_json, read_json
from gradelens.sources.tables import read_table


def encode_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each student's features and a binary label that is 1 for the scientific major."""
    students = preparation.nullify_non_finite(
        read_table(spark, sf_dir, "students"), MEASURES
    )
    return preparation.encode_label(students, MAJOR, SCIENTIFIC).select(
        STUDENT_ID, *MEASURES, "label"
    )


def standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale grade and attendance to zero mean and unit variance so they contribute equally to distances."""
    return scaling.standardize_complete_rows(
        read_table(spark, sf_dir, "students"), MEASURES
    ).select(STUDENT_ID, *_z_scores())


def standardize_train_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standardize the train (earlier years) and test (latest year) sets with a saved scaler fitted on train only."""
    students = preparation.filter_complete_rows(
        read_table(spark, sf_dir, "students"), MEASURES
    )
    split_df = sampling.split_by_latest_period(students, SCHOOL_YEAR)
    scaler_path = export_json(
        scaling.fit_scaler(sampling.filter_train_rows(split_df), MEASURES),
        new_staging_path(spark, "scaler"),
    )
    return scaling.standardize(
        split_df, MEASURES, read_json(spark, scaler_path)
    ).select(STUDENT_ID, "split", *_z_scores())


def inverse_standardize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute z-scores within each school, then convert them to original units with a scaler fitted on all schools."""
    students = read_table(spark, sf_dir, "students").filter(
        F.col(SCHOOL_ID).isNotNull()
    )
    school_z_scores = scaling.standardize_complete_rows(students, MEASURES, [SCHOOL_ID])
    rescaled = scaling.inverse_standardize(
        school_z_scores, MEASURES, scaling.fit_scaler(students, MEASURES)
    )
    return rescaled.select(
        STUDENT_ID,
        SCHOOL_ID,
        *_z_scores(),
        F.col(GRADE).alias("common_grade"),
        F.col(ATTENDANCE).alias("common_attendance"),
    )


def stratified_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly split labelled students 70/30 into train and test sets with exact sizes and class proportions."""
    students = labelled(read_table(spark, sf_dir, "students"))
    return sampling.stratified_split(students, STUDENT_ID).select(
        STUDENT_ID, "label", "split"
    )


def _z_scores() -> list[Column]:
    return [F.col(f"{GRADE}_z").alias("grade_z"), F.col(f"{ATTENDANCE}_z")]
