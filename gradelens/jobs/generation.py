"""Generate reproducible synthetic cohorts seeded by leader name, export them to CSV and profile the export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradelens.functions.numeric import round_half_even
from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.study import Study, run_study
from gradelens.operators.descriptive import PREVIEW_ROWS, describe, value_counts
from gradelens.operators.synthesis import (
    MEASURE_DECIMALS,
    generate_cohorts,
    spec_validation_error,
    student_id,
    with_name_seed,
)
from gradelens.plans.concurrency import run_concurrently
from gradelens.plans.lineage import create_local_df, materialize, stage
from gradelens.plans.lookup import join_on_group_keys
from gradelens.pupils import (
    ATTENDANCE,
    GRADE,
    MAJOR,
    MEASURES,
    SPEC_SCHEMA,
    STUDENT_ID,
    major_counts,
)
from gradelens.settings import CohortSpec, Config, OrientationRule
from gradelens.sources.csv_files import export_csv, read_csv
from gradelens.sources.reports import Report, new_report

GROUP_ID = "group_id"


def run_generation(
    specs: DataFrame, folder: str, rule: OrientationRule = OrientationRule()
) -> Report:
    """Generate a cohort for each valid `SPEC_SCHEMA` row. Output is deterministic for a given name and settings.

    The CSV export is written to `<folder>/cohorts`. The returned profile report is written to `<folder>/profile`,
    with a summary per group and the tables `preview`, `statistics`, `major_counts` and `rejected`.
    """
    validated_specs = materialize(_validate_specs(specs))
    by = [GROUP_ID]
    return _write_profile_report(
        _export_cohorts(validated_specs, by, folder, rule), validated_specs, by, folder
    )


def generate_from_name(
    spark: SparkSession, leader_name: str, folder: str, config: Config = Config()
) -> Report:
    """Generate a single cohort as in `run_generation`. Raises ValueError if the name or settings are invalid."""
    spec = _build_single_spec(spark, leader_name, config.cohort)
    return _write_profile_report(
        _export_cohorts(spec, [], folder, config.orientation), spec, [], folder
    )


def generate_and_study(
    spark: SparkSession, leader_name: str, folder: str, config: Config = Config()
) -> Study:
    """Generate a cohort as in `generate_from_name`, and write a study of the export to `<folder>/study`."""
    spec = _build_single_spec(spark, leader_name, config.cohort)
    students = _export_cohorts(spec, [], folder, config.orientation)
    study, _ = run_concurrently(
        spark,
        lambda: run_study(
            students, f"{folder}/study", AnalysisScope(config.study), fresh=True
        ),
        lambda: _write_profile_report(students, spec, [], folder),
    )
    return study


def compute_measure_statistics(students: DataFrame, *by: str) -> DataFrame:
    """Compute each measure's count, mean, standard deviation, min, max and quartiles, rounded to two decimals."""
    stat_columns = ("mean", "std_dev", "minimum", "q1", "median", "q3", "maximum")
    return describe(students, MEASURES, by).select(
        *by, "column_name", "n", *(round_half_even(name, 2) for name in stat_columns)
    )


def _validate_specs(specs: DataFrame) -> DataFrame:
    """Add each group's seed and a rejection `reason`, which is null for valid specs."""
    name_error = F.when(F.col("seed").isNull(), "name_without_letters")
    return with_name_seed(specs, "leader_name").withColumn(
        "reason", F.coalesce(name_error, spec_validation_error())
    )


def _build_single_spec(
    spark: SparkSession, leader_name: str, cohort: CohortSpec
) -> DataFrame:
    spec = _validate_specs(
        create_local_df(
            spark, [{"leader_name": leader_name, **asdict(cohort)}], SPEC_SCHEMA
        )
    )
    reason = spec.first().reason
    is_empty_cohort = reason == "size_not_positive" and cohort.n_students == 0
    if reason and not is_empty_cohort:
        raise ValueError(f"cannot generate a cohort for {leader_name!r}: {reason}")
    return spec


def _export_cohorts(
    validated_specs: DataFrame, by: Sequence[str], folder: str, rule: OrientationRule
) -> DataFrame:
    """Generate the cohorts, export them to CSV and return the rows read back from the export."""
    cohorts = generate_cohorts(
        validated_specs.filter(F.col("reason").isNull()), by, ["seed"], rule
    ).drop("student_no")
    export_csv(cohorts, f"{folder}/cohorts")
    return stage(
        read_csv(
            validated_specs.sparkSession, f"{folder}/cohorts", cohorts.schema.toDDL()
        )
    )


def _write_profile_report(
    students: DataFrame, validated_specs: DataFrame, by: Sequence[str], folder: str
) -> Report:
    with new_report(students.sparkSession, f"{folder}/profile") as report:
        report.write_tables(
            {
                "preview": students.filter(_student_number() <= PREVIEW_ROWS),
                "statistics": lambda: compute_measure_statistics(students, *by),
                "major_counts": lambda: value_counts(students, MAJOR, by),
                "rejected": validated_specs.filter(F.col("reason").isNotNull()).select(
                    *by, "leader_name", "reason"
                ),
            }
        )
        report.write_summary(
            join_on_group_keys(
                _totals(students, by),
                validated_specs.select(*by, "normalized_name", "seed"),
                by,
            )
        )
    return report


def _student_number() -> Column:
    return F.substr(STUDENT_ID, F.lit(2)).cast("bigint")


def _totals(students: DataFrame, by: Sequence[str]) -> DataFrame:
    def compute_mean(measure: str) -> Column:
        # Scale to integers so the sum is exact in any order, keeping the mean deterministic even on a rounding tie.
        scale = 10 ** MEASURE_DECIMALS[measure]
        return round_half_even(F.avg(F.rint(F.col(measure) * scale)) / scale, 2)

    return students.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        student_id(F.min(_student_number())).alias("first_id"),
        student_id(F.max(_student_number())).alias("last_id"),
        compute_mean(GRADE).alias("grade_mean"),
        compute_mean(ATTENDANCE).alias("attendance_mean"),
        *major_counts(),
    )
