"""Publish the student table and study reports to fixed paths for external consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.study import ANALYSES, run_study
from gradelens.pupils import BASE_STUDENT_COLUMNS
from gradelens.sources.csv_files import export_csv, read_csv
from gradelens.sources.exports import (
    StagedExport,
    drafting,
    commit_exports,
    write_parquet,
)
from gradelens.sources.json_files import write_json
from gradelens.sources.reports import Report


def export_path(folder: str) -> str:
    return f"{folder}/data/generated/students_data.csv"


def summary_path(folder: str, analysis: str) -> str:
    return f"{folder}/output/{analysis}/results_{analysis}.json"


def table_path(folder: str, analysis: str, table: str) -> str:
    return f"{folder}/output/{analysis}/{table}.parquet"


def publish_study(
    students: DataFrame, folder: str, scope: AnalysisScope = AnalysisScope()
) -> None:
    """Export the students to CSV, run the study on that export, and overwrite the four published reports.

    Each output path is a flat directory of part files. Reports are committed only after all four succeed, so a failed
    study leaves the previous reports alongside the new CSV export. Other files under `folder` are not modified.
    """
    spark = students.sparkSession
    export_df = students.select(*BASE_STUDENT_COLUMNS, *scope.by)
    export_csv(export_df, export_path(folder), keep_empty_text=True)
    with drafting(spark, folder) as staging_path:
        study = run_study(
            read_csv(spark, export_path(folder), export_df.schema.toDDL()),
            staging_path,
            scope,
        )
        staged_exports = [
            _build_drafts(getattr(study, analysis), folder, analysis)
            for analysis in ANALYSES
        ]
        commit_exports(
            spark,
            {
                target: export
                for report_exports in staged_exports
                for target, export in report_exports.items()
            },
        )


def _build_drafts(
    report: Report, folder: str, analysis: str
) -> dict[str, StagedExport]:
    staged_exports = {
        summary_path(folder, analysis): StagedExport(
            report.summary(), write_json, f"{report.path}/summary", "json"
        )
    }
    for name in report.table_names():
        export = StagedExport(
            report.table(name), write_parquet, f"{report.path}/{name}", "parquet"
        )
        staged_exports[table_path(folder, analysis, name)] = export
    return staged_exports
