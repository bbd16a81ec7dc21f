"""Run the four analyses as a single resumable study."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.jobs.bivariate import run_bivariate
from gradelens.jobs.census import CHECKSUM, GroupStatistics
from gradelens.jobs.classification import run_classification
from gradelens.jobs.clustering import run_clustering
from gradelens.jobs.scope import AnalysisScope
from gradelens.jobs.univariate import run_univariate
from gradelens.plans.concurrency import run_once, run_concurrently
from gradelens.plans.groups import cached_by_size, union_all
from gradelens.plans.lookup import left_join_all
from gradelens.pupils import BASE_STUDENT_COLUMNS
from gradelens.sources.editions import VersionedDirectory
from gradelens.sources.reports import Report, write_combined_report, open_report

ANALYSES = ("univariate", "bivariate", "clustering", "classification")


@dataclass(frozen=True)
class Study:
    """The four saved reports of a completed study. `groups` lists every group that has students or overrides."""

    scope: AnalysisScope
    groups: DataFrame
    univariate: Report
    bivariate: Report
    clustering: Report
    classification: Report

    def overview(self) -> DataFrame:
        """Return each group's key metrics from the report summaries, with null where a metric is undefined."""
        metrics_by_report = {
            self.univariate: {
                "n_grades": "descriptive_statistics.n",
                "grade_mean": "descriptive_statistics.mean",
                "n_z_outliers": "zscore_detection.n_outliers",
            },
            self.bivariate: {
                "n_complete": "regression.n",
                "method_used": "correlation.method_used",
                "spearman_rho": "correlation.spearman.rho",
                "slope": "regression.slope",
                "globally_unreliable": "reliability.globally_unreliable",
            },
            self.clustering: {
                "n_outliers_in_clusters": "n_z_outliers",
                "k_selected": "k_selection.k_selected",
            },
            self.classification: {
                "n_test": "n_test",
                "selected_model": "selected_model",
                "accuracy": "accuracy",
            },
        }
        summaries = (
            report.summary().select(
                *self.scope.by,
                *(F.col(field).alias(name) for name, field in fields.items()),
            )
            for report, fields in metrics_by_report.items()
        )
        count_columns = [
            name
            for fields in metrics_by_report.values()
            for name in fields
            if name.startswith("n_")
        ]
        return left_join_all(self.groups, summaries, self.scope.by).fillna(
            0, count_columns
        )


def run_study(
    students: DataFrame,
    folder: str,
    scope: AnalysisScope = AnalysisScope(),
    fresh: bool = False,
) -> Study:
    """Run the four analyses, each into its own subfolder, and publish them together to replace the previous study.

    If the previous run was interrupted and had the same rows and settings, its completed reports are reused
    and only the missing ones are computed, unless `fresh` is set. The analyses run concurrently; clustering
    waits for the univariate report only to assign its outliers to clusters.

    `students` is scanned once to cache the required columns, and the analyses share `GroupStatistics`. Regular and
    hot groups are processed separately but written to the same reports, so the many regular ones are shuffled only once.
    """
    with cached_by_size(
        scope.rows(students).select(*scope.by, *BASE_STUDENT_COLUMNS), scope.by
    ) as subsets:
        subset_stats = [GroupStatistics(subset, scope) for subset in subsets]
        stats_df = union_all(stats.table for stats in subset_stats)
        with VersionedDirectory(students.sparkSession, folder).publish(
            _compute_resume_key(stats_df, scope), fresh
        ) as version_dir:
            reports = _run_missing_analyses(subset_stats, version_dir)
    groups = stats_df.select(*scope.by)
    if scope.overrides is not None:
        groups = groups.union(scope.rows(scope.overrides).select(*scope.by)).distinct()
    return Study(scope, groups, *reports)


def _run_missing_analyses(
    subset_stats: Sequence[GroupStatistics], version_dir: str
) -> list[Report]:
    """Compute the reports missing from `version_dir`, and return all four."""
    spark = subset_stats[0].pupils.sparkSession

    def get_or_create_report(name: str, analysis: Callable[..., Report]) -> Report:
        folder = f"{version_dir}/{name}"
        writers = [
            partial(analysis, stats.pupils, scope=stats.scope, census=stats)
            for stats in subset_stats
        ]
        return open_report(spark, folder) or write_combined_report(
            spark, folder, writers
        )

    get_univariate = run_once(
        lambda: get_or_create_report("univariate", run_univariate)
    )
    univariate, clustering, bivariate, classification = run_concurrently(
        spark,
        get_univariate,
        lambda: get_or_create_report(
            "clustering",
            partial(run_clustering, outlier_source=lambda: get_univariate().path),
        ),
        lambda: get_or_create_report("bivariate", run_bivariate),
        lambda: get_or_create_report("classification", run_classification),
    )
    return [univariate, bivariate, clustering, classification]


def _compute_resume_key(stats_df: DataFrame, scope: AnalysisScope) -> str:
    """Build a key from the settings and a checksum of the rows, so reports from different inputs are never mixed."""

    def compute_checksum(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())

    group_checksums = stats_df.select(*scope.by, "count", f"{CHECKSUM}.*")
    input_checksum = (
        compute_checksum(group_checksums)
        if scope.by
        else tuple(group_checksums.first())
    )
    return repr(
        (
            input_checksum,
            scope.overrides and compute_checksum(scope.overrides),
            scope.settings,
            list(scope.by),
        )
    )
