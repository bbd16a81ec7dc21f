"""Per-group statistics shared by all analyses, aggregated in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import finite_or_null
from gradelens.jobs.scope import AnalysisScope
from gradelens.operators.comoments import comoment_aggregates, zero_constant_variance
from gradelens.operators.descriptive import QUARTILES, moment_aggregates
from gradelens.operators.evaluation import feature_range_aggregates
from gradelens.operators.preparation import all_finite
from gradelens.operators.quantiles import compute_column_quantiles
from gradelens.operators.scaling import scaler_aggregates
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import CountedKeys, join_on_group_keys
from gradelens.pupils import ATTENDANCE, GRADE, MAJOR, MEASURES, SCIENTIFIC

# Available sections, in order: grade moments, attendance and grade co-moments, feature scaling statistics and
# ranges, class counts for the two majors, and a checksum of the rows.
GRADES, TREND, CLOUD, CLASSES, CHECKSUM = SECTIONS = (
    "grades",
    "trend",
    "cloud",
    "classes",
    "checksum",
)

# Grade column that is populated even when attendance is missing.
_ANY_GRADE = "any_grade"
_QUANTILE_COLUMN_BY_SECTION = {GRADES: _ANY_GRADE, TREND: ATTENDANCE}


class GroupStatistics:
    """Single-pass student aggregates. `table` has one row per group, with a `count` and a struct for each section.

    Each section covers a different subset of students: those with a grade, with both measures, or with a major too.
    Excluded values are masked with nulls instead of being filtered out, so that all sections can share one scan.
    Only the columns required by the requested `sections` are read.

    The `scope` attribute carries the group sizes, so downstream steps do not need to recount them.
    """

    def __init__(
        self,
        students: DataFrame,
        scope: AnalysisScope = AnalysisScope(),
        sections: Sequence[str] = SECTIONS,
    ) -> None:
        self.pupils = scope.rows(students)
        self._masked = self.pupils.select(
            *scope.by, *_masked_section_columns(self.pupils, sections)
        )
        section_structs = (
            F.struct(*_section_aggregates(section)).alias(section)
            for section in sections
        )
        self.table = keep(
            self._masked.groupBy(*scope.by).agg(
                F.count("*").alias("count"), *section_structs
            ),
            scope.by,
        )
        self.scope = (
            replace(scope, by=CountedKeys(scope.by, self.table)) if scope.by else scope
        )
        self._ranked = [
            column
            for section, column in _QUANTILE_COLUMN_BY_SECTION.items()
            if section in sections
        ]
        self._quartiles: DataFrame | None = None
        self._ranking = Lock()

    def grade_summary(self) -> DataFrame:
        """Return summary statistics for the grade, equivalent to `fit_summary`."""
        return join_on_group_keys(
            self._section(GRADES), self._quartiles_of(_ANY_GRADE), self.scope.by
        )

    def comoments(self) -> DataFrame:
        """Return the co-moments of attendance and grade."""
        return zero_constant_variance(self._section(TREND))

    def attendance_medians(self) -> DataFrame:
        """Return the `median` attendance of students with both measures."""
        return self._quartiles_of(ATTENDANCE).select(*self.scope.by, "median")

    def cloud(self) -> DataFrame:
        """Return the `fit_scaler` statistics and `feature_range_aggregates` for the measures."""
        return self._section(CLOUD)

    def classes(self) -> DataFrame:
        """Return the `class_count_aggregates` and `feature_range_aggregates` for rows usable as training data."""
        return self._section(CLASSES)

    def _section(self, name: str) -> DataFrame:
        stats_df = self.table.select(*self.scope.by, f"{name}.*")
        return stats_df.filter(F.col("n") > 0) if self.scope.by else stats_df

    def _quartiles_of(self, column: str) -> DataFrame:
        """Return exact quartiles. They need extra passes, so the first call computes and caches them for both measures."""
        with self._ranking:
            if self._quartiles is None:
                self._quartiles = compute_column_quantiles(
                    self._masked, self._ranked, QUARTILES, self.scope.by
                )
        return self._quartiles.filter(F.col("column_name") == column).drop(
            "column_name"
        )


def _masked_section_columns(
    students: DataFrame, sections: Sequence[str]
) -> list[Column]:
    columns = [finite_or_null(GRADE).alias(_ANY_GRADE)]
    is_complete = all_finite(MEASURES)
    if {TREND, CLOUD, CLASSES} & set(sections):
        columns += [
            F.when(is_complete, F.col(name).cast("double")).alias(name)
            for name in MEASURES
        ]
    if CLASSES in sections:
        columns.append(
            F.when(is_complete, (F.col(MAJOR) == SCIENTIFIC).cast("int")).alias("label")
        )
    if CHECKSUM in sections:
        columns.append(F.xxhash64(*students.columns).alias("digest"))
    return columns


def _section_aggregates(section: str) -> list[Column]:
    if section == GRADES:
        return moment_aggregates(F.col(_ANY_GRADE))
    if section == TREND:
        return comoment_aggregates(ATTENDANCE, GRADE)
    if section == CLOUD:
        return [
            F.count(GRADE).alias("n"),
            *scaler_aggregates(MEASURES),
            *feature_range_aggregates(MEASURES),
        ]
    if section == CLASSES:
        label = F.col("label")
        class_counts = F.count(label).alias("n"), F.count_if(label == 1).alias(
            "n_positive"
        )
        return [*class_counts, *feature_range_aggregates(MEASURES, label.isNotNull())]
    if section == CHECKSUM:
        return [F.bit_xor("digest").alias("digest")]
    raise ValueError(f"a census has the sections {SECTIONS}, not {section!r}")
