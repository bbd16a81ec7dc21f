"""The scope of a study: either the whole table, or each group with optional per-group settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import EPSILON, finite_or_null
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import join_on_group_keys
from gradelens.pupils import SCHOOL_ID
from gradelens.settings import StudySettings

# Settings that can be overridden per group.
GROUP_SETTINGS = (
    "iqr_multiplier",
    "zscore_threshold",
    "residual_threshold_sigma",
    "pi_half_width_alert",
)


@dataclass(frozen=True)
class AnalysisScope:
    """Grouping keys and settings. `overrides` has one row per group, with the `by` columns and all `GROUP_SETTINGS`."""

    settings: StudySettings = StudySettings()
    by: Sequence[str] = ()
    overrides: DataFrame | None = None

    @classmethod
    def per_school(
        cls, schools: DataFrame | None = None, settings: StudySettings = StudySettings()
    ) -> AnalysisScope:
        """Create a scope grouped by school. Schools are small, so thresholds must be exceeded by a margin."""
        return cls(
            replace(settings, limit_margin=max(settings.limit_margin, EPSILON)),
            (SCHOOL_ID,),
            schools,
        )

    def rows(self, df: DataFrame) -> DataFrame:
        """Drop rows with a null in any grouping key."""
        for key in self.by:
            df = df.filter(F.col(key).isNotNull())
        return df

    def with_settings(self, groups: DataFrame) -> DataFrame:
        """Add the `GROUP_SETTINGS` columns, using a group's override if finite and positive, else the study default."""
        defaults = {
            name: F.lit(float(getattr(self.settings, name))) for name in GROUP_SETTINGS
        }
        if self.overrides is None:
            return groups.withColumns(defaults)

        def resolve_setting(name: str) -> Column:
            return F.when(finite_or_null(name) > 0, F.col(name)).otherwise(
                defaults[name]
            )

        joined = join_on_group_keys(
            groups, self.overrides.select(*self.by, *GROUP_SETTINGS), self.by, "left"
        )
        return keep(
            joined.withColumns(
                {name: resolve_setting(name) for name in GROUP_SETTINGS}
            ),
            self.by,
        )
