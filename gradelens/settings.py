"""Configuration and defaults for cohort generation and analysis."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, is_dataclass, replace
from pathlib import Path
from typing import Any

SEED = 42


@dataclass(frozen=True)
class MeasureDistribution:
    """Normal distribution parameters and clipping bounds for a measure."""

    mean: float
    std: float
    minimum: float
    maximum: float


@dataclass(frozen=True)
class CohortSpec:
    """Sampling parameters for a synthetic cohort. The correlation applies before clipping."""

    n_students: int = 150
    grade: MeasureDistribution = MeasureDistribution(
        mean=11.8, std=3.1, minimum=4.0, maximum=19.5
    )
    attendance: MeasureDistribution = MeasureDistribution(
        mean=87.5, std=11.0, minimum=55.0, maximum=100.0
    )
    correlation: float = 0.58


@dataclass(frozen=True)
class OrientationRule:
    """Rule that assigns a student to the scientific major when the weighted score reaches the threshold."""

    grade_weight: float = 0.42
    attendance_weight: float = 0.028
    threshold: float = 7.4
    noise_std: float = 0.85


@dataclass(frozen=True)
class StudySettings:
    """Thresholds and hyperparameters for the four analyses.

    `limit_margin` is the tolerance by which a z-score or residual must exceed its threshold. Small cohorts often
    have a student exactly on a threshold, and the tolerance keeps floating-point error from deciding such cases.
    `grid_points` is the number of points per axis in a decision boundary plot.
    """

    iqr_multiplier: float = 1.5
    zscore_threshold: float = 2.0
    residual_threshold_sigma: float = 1.5
    pi_half_width_alert: float = 4.5
    limit_margin: float = 0.0
    min_clusters: int = 2
    max_clusters: int = 8
    test_size: float = 0.30
    tree_depth: int = 4
    grid_points: int = 300
    seed: int = SEED

    @property
    def cluster_counts(self) -> range:
        return range(self.min_clusters, self.max_clusters + 1)


@dataclass(frozen=True)
class Config:
    """Top-level configuration, with one field per section of the settings file."""

    cohort: CohortSpec = CohortSpec()
    orientation: OrientationRule = OrientationRule()
    study: StudySettings = StudySettings()


def load_config(path: str | Path) -> Config:
    """Load a TOML file whose tables mirror `Config`. Omitted settings keep their defaults."""
    return _apply_overrides(
        Config(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_overrides(defaults: Any, overrides: dict[str, Any]) -> Any:
    changes = {}
    for name, value in overrides.items():
        if name not in vars(defaults):
            raise ValueError(
                f"unknown setting {name!r}; expected one of {sorted(vars(defaults))}"
            )
        default = getattr(defaults, name)
        changes[name] = (
            _apply_overrides(default, value)
            if is_dataclass(default)
            else type(default)(value)
        )
    return replace(defaults, **changes)
