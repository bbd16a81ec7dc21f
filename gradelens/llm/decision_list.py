"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown by information gain on two thirds of the uncovered examples and pruned on the remaining third,
as in IREP and RIPPER (Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def covers[Values: (np.ndarray, Column)](
        self, features: Mapping[str, Values]
    ) -> Values:
        return reduce(
            operator.and_,
            (
                condition.holds(features[condition.feature])
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], features: Mapping[str, Column]) -> Column:
    """Build a single CASE expression that returns the text of the first matching rule, or null if none matches."""
    empty_case = F.when(F.lit(False), F.lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.covers(features), str(rule)), rules, empty_case
    )


def learn_rules(
    features: Features, labels: np.ndarray, min_precision: float, min_cover: int
) -> list[Rule]:
    """Learn rules for the positive class of the boolean `labels`, best first.

    Learning stops at the first rule that covers fewer than `min_cover` new positives, or whose holdout precision is
    below `min_precision`. Training precision is used if the rule covers no holdout examples.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), bool)
    while (uncovered & labels).sum() >= min_cover:
        holdout = _holdout_mask(uncovered & labels) | _holdout_mask(uncovered & ~labels)
        conditions = _grow_rule(features, labels, uncovered & ~holdout)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, holdout)
        covered = rule.covers(features) & uncovered
        eval_mask = covered & holdout if (covered & holdout).any() else covered
        if (
            labels[covered].sum() < min_cover
            or labels[eval_mask].mean() < min_precision
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _holdout_mask(mask: np.ndarray) -> np.ndarray:
    return mask & (np.cumsum(mask) % 3 == 0)


def _grow_rule(
    features: Features, labels: np.ndarray, covered: np.ndarray
) -> tuple[Condition, ...]:
    """Greedily add the highest-gain condition until no negatives are covered or no condition has positive gain."""
    conditions = []
    while labels[covered].any() and not labels[covered].all():
        candidates = (
            _find_best_split(name, values[covered], labels[covered])
            for name, values in features.items()
        )
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features[condition.feature])
    return tuple(conditions)


def _find_best_split(
    feature: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return (gain, margin, condition) for the best midpoint split of one feature.

    The margin is the gap around the threshold in standard deviations, and is used to break ties.
    """
    uniques, codes = np.unique(values, return_inverse=True)
    if len(uniques) < 2:
        return 0.0, 0.0, None
    rows_below = np.cumsum(np.bincount(codes))[:-1]
    pos_below = np.cumsum(np.bincount(codes, labels))[:-1]
    n_rows = np.stack([rows_below, len(values) - rows_below])
    n_pos = np.stack([pos_below, labels.sum() - pos_below])
    gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_rows / labels.mean())
    above, split_idx = np.unravel_index(gains.argmax(), gains.shape)
    low, high = uniques[split_idx : split_idx + 2]
    return (
        gains.max(),
        (high - low) / values.std(),
        Condition(feature, bool(above), float((low + high) / 2)),
    )


def _prune_rule(
    conditions: tuple[Condition, ...],
    features: Features,
    labels: np.ndarray,
    holdout: np.ndarray,
) -> Rule:
    """Return the shortest prefix with the best `holdout` score, counting each false positive as two errors."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[rule.covers(features) & holdout]
        return covered_labels.sum() - 2 * (~covered_labels).sum()

    return max(
        (Rule(conditions[:length]) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
