"""In-memory reference implementations of the statistics that share no code with the library."""

from __future__ import annotations

import math
import re
import unicodedata
from dataclasses import dataclass, replace
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd
from numpy.polynomial.polynomial import polyval


def round_or_none(value: float | None, decimals: int) -> float | None:
    return None if value is None else float(np.round(value, decimals))


def name_words(name: str) -> list[str]:
    base_chars = (
        c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn"
    )
    return [token for token in re.split("[^A-Z]", "".join(base_chars).upper()) if token]


def canonical_name(name: str) -> str:
    tokens = name_words(name)
    return "".join(np.roll(tokens, -(len(tokens) // 2)))


def compute_name_seed(canonical: str) -> int:
    modulus = 2**31 - 1
    return (
        sum(
            ord(c) * pow(31, power, modulus)
            for power, c in enumerate(reversed(canonical))
        )
        % modulus
    )


def student_t_central_probability(t: float, df: int) -> float:
    """Return P(|T| <= |t|) using the finite series in Abramowitz and Stegun 26.7.3 and 26.7.4."""
    angle = math.atan(abs(t) / math.sqrt(df))
    powers = np.arange(2 + df % 2, df, 2)
    series = 1 + np.cumprod((powers - 1) / powers * math.cos(angle) ** 2).sum()
    if df % 2 == 0:
        return float(math.sin(angle) * series)
    return float(
        2 / math.pi * (angle + (df > 1) * math.sin(angle) * math.cos(angle) * series)
    )


@cache
def student_critical(df: int, confidence: float = 0.95) -> float:
    low, high = 0.0, 1e4
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if student_t_central_probability(mid, df) < confidence
            else (low, mid)
        )
    return high


def pearson(x: np.ndarray, y: np.ndarray) -> tuple[float | None, float | None]:
    if len(x) < 3 or np.ptp(x) == 0 or np.ptp(y) == 0:
        return None, None
    r, df = float(np.corrcoef(x, y)[0, 1]), len(x) - 2
    return r, (
        0.0
        if abs(r) >= 1
        else 1 - student_t_central_probability(r * math.sqrt(df / (1 - r * r)), df)
    )


def spearman(x: np.ndarray, y: np.ndarray) -> tuple[float | None, float | None]:
    return pearson(pd.Series(x).rank().to_numpy(), pd.Series(y).rank().to_numpy())


def shapiro_wilk(values: np.ndarray) -> tuple[float | None, float | None]:
    x, n = np.sort(values), len(values)
    if n < 3 or x[0] == x[-1]:
        return None, None
    weights = (
        np.array([-math.sqrt(0.5), 0, math.sqrt(0.5)])
        if n == 3
        else _shapiro_weights(n)
    )
    w = min(float(np.corrcoef(weights, x)[0, 1] ** 2), 1 - 1e-16)
    if n == 3:
        return w, max(
            0.0, 6 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        )
    if n <= 11:
        mean = polyval(n, [0.5440, -0.39978, 0.025054, -0.0006714])
        std = math.exp(polyval(n, [1.3822, -0.77857, 0.062767, -0.0020322]))
        return w, 1 - NormalDist(mean, std).cdf(
            -math.log(0.459 * n - 2.273 - math.log(1 - w))
        )
    mean = polyval(math.log(n), [-1.5861, -0.31082, -0.083751, 0.0038915])
    std = math.exp(polyval(math.log(n), [-0.4803, -0.082676, 0.0030302]))
    return w, 1 - NormalDist(mean, std).cdf(math.log(1 - w))


def _shapiro_weights(n: int) -> np.ndarray:
    scores = np.array(
        [NormalDist().inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)]
    )
    corrections = [
        [0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633],
        [0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056],
    ][n <= 5 :]
    n_tail = len(corrections)
    tail = scores[-n_tail:] / np.linalg.norm(scores) + [
        polyval(n**-0.5, coeffs) for coeffs in corrections
    ]
    middle = (
        scores[n_tail:-n_tail]
        / np.linalg.norm(scores[n_tail:-n_tail])
        * math.sqrt(1 - 2 * tail @ tail)
    )
    return np.concatenate([-tail[::-1], middle, tail])


def select_correlation(x: np.ndarray, y: np.ndarray) -> dict:
    """Return the rounded Pearson result if both samples pass the normality test, otherwise the Spearman result."""
    if pearson(x, y)[0] is None:
        return dict.fromkeys(
            ["method_used", "coefficient", "p_value", "strength", "direction"]
        )
    both_normal = shapiro_wilk(x)[1] > 0.05 and shapiro_wilk(y)[1] > 0.05
    r, p = (
        round_or_none(value, 4)
        for value in (pearson if both_normal else spearman)(x, y)
    )
    return {
        "method_used": "Pearson" if both_normal else "Spearman",
        "coefficient": r,
        "p_value": p,
        **describe_correlation(r),
    }


def describe_correlation(r: float) -> dict:
    strength = ["weak", "moderate", "moderate to strong", "strong"][
        np.digitize(abs(r), [0.3, 0.5, 0.7])
    ]
    return {"strength": strength, "direction": "positive" if r > 0 else "negative"}


@dataclass(frozen=True)
class LinearFit:
    n: int
    slope: float
    intercept: float
    rmse: float
    x_mean: float
    ss_x: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> LinearFit | None:
        if len(x) < 3 or np.ptp(x) == 0:
            return None
        slope, intercept = np.polyfit(x, y, 1)
        rmse = np.linalg.norm(y - intercept - slope * x) / math.sqrt(len(x) - 2)
        return cls(len(x), slope, intercept, rmse, x.mean(), x.var() * len(x))

    def published(self) -> LinearFit:
        decimals = {"slope": 4, "intercept": 4, "rmse": 3, "x_mean": 2}
        return replace(
            self,
            **{
                name: round_or_none(getattr(self, name), places)
                for name, places in decimals.items()
            },
        )

    def at(self, x):
        return self.intercept + self.slope * x

    def half_width(self, x):
        leverage = 1 / self.n + (x - self.x_mean) ** 2 / self.ss_x
        return student_critical(self.n - 2) * self.rmse * np.sqrt(1 + leverage)


def standardize(points: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    reference = points if reference is None else reference
    if not len(reference):
        return points
    is_constant = np.ptp(reference, axis=0) == 0
    return (
        points - np.where(is_constant, reference[0], reference.mean(axis=0))
    ) / np.where(is_constant, 1, reference.std(axis=0))


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def silhouette(points: np.ndarray, labels: np.ndarray) -> float | None:
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    if len(sizes) < 2:
        return None
    total, coords = 0.0, points.T.copy()
    for point, label in zip(points, labels):
        distance_sums = np.bincount(
            labels, np.sqrt(((coords - point[:, None]) ** 2).sum(axis=0))
        )
        if sizes[label] > 1:
            intra_dist = distance_sums[label] / (sizes[label] - 1)
            inter_dist = np.delete(distance_sums / sizes, label).min()
            total += (inter_dist - intra_dist) / (max(intra_dist, inter_dist) or 1)
    return float(total / len(points))


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, tolerance: float = 1e-4
) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, 301):
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centroids)
            ]
        )
        shift, centroids = ((new_centroids - centroids) ** 2).sum(), new_centroids
        if shift <= tolerance:
            return centroids, iteration
    return centroids, 300


def inertia(points: np.ndarray, centroids: np.ndarray) -> float:
    return float((pairwise_distances(points, centroids).min(axis=1) ** 2).sum())


def best_inertia(points: np.ndarray, k: int, restarts: int = 10) -> float:
    rng, inertias = np.random.default_rng(1), []
    for _ in range(restarts):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        inertias.append(inertia(points, run_lloyd_kmeans(points, centroids)[0]))
    return min(inertias)


def select_k(
    k_values: list[int], inertias: list[float], silhouettes: list[float]
) -> int:
    second_diffs = np.convolve(inertias, [1, -2, 1], "valid")
    return min(k_values[1 + second_diffs.argmax()], k_values[np.argmax(silhouettes)])


@dataclass(frozen=True)
class Logistic:
    train: np.ndarray
    coefficients: np.ndarray
    objective: float

    @classmethod
    def fit(cls, points: np.ndarray, labels: np.ndarray) -> Logistic | None:
        """Minimize the L2-regularized log loss using a fixed Hessian bound, which is slow but cannot overshoot."""
        if len(set(labels)) < 2:
            return None
        design = np.column_stack([np.ones(len(points)), standardize(points)])
        penalty = np.diag([0.0] + [1.0] * points.shape[1])
        inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + penalty)
        theta, step = np.zeros(design.shape[1]), np.inf
        while np.abs(step).max() > 1e-13:
            step = inv_hessian_bound @ (
                design.T @ (_sigmoid(design @ theta) - labels) + penalty @ theta
            )
            theta = theta - step
        loss = np.logaddexp(0, np.where(labels == 1, -1, 1) * (design @ theta)).sum()
        return cls(points, theta, loss + theta @ penalty @ theta / 2)

    def at_scaled(self, scaled_points: np.ndarray) -> np.ndarray:
        return _sigmoid(self.coefficients[0] + scaled_points @ self.coefficients[1:])

    def probability(self, points: np.ndarray) -> np.ndarray:
        return self.at_scaled(standardize(points, self.train))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


def greedy_tree_leaves(
    points: np.ndarray, labels: np.ndarray, max_depth: int = 4
) -> list[np.ndarray]:
    """Return the labels in each leaf of a greedy Gini decision tree that evaluates every split threshold."""
    splits = []
    for values in points.T if max_depth and 0 < labels.sum() < len(labels) else []:
        unique_values, inverse = np.unique(values, return_inverse=True)
        n_left = np.bincount(inverse).cumsum()[:-1]
        left_positives = np.bincount(inverse, labels).cumsum()[:-1]
        n_right = len(labels) - n_left
        right_positives = labels.sum() - left_positives
        costs = left_positives * (1 - left_positives / n_left) + right_positives * (
            1 - right_positives / n_right
        )
        if len(costs):
            splits.append(
                (costs.round(9).min(), values <= unique_values[costs.round(9).argmin()])
            )
    if not splits:
        return [labels]
    left_mask = min(splits, key=lambda split: split[0])[1]
    return [
        leaf
        for mask in (left_mask, ~left_mask)
        for leaf in greedy_tree_leaves(points[mask], labels[mask], max_depth - 1)
    ]


def impurity(leaves: list[np.ndarray]) -> float:
    return float(
        np.average(
            [2 * leaf.var() for leaf in leaves], weights=[len(leaf) for leaf in leaves]
        )
    )


def parse_roster_line(line: str) -> tuple | None:
    """Parse a CSV line into (id, grade, attendance, major), or return None if the line is invalid."""
    fields = []
    for token in line.split(","):
        in_quotes = fields and fields[-1].count('"') % 2
        fields.append(f"{fields.pop()},{token}" if in_quotes else token)
    values = []
    for field in fields:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            return None
        value = field[1:-1].replace('""', '"') if is_quoted else field
        values.append(None if value in ("", "NA", "N/A", "NaN", "null") else value)
    if (
        len(values) != 4
        or not values[0]
        or any(set(value or "") - set("0123456789+-.eE ") for value in values[1:3])
    ):
        return None
    try:
        measures = [value and float(value) for value in values[1:3]]
    except ValueError:
        return None
    return (
        None
        if {math.inf, -math.inf} & set(measures)
        else (values[0], *measures, values[3])
    )
