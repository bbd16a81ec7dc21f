"""Clustering around anchors: a small set of predefined centroids, such as manually defined profiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.functions.numeric import as_non_nullable
from gradelens.operators.kmeans import (
    MAX_ITERATIONS,
    centroid_columns,
    aggregate_clusters,
    with_nearest_centroid,
)
from gradelens.operators.preparation import filter_complete_rows
from gradelens.operators.scaling import inverse_standardize, scaled_names, standardize
from gradelens.plans.lineage import cached, create_local_df

MAX_ANCHORS = 10_000
# Convergence threshold: refinement stops once an iteration's sum of squared centroid shifts is at most this value.
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Anchors:
    """Anchors sorted by integer id, with the scaler applied before computing distances."""

    features: Sequence[str]
    scaler: DataFrame
    ids: np.ndarray
    centres: np.ndarray

    @classmethod
    def load(
        cls, anchors_df: DataFrame, features: Sequence[str], scaler: DataFrame
    ) -> Anchors:
        """Load anchors from a table of `anchor_id` and unscaled features, skipping rows with missing features."""
        scaled_cols = scaled_names(features)
        complete_df = filter_complete_rows(
            standardize(anchors_df, features, scaler), scaled_cols
        )
        rows = sorted(
            complete_df.select("anchor_id", *scaled_cols).take(MAX_ANCHORS + 1)
        )
        if len(rows) > MAX_ANCHORS:
            raise ValueError(
                f"every row is compared with every anchor, so at most {MAX_ANCHORS} are accepted"
            )
        centroids = np.array([row[1:] for row in rows]).reshape(
            len(rows), len(features)
        )
        return cls(
            features,
            scaler,
            np.array([row[0] for row in rows], dtype=np.int64),
            centroids,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the complete rows with their nearest `anchor_id` (lowest id on ties) and the scaled `distance` to it.

        This is a plain projection, so `df` may be a streaming DataFrame. The result is empty if there are no anchors.
        """
        nearest = self._nearest(self._scale(df)).filter(F.lit(len(self.ids) > 0))
        anchor_id = as_non_nullable(F.get(F.lit(self.ids), F.col("cluster")))
        labelled = nearest.withColumns(
            {"anchor_id": anchor_id, "distance": F.sqrt("squared_distance")}
        )
        return labelled.drop("cluster", "squared_distance")

    def refine(self, df: DataFrame, max_iterations: int = MAX_ITERATIONS) -> DataFrame:
        """Run k-means on all complete rows, initialized from the anchors. Empty clusters keep their centroid.

        Returns each `anchor_id` with its final centroid in scaled and original units, its cluster's `count` and
        `inertia`, and the number of `iterations`. Each iteration is one pass that collects a row per anchor.
        """
        scaled_cols = scaled_names(self.features)
        anchors = self
        iterations = 0
        with cached(self._scale(df).select(*scaled_cols)) as points:
            while len(self.ids) and iterations < max_iterations:
                means = anchors.centres.copy()
                for row in (
                    aggregate_clusters(anchors._nearest(points), scaled_cols, [])
                    .select("cluster", *scaled_cols)
                    .collect()
                ):
                    means[row.cluster] = row[1:]
                squared_shift = ((means - anchors.centres) ** 2).sum()
                anchors, iterations = replace(anchors, centres=means), iterations + 1
                if squared_shift <= TOLERANCE:
                    break

        cluster_stats = aggregate_clusters(anchors._nearest(self._scale(df)), [], [])
        result = (
            anchors._as_table()
            .join(cluster_stats, "cluster", "left")
            .fillna(0, ["count", "inertia"])
        )
        return result.drop("cluster").withColumn("iterations", F.lit(iterations))

    def _scale(self, df: DataFrame) -> DataFrame:
        return standardize(
            filter_complete_rows(df, self.features), self.features, self.scaler
        )

    def _nearest(self, points: DataFrame) -> DataFrame:
        scaled_cols = scaled_names(self.features)
        centroids: dict[str, Column] = dict(
            zip(centroid_columns(scaled_cols), map(F.lit, self.centres.T))
        )
        return with_nearest_centroid(
            points.withColumns(centroids), scaled_cols, max(len(self.ids), 1)
        ).drop(*centroids)

    def _as_table(self) -> DataFrame:
        scaled_cols = scaled_names(self.features)
        rows = [
            {
                "cluster": cluster,
                "anchor_id": anchor_id,
                **dict(zip(scaled_cols, centroid)),
            }
            for cluster, (anchor_id, centroid) in enumerate(zip(self.ids, self.centres))
        ]
        schema = ", ".join(
            [
                "cluster INT",
                "anchor_id BIGINT",
                *(f"{name} DOUBLE" for name in scaled_cols),
            ]
        )
        return inverse_standardize(
            create_local_df(self.scaler.sparkSession, rows, schema),
            self.features,
            self.scaler,
        )
