"""Distributed connected components for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradelens.llm.plans import join_group_aggregates, store


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Given (`node`, `root`) edges, return each `node` with the smallest node in its component as `root`.

    The roots themselves get no row. Each task first reduces about `edges_per_task` edges to a star forest. Then,
    until the whole graph is a star forest, every node takes its smallest neighbour as its parent: the edge to the
    parent is redirected to the grandparent, and any other edge moves to the parents of its endpoints. Each iteration
    halves path lengths without increasing the edge count. Edges are checkpointed after every iteration.
    """
    edges = store(
        input_edges.select(*_canonical_edge(F.col("node"), F.col("root"))).distinct()
    )
    n_partitions = edges.count() // edges_per_task + 1
    edges = store(
        edges.repartition(n_partitions).mapInArrow(
            _compute_local_components, "node bigint, root bigint"
        )
    )
    while not _is_star_forest(edges):
        edges = store(_step(edges))
    return edges


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.concatenate(
        [
            np.empty((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots][is_non_root]}
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("as_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("as_root").alias("only_as_root")
    )
    return not degrees.filter("links > 1 AND only_as_root = 0").count()


def _step(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))

    def with_parent(roots: DataFrame) -> DataFrame:
        return roots.join(parents.toDF("root", "above_root"), "root")

    # All edges of a large component converge on one root, so salt that side of the join to avoid skew.
    joined = join_group_aggregates(
        edges, "root", F.col("node"), {}, with_parent, how="left"
    ).join(parents, "node")
    is_parent_edge = F.col("root") == F.col("parent")
    endpoints = _canonical_edge(
        F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent")),
        F.coalesce("above_root", "root"),
    )
    return joined.select(*endpoints).filter("node != root").distinct()


def _canonical_edge(src: Column, dst: Column) -> tuple[Column, Column]:
    return F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
