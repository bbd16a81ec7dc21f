"""Aggregation of any number of points into a bounded number of weighted grid cells.

Every row contributes to a cell; there is no sampling. The grid is adaptive: a cell that holds too large
a fraction of its group is subdivided over its own bounding box. Extreme outliers, which stretch the
initial grid, therefore cost an extra pass instead of reducing accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradelens.functions.numeric import (
    stable_mean,
    finite_or_null,
    weighted_mean,
    weighted_variance,
)
from gradelens.plans.groups import split_by_groups, union_all
from gradelens.plans.lineage import keep, materialize
from gradelens.plans.lookup import join_model

# Groups up to this size are not aggregated: each row becomes its own cell.
MAX_EXACT_ROWS = 2500
# Subdivide a cell if its row count exceeds this multiple of the group's rows per budgeted cell.
_OVERFULL_CELL_FACTOR = 64
# Also subdivide it if its group occupies less than this fraction of the cell budget.
_MIN_FILL_RATIO = 0.01
# Offsets grid lines from round fractions of the range, where rounded values would fall exactly on cell boundaries.
_GRID_OFFSET = 0.3819660112501051
_FINE_RADII = 3
_CELLS_PER_RADIUS = 9


def aggregate_to_grid(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    cells: int,
    bounding_boxes: DataFrame | None = None,
) -> DataFrame:
    """Aggregate each group into about `cells` cells per pass. Features must be finite and on a common scale.

    Each cell has an ID (`cell`), the mean of each feature, its row `count`, the rows' mean squared distance to the
    centroid (`spread`), and their bounding box diagonal (`width`). Unaggregated rows have ID 0. Passing each group's
    `count`, `<feature>_low` and `<feature>_extent` as `bounding_boxes` skips the first pass.
    """
    rows = df.select(*by, *features, F.lit(0).cast("bigint").alias("cell"))
    bounding_boxes = (
        aggregate_to_single_cell(rows, features, by)
        if bounding_boxes is None
        else bounding_boxes
    ).withColumn("total", F.col("count"))
    cells_to_refine = bounding_boxes.filter(F.col("count") > MAX_EXACT_ROWS)
    all_groups_large = bounding_boxes.filter(F.col("count") <= MAX_EXACT_ROWS).isEmpty()
    exact_rows = (
        rows.filter(F.lit(False))
        if all_groups_large
        else split_by_groups(rows, cells_to_refine, by)[1]
    )
    parts = [
        exact_rows.withColumns(
            {
                "count": F.lit(1).cast("bigint"),
                "spread": F.lit(0.0),
                "width": F.lit(0.0),
            }
        )
    ]

    keys = list(by)
    while not cells_to_refine.isEmpty():
        gridded = join_model(
            rows,
            _build_subgrids(cells_to_refine, features, keys, cells),
            keys,
            sizes=cells_to_refine,
        )
        rows = gridded.select(*by, *features, "total", _cell_id(features).alias("cell"))
        keys = [*by, "cell"]
        level_cells = rows.groupBy(*keys).agg(
            *_cell_aggregates(features), F.max("total").alias("total")
        )
        level_cells = materialize(
            level_cells.withColumn("crowded", _needs_refinement(features, by, cells))
        )
        parts.append(level_cells.filter(~F.col("crowded")).select(*parts[0].columns))
        cells_to_refine = level_cells.filter("crowded")
        rows = rows.drop("total")
    return union_all(parts)


def aggregate_to_single_cell(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Aggregate each group into a single cell."""
    return keep(df.groupBy(*by).agg(*_cell_aggregates(features)), by)


def condense_around_centres(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    shapes: DataFrame,
    fineness: float = 1.0,
    weight: str | None = None,
) -> DataFrame:
    """Aggregate each group into cells like `aggregate_to_grid`, but in a single pass and without cell IDs.

    `shapes` holds per-group statistics in the format of `aggregate_to_single_cell` and may be approximate.
    The grid is finest within a few radii of a group's centroid; beyond that, cell size doubles as the distance doubles.
    Cell side lengths are divided by `fineness`. A cell's `inertia` is the sum of its rows' squared distances to the
    group centroid. If `weight` is given, rows are weighted by that column.
    """
    centre_cols = [F.col(name).alias(f"{name}_centre") for name in features]
    radius = F.when(
        (F.col("count") > MAX_EXACT_ROWS) & (F.col("spread") > 0), F.sqrt("spread")
    ).alias("_radius")
    points = df.select(*by, *features, *([weight] if weight else []))
    rows = join_model(
        points, shapes.select(*by, radius, *centre_cols), by, sizes=shapes
    )
    offsets = [F.col(name) - F.col(f"{name}_centre") for name in features]
    squared_distance = sum(offset * offset for offset in offsets)
    distance_in_radii = F.sqrt(squared_distance) / F.col("_radius")
    size_factor = F.when(
        distance_in_radii > _FINE_RADII,
        F.pow(2.0, F.ceil(F.log2(distance_in_radii / _FINE_RADII))),
    ).otherwise(1.0)
    bin_indices = (F.rint(offset / F.col("_side") + _GRID_OFFSET) for offset in offsets)
    grid_coords = {
        f"{name}_step": F.coalesce(bin_index, F.col(name))
        for name, bin_index in zip(features, bin_indices)
    }
    gridded = rows.withColumn(
        "_side", F.col("_radius") / (_CELLS_PER_RADIUS * fineness) * size_factor
    ).withColumns(grid_coords)
    inertia = F.sum(
        squared_distance * F.col(weight) if weight else squared_distance
    ).alias("inertia")
    aggregates = (
        _weighted_cell_aggregates(features, F.col(weight))
        if weight
        else _cell_aggregates(features)
    )
    cells = gridded.groupBy(*by, "_side", *grid_coords).agg(*aggregates, inertia)
    return materialize(
        cells.select(*by, *features, "count", "spread", "width", "inertia")
    )


def _cell_aggregates(features: Sequence[str]) -> list[Column]:
    width = _bounding_box_diagonal(features)
    spread = F.when(width > 0, sum(F.var_pop(name) for name in features)).otherwise(0.0)
    aggregates = [
        F.count("*").alias("count"),
        spread.alias("spread"),
        width.alias("width"),
    ]
    for name in features:
        extent = (F.max(name) - F.min(name)).alias(f"{name}_extent")
        aggregates += [
            stable_mean(name).alias(name),
            F.min(name).alias(f"{name}_low"),
            extent,
        ]
    return aggregates


def _weighted_cell_aggregates(features: Sequence[str], weight: Column) -> list[Column]:
    width = _bounding_box_diagonal(features)
    variance = sum(weighted_variance(name, weight) for name in features)
    spread = F.when(width > 0, F.greatest(variance, F.lit(0.0))).otherwise(0.0)
    aggregates = [
        F.sum(weight).alias("count"),
        spread.alias("spread"),
        width.alias("width"),
    ]
    for name in features:
        mean = F.when(F.min(name) == F.max(name), F.min(name)).otherwise(
            weighted_mean(name, weight)
        )
        aggregates.append(mean.alias(name))
    return aggregates


def _bounding_box_diagonal(features: Sequence[str]) -> Column:
    return F.sqrt(sum((F.max(name) - F.min(name)) ** 2 for name in features))


def _max_extent(features: Sequence[str]) -> Column:
    return F.greatest(F.lit(0.0), *(f"{name}_extent" for name in features))


def _build_subgrids(
    cells_to_refine: DataFrame, features: Sequence[str], keys: Sequence[str], cells: int
) -> DataFrame:
    """Build a square subgrid for each cell, allocating the group's cell budget in proportion to row count."""
    cell_budget = F.greatest(
        F.col("count") / F.col("total") * cells, F.lit(float(_OVERFULL_CELL_FACTOR))
    )
    side_length = _max_extent(features) / F.pow(cell_budget, 1 / len(features))
    return cells_to_refine.select(
        *keys,
        "total",
        side_length.alias("_side"),
        *(f"{name}_low" for name in features),
    )


def _cell_id(features: Sequence[str]) -> Column:
    grid_coords = (
        F.try_divide(F.col(name) - F.col(f"{name}_low"), "_side") for name in features
    )
    return F.xxhash64("cell", *(F.floor(coord + _GRID_OFFSET) for coord in grid_coords))


def _needs_refinement(features: Sequence[str], by: Sequence[str], cells: int) -> Column:
    is_overfull = F.col("count") / F.col("total") > _OVERFULL_CELL_FACTOR / cells
    is_sparse_grid = (
        F.count("*").over(Window.partitionBy(*by, "total")) < cells * _MIN_FILL_RATIO
    )
    return (finite_or_null(_max_extent(features)) > 0) & (is_overfull | is_sparse_grid)
