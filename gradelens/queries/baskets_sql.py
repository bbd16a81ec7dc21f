"""DuckDB reference SQL for the queries in `baskets`."""

from gradelens.queries.shared_sql import (
    IQR_BOUNDS,
    average_rank,
    line,
    quartiles,
    side,
    with_residual,
)

_BASKET_VALUE = "sum(l_extendedprice::VARCHAR::DECIMAL(28, 2))::DOUBLE / 1000"

BASKET_VALUE_OUTLIERS = f"""
WITH baskets AS (
    SELECT l_orderkey, {_BASKET_VALUE} AS basket_value FROM lineitem WHERE isfinite(l_extendedprice) GROUP BY l_orderkey
),
fences AS (SELECT {IQR_BOUNDS} FROM (SELECT {quartiles("basket_value")} FROM baskets))
SELECT baskets.*, lower_bound, upper_bound, {side("basket_value", "lower_bound", "upper_bound", 1e-9)} AS type_iqr
FROM baskets, fences WHERE type_iqr IS NOT NULL
"""

BASKET_CORRELATION = f"""
WITH baskets AS (
    SELECT sum(l_quantity::VARCHAR::DECIMAL(28, 2))::DOUBLE AS x, {_BASKET_VALUE} AS y
    FROM lineitem WHERE isfinite(l_quantity) AND isfinite(l_extendedprice) GROUP BY l_orderkey
),
ranked AS (SELECT x, y, {average_rank("x")} AS x_rank, {average_rank("y")} AS y_rank FROM baskets),
figures AS (SELECT {line("x", "y")}, corr(x_rank, y_rank) AS spearman_rho FROM {with_residual("ranked", x="x", y="y")})
SELECT n, pearson_r, spearman_rho, slope, intercept, rmse
FROM (SELECT n FROM figures) LEFT JOIN (FROM figures WHERE pearson_r IS NOT NULL) USING (n)
"""
