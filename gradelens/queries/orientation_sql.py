"""DuckDB reference SQL for the queries in `orientation` that need neither a logistic fit nor a random split."""

from gradelens.queries.shared_sql import (
    CONFUSION_COUNTS,
    ERROR_METRICS,
    FLAGGED_GRADES_CTE,
    LABELLED_CTE,
    RESIDUALS_CTE,
    rounded,
)


def _safe_ratio(numerator: str, denominator: str) -> str:
    return rounded(f"coalesce(({numerator}) / nullif({denominator}, 0), 0)", 4)


def _tree_level_ctes(depth: int) -> str:
    """Build CTEs that pick the best midpoint split for each node in `level_<depth>` and assign rows to child nodes."""
    return f"""cuts_{depth} AS (
    SELECT node_id, ['average_grade', 'attendance'][axis] AS feature,
        if(value / 2 + above / 2 < above, value / 2 + above / 2, value) AS threshold
    FROM (
        SELECT node_id, axis, value, lead(value) OVER along AS above,
            sum(count(*)) OVER along AS left_n, sum(sum(label)) OVER along AS left_ones,
            sum(count(*)) OVER whole - left_n AS right_n, sum(sum(label)) OVER whole - left_ones AS right_ones
        FROM (
            SELECT node_id, label, unnest([1, 2]) AS axis, unnest([average_grade, attendance]) AS value
            FROM level_{depth} WHERE split = 'train'
        )
        GROUP BY node_id, axis, value
        WINDOW whole AS (PARTITION BY node_id, axis), along AS (PARTITION BY node_id, axis ORDER BY value)
    )
    WHERE right_n > 0 AND left_ones + right_ones NOT IN (0, left_n + right_n)
    QUALIFY row_number() OVER (
        PARTITION BY node_id
        ORDER BY left_ones * ((left_n - left_ones) / left_n) + right_ones * ((right_n - right_ones) / right_n),
            axis, value
    ) = 1
),
level_{depth + 1} AS (
    SELECT student_id, average_grade, attendance, label, split, coalesce(
        2 * node_id + (if(feature = 'attendance', attendance, average_grade) > threshold)::INT, node_id
    ) AS node_id
    FROM level_{depth} LEFT JOIN cuts_{depth} USING (node_id)
)"""


_TREE_LEVELS = ", ".join(map(_tree_level_ctes, range(4)))
_NODES = " UNION ALL BY NAME ".join(
    f"SELECT *, {depth} AS depth FROM level_{depth}" for depth in range(5)
)
_SPLITS = " UNION ALL ".join(f"FROM cuts_{depth}" for depth in range(4))

TREE_NODES = f"""
WITH {LABELLED_CTE}, level_0 AS (SELECT *, 'train' AS split, 1 AS node_id FROM labelled), {_TREE_LEVELS}
SELECT node_id, depth, feature, threshold, count(*) AS n_samples, count(*) FILTER (label = 1) AS n_positive,
    n_samples - n_positive AS n_negative, 2 * avg(label) * (1 - avg(label)) AS impurity,
    (n_positive > n_negative)::INT AS prediction
FROM ({_NODES}) LEFT JOIN ({_SPLITS}) USING (node_id)
WHERE node_id >> depth = 1
GROUP BY node_id, depth, feature, threshold
"""

DECISION_TREE = f"""
WITH {LABELLED_CTE},
level_0 AS (
    SELECT *, if(school_year = max(school_year) OVER (), 'test', 'train') AS split, 1 AS node_id
    FROM labelled WHERE school_year IS NOT NULL
),
{_TREE_LEVELS},
leaves AS (SELECT node_id, (avg(label) > 0.5)::INT AS prediction FROM level_4 WHERE split = 'train' GROUP BY node_id)
SELECT student_id, split, label, node_id AS leaf_id, prediction FROM level_4 JOIN leaves USING (node_id)
"""

CONFUSION_MATRIX = f"WITH {LABELLED_CTE} SELECT {CONFUSION_COUNTS} FROM labelled"

CLASSIFICATION_METRICS = f"""
SELECT tn + fp + fn + tp AS n, *, {_safe_ratio("tp + tn", "tn + fp + fn + tp")} AS accuracy,
    {_safe_ratio("tp", "tp + fp")} AS precision_scientific, {_safe_ratio("tp", "tp + fn")} AS recall_scientific,
    {_safe_ratio("2 * tp", "2 * tp + fp + fn")} AS f1_scientific
FROM ({CONFUSION_MATRIX})
"""

ERROR_ANALYSIS = f"SELECT {ERROR_METRICS} FROM ({CONFUSION_MATRIX})"

MISCLASSIFIED_ROWS = f"""
WITH {LABELLED_CTE}
SELECT student_id, if(prediction = 1, 'false_positive', 'false_negative') AS error_kind,
    {rounded("average_grade", 2)} AS grade, {rounded("attendance", 1)} AS attendance
FROM labelled WHERE label <> prediction
"""

STUDENT_REVIEW_LIST = f"""
WITH {FLAGGED_GRADES_CTE}, {RESIDUALS_CTE}, {LABELLED_CTE},
signals AS (
    SELECT student_id, school_id,
        student_id IN (SELECT student_id FROM flagged WHERE type_z IS NOT NULL) AS grade_outlier,
        student_id IN (SELECT student_id FROM residuals WHERE abs(exact_residual) > threshold + 1e-9) AS off_trend,
        student_id IN (SELECT student_id FROM labelled WHERE label <> prediction) AS major_mismatch
    FROM students
)
SELECT *, grade_outlier::INT + off_trend::INT + major_mismatch::INT AS n_signals FROM signals WHERE n_signals > 0
"""
