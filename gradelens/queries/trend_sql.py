"""DuckDB reference SQL for the queries in `trend` that do not require Student's t-distribution."""

from gradelens.queries.shared_sql import (
    COMPLETE_CTE,
    RESIDUAL_DESC_ORDER,
    RESIDUALS_CTE,
    rounded,
)

OLS_RESIDUALS = (
    f"WITH {RESIDUALS_CTE} SELECT student_id, predicted_grade, residual FROM residuals"
)

RESIDUAL_OUTLIERS = f"""
WITH {RESIDUALS_CTE}
SELECT student_id, attendance, average_grade, exact_residual AS residual, threshold
FROM residuals WHERE abs(exact_residual) > greatest(threshold, 1e-9)
"""

COUNTER_EXAMPLES = f"""
WITH {RESIDUALS_CTE}
SELECT student_id,
    CASE
        WHEN attendance >= median_x AND residual < -threshold THEN 'high_attendance_fail'
        WHEN attendance < median_x AND residual > threshold THEN 'low_attendance_succeed'
    END AS kind,
    row_number() OVER (PARTITION BY kind ORDER BY {RESIDUAL_DESC_ORDER}) AS list_rank,
    attendance, average_grade, predicted_grade, residual, major
FROM residuals WHERE kind IS NOT NULL
"""

TOP_SURPRISES = f"""
WITH {RESIDUALS_CTE}
SELECT row_number() OVER (ORDER BY {RESIDUAL_DESC_ORDER})::INT AS list_rank,
    student_id, attendance, average_grade, predicted_grade, residual, major
FROM residuals QUALIFY list_rank <= 3
"""

EXTREME_THRESHOLDS = f"""
WITH {COMPLETE_CTE},
spread AS (
    SELECT count(*) AS n, min(attendance) AS low, max(attendance) AS high, {rounded("avg(attendance)", 2)} AS mean,
        1.5 * stddev_samp(attendance) AS reach
    FROM complete
)
SELECT n, {rounded("greatest(low, mean - reach)", 1)} AS supported_low,
    {rounded("least(high, mean + reach)", 1)} AS supported_high
FROM spread WHERE n >= 3 AND low < high
"""
