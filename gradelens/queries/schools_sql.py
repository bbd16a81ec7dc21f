"""DuckDB reference SQL for the queries in `schools`."""

from gradelens.queries.shared_sql import (
    BOTH_FINITE,
    COMPLETE_CTE,
    CONFUSION_COUNTS,
    ERROR_METRICS,
    LABELLED_CTE,
    RESIDUAL_DESC_ORDER,
    Z_SCORE,
    finite,
    line,
    moments,
    quartiles,
    rounded,
    setting_or_default,
    side,
    with_residual,
)

_FLAGGED_CTE = f"""graded AS (SELECT * FROM students WHERE isfinite(average_grade)),
summary AS (SELECT school_id, {moments("average_grade")}, {quartiles("average_grade")} FROM graded GROUP BY school_id),
limits AS (
    SELECT summary.*, {setting_or_default("zscore_threshold", 2)} AS z_limit, {setting_or_default("iqr_multiplier", 1.5)} AS multiplier,
        q1 - multiplier * (q3 - q1) AS lower_bound, q3 + multiplier * (q3 - q1) AS upper_bound
    FROM summary LEFT JOIN schools USING (school_id)
),
flagged AS (
    SELECT *, {Z_SCORE} AS z_score, {side("average_grade", "lower_bound", "upper_bound", 1e-9)} AS type_iqr,
        {side(Z_SCORE, "-z_limit", "z_limit", 1e-9)} AS type_z
    FROM graded JOIN limits USING (school_id)
)"""

SCHOOL_CENSUS = f"""
SELECT school_id, n_students, n AS n_grades, mean AS grade_mean, std_dev AS grade_std_dev, n_complete,
    attendance_mean, n_labelled, n_scientific
FROM (
    SELECT school_id, count(*) AS n_students, {moments(finite("average_grade"))},
        count(*) FILTER (is_complete) AS n_complete, avg(attendance) FILTER (is_complete) AS attendance_mean,
        count(major) FILTER (is_complete) AS n_labelled,
        count(*) FILTER (is_complete AND major = 'scientific') AS n_scientific
    FROM (SELECT *, {BOTH_FINITE} AS is_complete FROM students WHERE school_id IS NOT NULL) GROUP BY school_id
)
"""

SCHOOL_UNIVARIATE = f"""
WITH {_FLAGGED_CTE}
SELECT school_id, n, mean, std_dev, minimum, q1, median, q3, maximum, lower_bound, upper_bound,
    count(type_iqr) AS n_iqr_outliers, count(type_z) AS n_z_outliers
FROM flagged GROUP BY ALL
"""

SCHOOL_OUTLIERS = f"""
WITH {_FLAGGED_CTE}
SELECT student_id, school_id, average_grade, z_score, type_iqr, type_z
FROM flagged WHERE type_iqr IS NOT NULL OR type_z IS NOT NULL
"""

SCHOOL_COUNTER_EXAMPLES = f"""
WITH {COMPLETE_CTE},
lines AS (
    SELECT school_id, {line()}, median(attendance) AS median_x
    FROM {with_residual("complete", "school_id")} GROUP BY school_id
),
residuals AS (
    SELECT student_id, school_id, attendance >= median_x AS attends_much,
        {rounded("average_grade - (intercept + slope * attendance)", 2)} AS residual,
        {rounded("rmse", 3)} * {setting_or_default("residual_threshold_sigma", 1.5)} + 1e-9 AS threshold
    FROM complete JOIN lines USING (school_id) LEFT JOIN schools USING (school_id)
)
SELECT student_id, school_id,
    CASE
        WHEN attends_much AND residual < -threshold THEN 'high_attendance_fail'
        WHEN NOT attends_much AND residual > threshold THEN 'low_attendance_succeed'
    END AS kind,
    residual, row_number() OVER (PARTITION BY school_id, kind ORDER BY {RESIDUAL_DESC_ORDER}) AS list_rank
FROM residuals WHERE kind IS NOT NULL
"""

SCHOOL_ERROR_ANALYSIS = f"""
WITH {LABELLED_CTE}
SELECT school_id, {ERROR_METRICS}
FROM (SELECT school_id, {CONFUSION_COUNTS} FROM labelled WHERE school_id IS NOT NULL GROUP BY school_id)
"""
