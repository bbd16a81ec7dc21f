"""DuckDB reference SQL for the queries in `distribution`."""

from gradelens.queries.shared_sql import (
    FINITE_MEASURES_SQL,
    FLAGGED_GRADES_CTE,
    MAJOR_COUNTS,
    round_columns,
    moments,
    quartiles,
)

PREVIEW_ROWS = f"""
SELECT row_number() OVER (ORDER BY length(student_id), student_id)::INT AS row_no, student_id, {FINITE_MEASURES_SQL}, major
FROM students QUALIFY row_no <= 5
"""

DESCRIBE_TABLE = f"""
WITH pupils AS (SELECT {FINITE_MEASURES_SQL} FROM students),
measures AS (
    SELECT 'average_grade' AS column_name, count(*) AS n_rows, {moments("average_grade")}, {quartiles("average_grade")}
    FROM pupils
    UNION ALL SELECT 'attendance', count(*), {moments("attendance")}, {quartiles("attendance")} FROM pupils
)
SELECT column_name, n_rows, n, {round_columns(2, "mean", "std_dev", "minimum", "q1", "median", "q3", "maximum")}
FROM measures
"""

GRADE_STATS = round_columns(
    2, "mean", "median", "std_dev", "variance", "minimum", "maximum", "value_range"
)

DESCRIPTIVE_STATS = f"WITH {FLAGGED_GRADES_CTE} SELECT n, {GRADE_STATS}, {round_columns(2, 'q1', 'q3', 'iqr')} FROM summary"

IQR_FENCES = f"""
WITH {FLAGGED_GRADES_CTE}
SELECT {round_columns(2, "q1", "q3", "iqr", "lower_bound", "upper_bound")}, 1.5::DOUBLE AS multiplier FROM summary
"""

VALUE_COUNTS = """
SELECT major, count(*) AS n_students, row_number() OVER (ORDER BY count(*) DESC, major) AS list_rank
FROM students WHERE major IS NOT NULL GROUP BY major
"""

HISTOGRAM = f"""
WITH {FLAGGED_GRADES_CTE},
span AS (
    SELECT mean, median, if(value_range = 0, minimum - 0.5, minimum) AS low,
        if(value_range = 0, 1, value_range) AS width
    FROM summary WHERE n > 0
),
bins AS (
    SELECT bin_no::INT AS bin_no, low + width * (bin_no - 1) / 15 AS lower_edge,
        low + width * bin_no / 15 AS upper_edge, {round_columns(2, "mean", "median")}
    FROM span, generate_series(1, 15) AS numbers(bin_no)
)
SELECT bin_no, lower_edge, upper_edge,
    count(*) FILTER (
        average_grade >= lower_edge - 1e-9 AND (average_grade < upper_edge - 1e-9 OR bin_no = 15)
    ) AS n_students,
    mean, median
FROM bins, graded GROUP BY ALL
"""

BOXPLOT_SUMMARY = f"""
WITH {FLAGGED_GRADES_CTE}
SELECT n, q1, median, q3, {round_columns(2, "lower_bound", "upper_bound")},
    least(q1, (SELECT min(average_grade) FROM flagged WHERE type_iqr IS DISTINCT FROM 'low')) AS whisker_low,
    greatest(q3, (SELECT max(average_grade) FROM flagged WHERE type_iqr IS DISTINCT FROM 'high')) AS whisker_high,
    (SELECT count(*) FROM flagged WHERE type_z = 'low') AS n_low_z,
    (SELECT count(*) FROM flagged WHERE type_z = 'high') AS n_high_z
FROM summary
"""

OUTLIERS_IQR = f"""
WITH {FLAGGED_GRADES_CTE}
SELECT student_id, {FINITE_MEASURES_SQL}, major, type_iqr FROM flagged WHERE type_iqr IS NOT NULL
"""

OUTLIERS_ZSCORE = f"""
WITH {FLAGGED_GRADES_CTE}
SELECT student_id, {round_columns(2, "average_grade", "attendance")}, major, {round_columns(2, "z_score")}, type_z
FROM (SELECT * REPLACE ({FINITE_MEASURES_SQL}) FROM flagged) WHERE type_z IS NOT NULL
"""

OUTLIER_METHOD_AGREEMENT = f"""
WITH {FLAGGED_GRADES_CTE}
SELECT coalesce(type_iqr, 'none') AS type_iqr, coalesce(type_z, 'none') AS type_z, count(*) AS n_students,
    {MAJOR_COUNTS}, min(average_grade) AS least_grade, max(average_grade) AS greatest_grade
FROM flagged GROUP BY ALL
"""
