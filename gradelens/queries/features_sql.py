"""DuckDB reference SQL for the queries in `features`."""

from gradelens.queries.shared_sql import (
    COMPLETE_CTE,
    FINITE_MEASURES_SQL,
    SCALERS,
    Z_SCORES,
)

ENCODE_LABEL = f"""
SELECT student_id, {FINITE_MEASURES_SQL}, coalesce(major = 'scientific', false)::INT AS label FROM students
"""

STANDARDIZE = f"WITH {COMPLETE_CTE} SELECT student_id, {Z_SCORES} FROM complete, (SELECT {SCALERS} FROM complete)"

STANDARDIZE_TRAIN_TEST = f"""
WITH {COMPLETE_CTE},
dated AS (
    SELECT *, if(school_year = max(school_year) OVER (), 'test', 'train') AS split
    FROM complete WHERE school_year IS NOT NULL
)
SELECT student_id, split, {Z_SCORES} FROM dated, (SELECT {SCALERS} FROM dated WHERE split = 'train')
"""

INVERSE_STANDARDIZE = f"""
WITH {COMPLETE_CTE},
pupils AS (SELECT * FROM complete WHERE school_id IS NOT NULL),
scaled AS (
    SELECT student_id, school_id, {Z_SCORES}
    FROM pupils JOIN (SELECT school_id, {SCALERS} FROM pupils GROUP BY school_id) USING (school_id)
)
SELECT scaled.*, grade_z * grade_scale + grade_mean AS common_grade,
    attendance_z * attendance_scale + attendance_mean AS common_attendance
FROM scaled, (SELECT {SCALERS} FROM pupils)
"""
