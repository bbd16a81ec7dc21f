"""DuckDB reference SQL for the queries in `synthesis`."""

from gradelens.queries.shared_sql import FINITE_MEASURES_SQL

CLIP_COLUMNS = f"""
SELECT student_id,
    CASE WHEN average_grade < 4 THEN 4 WHEN average_grade > 19.5 THEN 19.5 ELSE average_grade END AS average_grade,
    CASE WHEN attendance < 55 THEN 55 WHEN attendance > 100 THEN 100 ELSE attendance END AS attendance,
    coalesce(average_grade < 4 OR average_grade > 19.5 OR attendance < 55 OR attendance > 100, false) AS was_clipped
FROM (SELECT student_id, {FINITE_MEASURES_SQL} FROM students)
"""
