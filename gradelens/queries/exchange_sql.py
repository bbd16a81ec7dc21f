"""DuckDB reference SQL for the queries in `exchange`."""

from gradelens.queries.shared_sql import (
    ARCHIVED_OUTLIERS_CTE,
    FINITE_MEASURES_SQL,
    MERGED_CTE,
    ROSTER_LINES_CTE,
    TRIMMED_ROSTER_LINES_CTE,
    Z_SCORE,
    moments,
    number,
)

CSV_SCAN = f"""
WITH {ROSTER_LINES_CTE}
SELECT file_id, line_no, if(status = 'ok', fields[1], NULL) AS student_id,
    if(status = 'ok', grade, NULL) AS average_grade, if(status = 'ok', presence, NULL) AS attendance,
    if(status = 'ok', fields[4], NULL) AS major, status
FROM parsed
"""

CSV_TYPE_INFERENCE = f"""
WITH {ROSTER_LINES_CTE},
cells AS (
    SELECT file_id, unnest(['student_id', 'average_grade', 'attendance', 'major']) AS column_name,
        unnest(fields) AS text
    FROM parsed WHERE fields IS NOT NULL
)
SELECT file_id, column_name,
    CASE
        WHEN bool_and(coalesce(regexp_full_match(text, ' *[+-]?[0-9]{{1,18}} *'), false)) THEN 'bigint'
        WHEN bool_and(text IS NULL OR {number("text")} IS NOT NULL) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(text) AS n_values, count(*) - count(text) AS n_missing
FROM cells GROUP BY file_id, column_name
"""

CSV_SINK = f"SELECT student_id, {FINITE_MEASURES_SQL}, nullif(major, '') AS major FROM students"

JSON_REPORT_SINK = f"""
WITH graded AS (SELECT * FROM students WHERE isfinite(average_grade)),
summary AS (SELECT school_id, {moments("average_grade")} FROM graded GROUP BY school_id),
outliers AS (
    SELECT school_id, list(student_id ORDER BY student_id) AS ids
    FROM graded JOIN summary USING (school_id) WHERE abs({Z_SCORE}) > 2 + 1e-9 GROUP BY school_id
)
SELECT school_id, school_name, coalesce(n, 0) AS n, mean, std_dev, coalesce(len(ids), 0) AS n_outliers,
    coalesce(ids, []) AS outlier_ids
FROM schools LEFT JOIN summary USING (school_id) LEFT JOIN outliers USING (school_id)
"""

JSON_REPORT_PAGES = f"""
WITH reports AS (SELECT *, greatest((n_outliers + 999) // 1000, 1) AS n_pages FROM ({JSON_REPORT_SINK})),
pages AS (SELECT *, unnest(generate_series(1, n_pages)) AS page FROM reports)
SELECT school_id, school_name, page, n_pages, n, mean, std_dev, n_outliers,
    list_slice(outlier_ids, 1000 * page - 999, 1000 * page) AS outlier_ids
FROM pages
"""

JSON_REPORT_SCAN = f"""
WITH {ARCHIVED_OUTLIERS_CTE}
SELECT report_id, status, len(outlier_ids) AS n_outliers, outlier_ids FROM archived
"""

ROSTER_FILE_REPORTS = f"""
WITH {TRIMMED_ROSTER_LINES_CTE},
grades AS (
    SELECT file_id, grade AS average_grade FROM parsed WHERE status = 'ok'
    UNION ALL SELECT DISTINCT file_id, NULL FROM roster_lines
),
summary AS (SELECT file_id, {moments("average_grade")}, median(average_grade) AS median FROM grades GROUP BY file_id)
SELECT file_id, n, mean, median, std_dev, minimum, maximum,
    count(*) FILTER (abs({Z_SCORE}) > 2 + 1e-9) AS n_z_outliers
FROM grades JOIN summary USING (file_id) GROUP BY ALL
"""

ROSTER_FOLDER_IMPORT = f"""
WITH {TRIMMED_ROSTER_LINES_CTE}
SELECT fields[1] AS student_id, grade AS average_grade, presence AS attendance, fields[4] AS major,
    if(grade IS NULL, fields[2], NULL) AS bad_grade, if(presence IS NULL, fields[3], NULL) AS bad_attendance,
    file_id, count(*) OVER (PARTITION BY student_id) AS n_lines
FROM parsed WHERE student_id <> 'student_id'
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY file_id DESC, line_no DESC) = 1
"""

STUDENT_QUALITY_CHECK = f"""
WITH pupils AS (SELECT {FINITE_MEASURES_SQL}, major, school_id FROM students),
marked AS (
    SELECT list_filter([
        CASE WHEN average_grade IS NULL THEN 'grade_missing' END,
        CASE WHEN attendance IS NULL THEN 'attendance_missing' END,
        CASE WHEN average_grade NOT BETWEEN 0 AND 20 THEN 'grade_out_of_range' END,
        CASE WHEN attendance NOT BETWEEN 0 AND 100 THEN 'attendance_out_of_range' END,
        CASE WHEN major IS NULL THEN 'major_missing' END,
        CASE WHEN major NOT IN ('scientific', 'literary') THEN 'major_unknown' END,
        CASE WHEN schools.school_id IS NULL THEN 'school_unknown' END
    ], lambda name: name IS NOT NULL) AS broken
    FROM pupils LEFT JOIN schools ON pupils.school_id = schools.school_id
)
SELECT rule_name, (SELECT count(*) FROM marked WHERE list_contains(broken, rule_name)) AS n_failed,
    (SELECT count(*) FROM marked) AS n_rows, (SELECT count(*) FROM marked WHERE len(broken) = 0) AS n_clean
FROM unnest([
    'grade_missing', 'attendance_missing', 'grade_out_of_range', 'attendance_out_of_range',
    'major_missing', 'major_unknown', 'school_unknown'
]) AS rules(rule_name)
"""

STUDENT_UPDATES_MERGE = f"WITH {MERGED_CTE} SELECT * FROM merged"
