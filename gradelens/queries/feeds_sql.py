"""DuckDB reference SQL for the output of the streaming jobs in `feeds` after all input has been processed."""

from gradelens.queries.shared_sql import (
    ANCHORS_CTE,
    ARRIVALS_CTE,
    BOTH_FINITE,
    MERGED_CTE,
    TRIMMED_ROSTER_LINES_CTE,
    Z_SCORE,
    line,
    moments,
    nearest_anchor,
    side,
    with_residual,
)

STREAM_ROSTER_INGEST = f"""
WITH {TRIMMED_ROSTER_LINES_CTE}
SELECT file_id, count(*) FILTER (status = 'ok') AS n_loaded, count(*) FILTER (status <> 'ok') AS n_rejected,
    count(*) FILTER (status = 'ok' AND list_count(fields) = 4) AS n_complete
FROM (SELECT DISTINCT file_id FROM roster_lines) LEFT JOIN parsed USING (file_id) GROUP BY file_id
"""

STREAM_DESCRIPTIVE_STATS = f"""
WITH {ARRIVALS_CTE},
measures AS (UNPIVOT arrivals ON average_grade, attendance INTO NAME column_name VALUE measure)
SELECT school_id, column_name, {moments("measure")}
FROM measures WHERE school_id IS NOT NULL AND isfinite(measure) GROUP BY school_id, column_name
"""

STREAM_WEEKLY_HISTOGRAM = f"""
WITH {ARRIVALS_CTE}
SELECT date_trunc('week', enrolled_at)::DATE AS week_start,
    1 + len([edge FOR edge IN range(1, 15) IF average_grade >= 4 + edge * 15.5 / 15 - 1e-9])::INT AS bin_no,
    count(*) FILTER (sent_at <= enrolled_at + INTERVAL 14 DAY) AS n_on_time,
    count(*) FILTER (sent_at > enrolled_at + INTERVAL 14 DAY) AS n_late
FROM arrivals WHERE isfinite(average_grade) AND enrolled_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_OUTLIER_ALERTS = f"""
WITH {ARRIVALS_CTE},
norms AS (SELECT school_id, {moments("average_grade")} FROM students WHERE isfinite(average_grade) GROUP BY school_id)
SELECT newcomer_id, school_id, average_grade, {Z_SCORE} AS z_score, {side(Z_SCORE, "-2", "2", 1e-9)} AS type_z
FROM arrivals JOIN norms USING (school_id) WHERE isfinite(average_grade) AND type_z IS NOT NULL
"""

STREAM_OLS_FIT = f"""
WITH {ARRIVALS_CTE},
pairs AS (SELECT * FROM arrivals WHERE {BOTH_FINITE} AND school_id IS NOT NULL)
SELECT school_id, {line()} FROM {with_residual("pairs", "school_id")} GROUP BY school_id
"""

STREAM_PROFILE_COUNTS = f"""
WITH {ARRIVALS_CTE}, {ANCHORS_CTE},
dated AS (SELECT * FROM arrivals WHERE {BOTH_FINITE} AND enrolled_at IS NOT NULL),
counts AS (
    SELECT date_trunc('month', enrolled_at)::DATE AS month_start, anchor_id, count(*) AS n_newcomers
    FROM ({nearest_anchor("dated", "newcomer_id")}) GROUP BY ALL
)
SELECT *, n_newcomers / sum(n_newcomers) OVER (PARTITION BY month_start) AS month_share FROM counts
"""

STREAM_STUDENT_UPSERT = f"""
WITH {MERGED_CTE}
SELECT school_id, count(*) AS n_students, count(*) FILTER (major = 'scientific') AS n_scientific,
    count(average_grade) AS n_grades, avg(average_grade) AS mean, min(average_grade) AS minimum,
    max(average_grade) AS maximum
FROM merged WHERE school_id IS NOT NULL GROUP BY school_id
"""
