"""DuckDB reference SQL for the queries in `reports`."""

from gradelens.queries.distribution_sql import GRADE_STATS
from gradelens.queries.shared_sql import (
    ARCHIVED_OUTLIERS_CTE,
    BOTH_FINITE,
    FLAGGED_GRADES_CTE,
    MERGED_CTE,
    Z_SCORE,
    round_columns,
    line,
    moments,
    rounded,
    with_residual,
)

UNIVARIATE_REPORT = f"""
WITH {FLAGGED_GRADES_CTE}
SELECT n, {GRADE_STATS}, {round_columns(2, "q1", "q3", "iqr", "lower_bound", "upper_bound")},
    (SELECT count(type_iqr) FROM flagged) AS n_iqr_outliers, (SELECT count(type_z) FROM flagged) AS n_z_outliers
FROM summary
"""

OUTLIER_FOLLOW_UP = f"""
WITH {ARCHIVED_OUTLIERS_CTE},
graded AS (SELECT * FROM students WHERE isfinite(average_grade)),
summary AS (SELECT school_id, {moments("average_grade")} FROM graded GROUP BY school_id),
latest AS (
    SELECT school_id, report_id AS old_report_id, outlier_ids FROM archived JOIN saved_reports USING (report_id)
    WHERE status = 'ok' AND school_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY saved_at DESC, report_id DESC) = 1
),
listed AS (
    SELECT school_id, student_id, true AS is_new
    FROM graded JOIN summary USING (school_id) WHERE abs({Z_SCORE}) > 2 + 1e-9
    UNION ALL SELECT school_id, unnest(outlier_ids), false FROM latest
)
SELECT school_id, student_id,
    CASE
        WHEN count(*) = 2 THEN 'remains'
        WHEN bool_or(is_new) THEN 'new'
        WHEN count(average_grade) > 0 THEN 'cleared'
        ELSE 'ungraded'
    END AS status,
    old_report_id
FROM listed LEFT JOIN graded USING (school_id, student_id) LEFT JOIN latest USING (school_id)
GROUP BY school_id, student_id, old_report_id
"""


def _published_stats_sql(stage: str, table_name: str) -> str:
    return f"""(
    WITH graded AS (SELECT * FROM {table_name} WHERE isfinite(average_grade)),
    summary AS (SELECT {moments("average_grade")} FROM graded),
    outliers AS (SELECT graded.* FROM graded, summary WHERE abs({Z_SCORE}) > 2),
    complete AS (SELECT * FROM {table_name} WHERE {BOTH_FINITE}),
    line AS (SELECT {line()} FROM {with_residual("complete")})
    SELECT '{stage}' AS stage, (SELECT count(*) FROM {table_name}) AS n_rows, 4::BIGINT AS n_reports,
        summary.n AS n_grades, {rounded("mean", 2)} AS grade_mean, (SELECT count(*) FROM outliers) AS n_z_outliers,
        line.n AS n_clustered, {rounded("slope", 4)} AS slope,
        (SELECT count(*) FROM outliers WHERE isfinite(attendance)) AS n_outliers_in_clusters,
        (SELECT (3 * count(major) + 9) // 10 FROM complete) AS n_test
    FROM summary, line
)"""


STUDY_REPUBLISH = f"WITH {MERGED_CTE} {_published_stats_sql('before', 'students')} UNION ALL {_published_stats_sql('after', 'merged')}"
