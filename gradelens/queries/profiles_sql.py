"""DuckDB reference SQL for the queries in `profiles` that use predefined centroids."""

from gradelens.queries.shared_sql import (
    ANCHORS_CTE,
    ARCHIVED_OUTLIERS_CTE,
    MAJOR_COUNTS,
    nearest_anchor,
    rounded,
)

_MEMBERS_CTE = f"{ANCHORS_CTE}, members AS ({nearest_anchor('complete', 'student_id')})"

CLUSTER_ASSIGNMENTS = f"""
WITH {_MEMBERS_CTE}
SELECT student_id, anchor_id, centre_grade, centre_attendance, centre_grade_z, centre_attendance_z, distance
FROM members
"""

CLUSTER_PROFILES = f"""
WITH {_MEMBERS_CTE},
clusters AS (
    SELECT anchor_id, count(*) AS n_students,
        {rounded("count(*) / (SELECT count(*) FROM members) * 100", 1)} AS proportion_pct,
        {rounded("avg(average_grade)", 2)} AS grade_centroid, {rounded("avg(attendance)", 2)} AS attendance_centroid
    FROM members GROUP BY anchor_id
)
SELECT clusters.*,
    CASE
        WHEN grade_centroid > grade_mean AND attendance_centroid > attendance_mean
            THEN 'High-performing, highly attentive'
        WHEN grade_centroid < grade_mean AND attendance_centroid < attendance_mean THEN 'Struggling students'
        WHEN grade_centroid > grade_mean THEN 'Irregular high-performers'
        ELSE 'Attentive but mediocre performers'
    END AS profile_name
FROM clusters, scaler
"""

CLUSTER_OUTLIER_OVERLAP = f"""
WITH {_MEMBERS_CTE}, {ARCHIVED_OUTLIERS_CTE}
SELECT student_id, anchor_id, count(*) OVER (PARTITION BY anchor_id) AS n_in_cluster, count(*) OVER () AS n_total
FROM members WHERE student_id IN (SELECT unnest(outlier_ids) FROM archived)
"""

CLUSTER_MAJOR_MIX = f"""
WITH {_MEMBERS_CTE}
SELECT *,
    CASE WHEN n_scientific > n_literary THEN 'scientific' WHEN n_literary > n_scientific THEN 'literary' ELSE 'tied'
    END AS dominant_major,
    least(n_scientific, n_literary) / nullif(n_scientific + n_literary, 0) AS minority_share
FROM (SELECT anchor_id, {MAJOR_COUNTS} FROM members GROUP BY anchor_id)
"""
