"""Shared DuckDB SQL fragments used to build the reference queries."""

from __future__ import annotations


def finite(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def rounded(expr: str, decimals: int) -> str:
    return f"(round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals})"


def round_columns(decimals: int, *columns: str) -> str:
    return ", ".join(f"{rounded(column, decimals)} AS {column}" for column in columns)


def side(expr: str, lower: str, upper: str, tolerance: float = 0.0) -> str:
    return f"CASE WHEN {expr} < {lower} - {tolerance:e} THEN 'low' WHEN {expr} > {upper} + {tolerance:e} THEN 'high' END"


def setting_or_default(column: str, default: float) -> str:
    """Return SQL that selects a school's setting if it is finite and positive, otherwise the default."""
    return f"CASE WHEN isfinite({column}) AND {column} > 0 THEN {column} ELSE {default} END"


def moments(expr: str) -> str:
    return f"""
        count({expr}) AS n, avg({expr}) AS mean,
        CASE WHEN count({expr}) > 1 AND min({expr}) = max({expr}) THEN 0 ELSE stddev_samp({expr}) END AS std_dev,
        min({expr}) AS minimum, max({expr}) AS maximum"""


def quartiles(expr: str) -> str:
    return f"""
        quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.5) AS median,
        quantile_cont({expr}, 0.75) AS q3"""


def average_rank(expr: str) -> str:
    return f"(rank() OVER (ORDER BY {expr}) + count(*) OVER (ORDER BY {expr})) / 2"


def scaler(expr: str, prefix: str) -> str:
    is_constant = f"min({expr}) = max({expr})"
    return f"""
        CASE WHEN {is_constant} THEN min({expr}) ELSE avg({expr}) END AS {prefix}_mean,
        CASE WHEN {is_constant} THEN 1 ELSE stddev_pop({expr}) END AS {prefix}_scale"""


def with_residual(
    table: str, by: str = "NULL", x: str = "attendance", y: str = "average_grade"
) -> str:
    """Return a subquery that adds each row's residual from its group's least-squares fit, as `misfit`."""
    return f"""(
        SELECT *, {y} - regr_intercept({y}, {x}) OVER own - {x} * regr_slope({y}, {x}) OVER own AS misfit
        FROM {table} WINDOW own AS (PARTITION BY {by})
    )"""


def line(x: str = "attendance", y: str = "average_grade") -> str:
    """Return regression aggregates over `with_residual` rows, null where the fit or correlation is undefined."""
    can_fit = f"count(*) >= 3 AND min({x}) < max({x})"
    y_is_constant = f"min({y}) = max({y})"
    return f"""
        count(*) AS n,
        CASE WHEN {can_fit} THEN if({y_is_constant}, 0, regr_slope({y}, {x})) END AS slope,
        CASE WHEN {can_fit} THEN regr_intercept({y}, {x}) END AS intercept,
        CASE WHEN {can_fit} AND NOT {y_is_constant} THEN corr({y}, {x}) END AS pearson_r,
        CASE WHEN {can_fit} THEN sqrt(sum(misfit * misfit) / (count(*) - 2)) END AS rmse"""


def nearest_anchor(table: str, key: str) -> str:
    """Return a query that joins each row to its nearest anchor. Requires the CTEs in `ANCHORS_CTE`."""
    return f"""
        SELECT scaled.*, anchors.*,
            sqrt((grade_z - centre_grade_z) ^ 2 + (attendance_z - centre_attendance_z) ^ 2) AS distance
        FROM (SELECT {table}.*, {Z_SCORES} FROM {table}, scaler) AS scaled, anchors
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY distance, anchor_id) = 1"""


BOTH_FINITE = "isfinite(average_grade) AND isfinite(attendance)"
FINITE_MEASURES_SQL = (
    f"{finite('average_grade')} AS average_grade, {finite('attendance')} AS attendance"
)
IQR_BOUNDS = "q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound"
Z_SCORE = "(average_grade - mean) / nullif(std_dev, 0)"
SCALERS = f"{scaler('average_grade', 'grade')}, {scaler('attendance', 'attendance')}"
Z_SCORES = """
    (average_grade - grade_mean) / grade_scale AS grade_z,
    (attendance - attendance_mean) / attendance_scale AS attendance_z"""
ORIENTATION_RULE = "(0.42 * average_grade + 0.028 * attendance >= 7.4)"
MAJOR_COUNTS = """
    count(*) FILTER (major = 'scientific') AS n_scientific, count(*) FILTER (major = 'literary') AS n_literary,
    count(*) FILTER (major IS NULL OR major NOT IN ('scientific', 'literary')) AS n_other"""
RESIDUAL_DESC_ORDER = "abs(residual) DESC, length(student_id), student_id"

COMPLETE_CTE = f"complete AS (SELECT * FROM students WHERE {BOTH_FINITE})"
LABELLED_CTE = f"""labelled AS (
    SELECT *, (major = 'scientific')::INT AS label, {ORIENTATION_RULE}::INT AS prediction
    FROM students WHERE {BOTH_FINITE} AND major IS NOT NULL
)"""
ARRIVALS_CTE = "arrivals AS (SELECT DISTINCT ON (newcomer_id) * FROM newcomers)"

FLAGGED_GRADES_CTE = f"""graded AS (SELECT * FROM students WHERE isfinite(average_grade)),
summary AS (
    SELECT *, std_dev ^ 2 AS variance, maximum - minimum AS value_range, {IQR_BOUNDS}
    FROM (SELECT {moments("average_grade")}, {quartiles("average_grade")} FROM graded)
),
flagged AS (
    SELECT graded.*, {Z_SCORE} AS z_score, {side(Z_SCORE, "-2", "2")} AS type_z,
        {side("average_grade", "lower_bound", "upper_bound", 1e-9)} AS type_iqr
    FROM graded, summary
)"""

RESIDUALS_CTE = f"""{COMPLETE_CTE},
line AS (SELECT {line()}, median(attendance) AS median_x FROM {with_residual("complete")}),
residuals AS (
    SELECT complete.*, median_x, 1.5 * {rounded("rmse", 3)} AS threshold,
        average_grade - (intercept + slope * attendance) AS exact_residual,
        {rounded("intercept + slope * attendance", 2)} AS predicted_grade,
        {rounded("average_grade - (intercept + slope * attendance)", 2)} AS residual
    FROM complete, line WHERE slope IS NOT NULL
)"""

ANCHORS_CTE = f"""{COMPLETE_CTE},
scaler AS (SELECT {SCALERS} FROM complete HAVING count(*) > 0),
anchors AS (
    SELECT anchor_id, average_grade AS centre_grade, attendance AS centre_attendance,
        (average_grade - grade_mean) / grade_scale AS centre_grade_z,
        (attendance - attendance_mean) / attendance_scale AS centre_attendance_z
    FROM profile_anchors, scaler WHERE {BOTH_FINITE}
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp"""
ERROR_METRICS = f"""
    tn + fp + fn + tp AS total_test, fp + fn AS total_errors,
    {rounded("coalesce((fp + fn) / nullif(tn + fp + fn + tp, 0), 0) * 100", 1)} AS error_rate_pct,
    fp AS n_false_positives, fn AS n_false_negatives,
    CASE WHEN fp > fn THEN 'scientific' WHEN fn > fp THEN 'literary' ELSE 'balanced' END AS bias"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {finite(f'try_cast({expr} AS DOUBLE)')} END"


def roster_lines(line_ending_pattern: str) -> str:
    """Return CTEs that strip `line_ending_pattern` from the uploaded lines and parse them into `parsed`."""
    return f"""bare_lines AS (
    SELECT file_id, line_no, regexp_replace(line_text, '{line_ending_pattern}$', '') AS line FROM roster_lines
),
split_lines AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(line, '{",".join([_FIELD_PATTERN] * 4)}') THEN [
            CASE WHEN text NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN text END FOR text IN [
                if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
            ]
        ] END AS fields
    FROM bare_lines WHERE line_no <> 1 AND line <> ''
),
parsed AS (
    SELECT *, {number("fields[2]")} AS grade, {number("fields[3]")} AS presence,
        CASE
            WHEN fields IS NULL THEN 'bad_shape'
            WHEN fields[2] IS NOT NULL AND grade IS NULL OR fields[3] IS NOT NULL AND presence IS NULL THEN 'bad_number'
            WHEN fields[1] IS NULL THEN 'no_id'
            ELSE 'ok'
        END AS status
    FROM split_lines
)"""


ROSTER_LINES_CTE = roster_lines(r"\r")
TRIMMED_ROSTER_LINES_CTE = roster_lines(r"\r+")

ARCHIVED_OUTLIERS_CTE = """documents_read AS (
    SELECT report_id, report_json, CASE WHEN json_valid(report_json) THEN report_json END::JSON AS document
    FROM saved_reports
),
archived AS (
    SELECT report_id,
        CASE
            WHEN report_json IS NULL THEN 'missing'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN json_type(document, '$.zscore_detection.students') IS DISTINCT FROM 'ARRAY' THEN 'no_section'
            ELSE 'ok'
        END AS status,
        coalesce(list_sort(list_distinct([
            json_extract_string(id, '$') FOR id IN json_extract(document, '$.zscore_detection.students[*].student_id')
            IF json_type(id) = 'VARCHAR'
        ])), []) AS outlier_ids
    FROM documents_read
)"""

MERGED_CTE = f"""winners AS (
    SELECT * FROM student_updates WHERE student_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY changed_at DESC, update_id DESC) = 1
),
merged AS (
    SELECT student_id, {FINITE_MEASURES_SQL}, major, school_id, school_year, 'kept' AS origin
    FROM students WHERE student_id NOT IN (SELECT student_id FROM winners)
    UNION ALL
    SELECT student_id, {FINITE_MEASURES_SQL}, major, school_id, school_year,
        if(student_id IN (SELECT student_id FROM students), 'updated', 'inserted')
    FROM winners WHERE withdrawn IS NOT TRUE
)"""
