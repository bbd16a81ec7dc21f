"""Low-cost outlier screening for any numeric column of a large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradelens.operators.descriptive import estimate_quartiles
from gradelens.operators.outliers import flag_outliers, with_fences
from gradelens.plans.lineage import keep
from gradelens.plans.lookup import join_on_group_keys
from gradelens.settings import StudySettings
from gradelens.sources.reports import Report, new_report


def screen_outliers(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    folder: str,
    multiplier: float = StudySettings.iqr_multiplier,
) -> Report:
    """Write the rows outside each group's IQR fences to the `flagged` table, and their counts to the summary.

    Requires two scans and no sort. The quartiles are approximate, but rows are compared exactly against the fences
    reported in the summary.
    """
    estimates = with_fences(estimate_quartiles(df, [column], by), multiplier)
    fences = keep(
        estimates.select(*by, "n", "q1", "q3", "lower_bound", "upper_bound"), by
    )
    flagged = flag_outliers(df, column, fences, by, fence_margin=0.0).filter(
        F.col("type_iqr").isNotNull()
    )
    count_exprs = [
        F.count_if(F.col("type_iqr") == side).alias(f"n_{side}")
        for side in ("low", "high")
    ]
    with new_report(df.sparkSession, folder) as report:
        report.write_tables({"flagged": flagged.select(*df.columns, "type_iqr")})
        counts = report.table("flagged").groupBy(*by).agg(*count_exprs)
        report.write_summary(
            join_on_group_keys(fences, counts, by, "left").fillna(
                0, ["n_low", "n_high"]
            )
        )
    return report
