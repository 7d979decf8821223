"""Approximate distribution distances from fixed-size quantile summaries.

A summary represents a column as equally weighted quantiles. Its CDF is within
``1 / (2 * SUMMARY_POINTS) + 1 / SKETCH_ACCURACY`` of the exact CDF. The error is therefore at most twice
that bound for the KS statistic, and twice that bound times the value range for the Wasserstein distance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline_outer, lead

from holdfast.operators.distributions import DAY_FEATURE_KEYS, SAMPLE_SIZE_COLUMNS
from holdfast.operators.features import COUNT, feature_statistics

SUMMARY_POINTS = 500
SKETCH_ACCURACY = 2_000


def compute_quantile_summaries(
    df: DataFrame, features: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``value_count`` and approximate ``quantiles`` per group and feature in a single pass."""
    quantile_levels = ", ".join(
        f"{(index + 0.5) / SUMMARY_POINTS}D" for index in range(SUMMARY_POINTS)
    )
    quantiles_sql = (
        f"percentile_approx({{value}}, array({quantile_levels}), {SKETCH_ACCURACY})"
    )
    return feature_statistics(
        df, features, group_keys, value_count=COUNT, quantiles=quantiles_sql
    ).drop("feature_no")


def estimate_distances(baseline_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Estimate ``ks_statistic`` and the Wasserstein ``distance`` from baseline and daily quantile summaries."""
    expected_df = baseline_df.selectExpr(
        "feature_name", "value_count as baseline_count", "quantiles as expected"
    )
    observed_df = daily_df.selectExpr(
        *DAY_FEATURE_KEYS, "value_count as current_count", "quantiles as observed"
    )
    cdf_steps = expr(
        "concat(transform(expected, value -> struct(value, 1 as step)),"
        " transform(observed, value -> struct(value, -1 as step)))"
    )
    points_df = observed_df.join(broadcast(expected_df), "feature_name").select(
        *SAMPLE_SIZE_COLUMNS, inline_outer(cdf_steps)
    )
    window = Window.partitionBy(*DAY_FEATURE_KEYS).orderBy("value")
    cdf_diffs_df = points_df.select(
        *SAMPLE_SIZE_COLUMNS,
        (F.abs(F.sum("step").over(window)) / SUMMARY_POINTS).alias("gap"),
        (lead("value").over(window) - col("value")).alias("width"),
    )
    area = F.sum(col("gap") * col("width"))
    return cdf_diffs_df.groupBy(*SAMPLE_SIZE_COLUMNS).agg(
        F.max("gap").alias("ks_statistic"), area.alias("distance")
    )
