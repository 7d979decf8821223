"""Drift detection by exact comparison of daily feature distributions against a baseline.

Both datasets are first aggregated to value counts. Most statistics are then a sum or maximum over
only that day's values. Only the Wasserstein distance replicates the baseline values for each day.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    nullif,
    sqrt,
    struct,
    try_divide,
    when,
)

from holdfast.functions.numbers import ratio_or_zero
from holdfast.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from holdfast.operators.features import COUNT, feature_statistics, value_counts
from holdfast.operators.mean_shift import DRIFT_SHARE_THRESHOLD, drifted_features
from holdfast.operators.ordered import with_running_aggregates
from holdfast.schema import FEATURES, require_columns
from holdfast.session import run_concurrently, materialize, materialize_and_aggregate

# Drift is flagged when a distance is at least MIN_DRIFT_DISTANCE or a p-value is below SIGNIFICANCE.
MIN_DRIFT_DISTANCE = 0.1
SIGNIFICANCE = 0.05
# Lower bound on the baseline standard deviation used to normalise Wasserstein distances.
MIN_STDDEV = 0.001
# Above this baseline size the report uses distances, because statistical tests would flag negligible shifts.
# Features with at most MAX_CATEGORICAL_VALUES distinct values are treated as categorical.
MAX_BASELINE_ROWS_FOR_TESTS = 1_000
MAX_CATEGORICAL_VALUES = 5
# Dataset drift is flagged when at least this fraction of features has drifted.
DATASET_DRIFT_SHARE = 0.5

DAY_FEATURE_KEYS = ["log_date", "feature_name"]
SAMPLE_SIZE_COLUMNS = [*DAY_FEATURE_KEYS, "baseline_count", "current_count"]


@dataclass(frozen=True)
class Histograms:
    """Baseline and current row counts per distinct finite value, with sample sizes per day and feature.

    ``baseline_sizes`` holds each feature's row count (``baseline_count``) and cardinality (``baseline_values``).
    ``day_entries`` is an upper bound on a feature's distinct values in one day, and ``entries`` across all data.
    """

    baseline: DataFrame
    current: DataFrame
    sizes: DataFrame
    baseline_sizes: list[Row]
    day_entries: int
    entries: int

    @classmethod
    def of(
        cls, baseline: DataFrame, log: DataFrame, features: Sequence[str]
    ) -> "Histograms":
        """Build histograms for the given features, scanning each input once."""
        require_columns(baseline.columns, features, "the baseline")
        require_columns(log.columns, features, "the log")
        is_valid = isnotnull("value")
        expected = value_counts(baseline, features, "baseline_rows").filter(is_valid)
        # Count invalid values under null for now, so that days with no valid values are not dropped.
        observed = value_counts(log, features, "current_rows", ["log_date"])
        expected, observed = run_concurrently(
            log.sparkSession, *[partial(materialize, df) for df in (expected, observed)]
        )
        daily_sizes = observed.groupBy(*DAY_FEATURE_KEYS).agg(
            F.sum(when(is_valid, col("current_rows"))).alias("current_count"),
            count("*").alias("day_entries"),
        )
        sizes = daily_sizes.join(
            broadcast(_summarise_baseline(expected)), "feature_name", "left"
        ).fillna(0)
        size_stats_expr = expr(
            "struct(collect_set(struct(feature_name, baseline_count, baseline_values)),"
            " coalesce(max(day_entries), 0), coalesce(sum(day_entries) + max(baseline_values), 0))"
        )
        sizes, size_stats = materialize_and_aggregate(sizes, size_stats_expr)
        return cls(expected, observed.filter(is_valid), sizes, *size_stats)

    def only(self, features: Sequence[str]) -> "Histograms":
        """Return a copy with the DataFrames filtered to the given features."""
        is_selected = col("feature_name").isin(list(features))
        baseline, current, sizes = (
            df.filter(is_selected) for df in (self.baseline, self.current, self.sizes)
        )
        return replace(self, baseline=baseline, current=current, sizes=sizes)


def jensen_shannon(histograms: Histograms) -> DataFrame:
    """Compute the Jensen-Shannon distance between the baseline and daily distributions, using natural logarithms."""
    score = col("jensen_shannon")
    return _compare_categorical_distributions(histograms).select(
        *SAMPLE_SIZE_COLUMNS,
        score.alias("drift_score"),
        _exceeds_drift_threshold(score).alias("drifted"),
    )


def chi_square(histograms: Histograms) -> DataFrame:
    """Run the chi-square test of homogeneity, without continuity correction."""
    test_stats = _compare_categorical_distributions(histograms).select(
        *SAMPLE_SIZE_COLUMNS, "chi_square", "freedom"
    )
    return _with_p_value(test_stats, chi_square_tail(col("chi_square"), col("freedom")))


def kolmogorov_smirnov(histograms: Histograms) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test on the largest gap between the empirical CDFs.

    The daily CDF is constant between that day's values, so the largest gap occurs at or just before
    one of them.
    """
    n = col("baseline_total")
    m = col("current_rows_total")
    current_below = col("current_rows_before")
    current_through = col("current_rows_before") + col("current_rows")
    gap_before = col("baseline_below") / n - current_below / m
    gap_at = col("baseline_through") / n - current_through / m
    gap = greatest(F.abs(gap_before), F.abs(gap_at))
    cumulative_counts = _compute_cumulative_counts(histograms)
    max_gaps = cumulative_counts.groupBy(*DAY_FEATURE_KEYS).agg(
        F.max(gap).alias("ks_statistic")
    )
    test_stats = histograms.sizes.join(max_gaps, DAY_FEATURE_KEYS, "left").select(
        *SAMPLE_SIZE_COLUMNS, "ks_statistic"
    )
    n = col("baseline_count").cast("double")
    m = col("current_count")
    return _with_p_value(
        test_stats,
        kolmogorov_tail(col("ks_statistic") * sqrt(try_divide(n * m, n + m))),
    )


def wasserstein(histograms: Histograms) -> DataFrame:
    """Compute the Wasserstein distance as the area between the baseline and daily empirical CDFs.

    The area is a sum of rectangles, one per interval between adjacent values. Heights come from integer
    counts and all terms are non-negative, which avoids catastrophic cancellation even with extreme outliers.
    """
    sample_sizes = broadcast(
        histograms.sizes.filter(_has_both_samples()).select(*SAMPLE_SIZE_COLUMNS)
    )
    expected = histograms.baseline.join(sample_sizes, "feature_name").withColumn(
        "current_rows", lit(0)
    )
    observed = histograms.current.join(sample_sizes, DAY_FEATURE_KEYS).withColumn(
        "baseline_rows", lit(0)
    )
    # Each jump is the change in the CDF difference at a value, multiplied by both sample sizes.
    count_cols = "baseline_rows", "current_rows", "baseline_count", "current_count"
    a, b, n, m = (col(name).cast("decimal(18, 0)") for name in count_cols)
    cdf_jumps = expected.unionByName(observed).select(
        *DAY_FEATURE_KEYS, "value", (a * m - b * n).alias("jump")
    )
    max_group_size = histograms.day_entries + max(
        (row.baseline_values for row in histograms.baseline_sizes), default=0
    )
    cdf_diffs = with_running_aggregates(
        cdf_jumps,
        DAY_FEATURE_KEYS,
        ["value", "jump"],
        ["jump"],
        ["value"],
        largest_group=max_group_size,
    )
    height = F.abs("jump_before").cast("double")
    area = when(height > 0, height * (col("value") - col("value_before"))).otherwise(
        0.0
    )
    areas = cdf_diffs.groupBy(*DAY_FEATURE_KEYS).agg(F.sum(area).alias("area"))

    score = col("distance") / greatest("baseline_std", lit(MIN_STDDEV))
    distance = col("area") / col("baseline_count") / col("current_count")
    distances = histograms.sizes.join(areas, DAY_FEATURE_KEYS, "left").withColumn(
        "distance", distance
    )
    return distances.select(
        *SAMPLE_SIZE_COLUMNS,
        "distance",
        score.alias("drift_score"),
        _exceeds_drift_threshold(score).alias("drifted"),
    )


def run_proportion_test(
    baseline: DataFrame, log: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Run a pooled two-sided z-test on the proportion of values equal to 1."""
    count_ones = "count_if({value} = 1)"
    expected = feature_statistics(
        baseline, features, baseline_count=COUNT, baseline_ones=count_ones
    )
    observed = feature_statistics(
        log, features, ["log_date"], current_count=COUNT, current_ones=count_ones
    )
    n = col("baseline_count")
    m = col("current_count")
    baseline_share = try_divide("baseline_ones", n)
    current_share = try_divide("current_ones", m)
    pooled = (col("baseline_ones") + col("current_ones")) / (n + m)
    z_score = ratio_or_zero(
        current_share - baseline_share, sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    )
    test_stats = observed.join(broadcast(expected), "feature_name").select(
        *SAMPLE_SIZE_COLUMNS,
        baseline_share.alias("baseline_share"),
        current_share.alias("current_share"),
        when(_has_both_samples(), z_score).alias("z_score"),
    )
    return _with_p_value(test_stats, normal_two_sided_tail(col("z_score")))


def build_drift_report(
    baseline: DataFrame,
    log: DataFrame,
    features: Sequence[str] = FEATURES,
    threshold: float = DRIFT_SHARE_THRESHOLD,
) -> DataFrame:
    """Score drift per day and feature, selecting the method by sample size and cardinality, and add daily alert flags."""
    histograms = Histograms.of(baseline, log, features)
    low_cardinality = [
        row.feature_name
        for row in histograms.baseline_sizes
        if row.baseline_values <= MAX_CATEGORICAL_VALUES
    ]

    # Select methods first, so that the expensive ones run only for the features that need them.
    method = col("drift_method")
    report = _compare_categorical_distributions(histograms, low_cardinality).withColumn(
        "drift_method", _select_drift_method()
    )
    report, method_features = materialize_and_aggregate(
        report, collect_set(struct(method, "feature_name"))
    )
    # For binary features, the pooled z-test and the chi-square test have the same p-value.
    score = when(method == "jensen_shannon", col("jensen_shannon")).when(
        method.isin("z", "chi_square"),
        chi_square_tail(col("chi_square"), col("freedom")),
    )
    for name, compare, score_col in [
        ("wasserstein", wasserstein, "drift_score"),
        ("ks", kolmogorov_smirnov, "p_value"),
    ]:
        if selected_features := [
            feature
            for selected_method, feature in method_features
            if selected_method == name
        ]:
            scores = compare(histograms.only(selected_features)).select(
                *DAY_FEATURE_KEYS, col(score_col).alias(name)
            )
            report = report.join(scores, DAY_FEATURE_KEYS, "left")
            score = score.when(method == name, col(name))

    scored = report.select(*DAY_FEATURE_KEYS, method, score.alias("drift_score"))
    score = col("drift_score")
    drift_share = col("drift_share")
    drifted = when(
        method.isin("jensen_shannon", "wasserstein"), _exceeds_drift_threshold(score)
    ).otherwise(_is_significant(score))
    return (
        scored.withColumn("drifted", drifted)
        .withColumn(
            "drift_share",
            count_if("drifted").over(Window.partitionBy("log_date")) / len(features),
        )
        .withColumn("dataset_drift", drift_share >= DATASET_DRIFT_SHARE)
        .withColumn("alert", col("dataset_drift") | (drift_share > threshold))
    )


def summarise_report(report: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_drift_report`` to one row per day, with its alert flags and drifted features."""
    return report.groupBy("log_date", "drift_share", "dataset_drift", "alert").agg(
        drifted_features(),
        count_if("drifted").cast("int").alias("drifted_columns"),
        count("*").cast("int").alias("total_columns"),
    )


def _summarise_baseline(counts: DataFrame) -> DataFrame:
    """Compute each feature's row count, distinct value count and population standard deviation."""
    row_count = col("baseline_rows")
    value = col("value")
    means = counts.groupBy("feature_name").agg(
        (F.sum(row_count * value) / F.sum(row_count)).alias("mean")
    )
    variance = F.sum(row_count * F.pow(value - col("mean"), 2)) / F.sum(row_count)
    features = counts.join(broadcast(means), "feature_name").groupBy("feature_name")
    return features.agg(
        F.sum(row_count).alias("baseline_count"),
        count("*").alias("baseline_values"),
        sqrt(variance).alias("baseline_std"),
    )


def _compare_categorical_distributions(
    histograms: Histograms, features: Sequence[str] | None = None
) -> DataFrame:
    """Compute ``jensen_shannon``, ``chi_square`` and ``freedom``, treating each distinct value as a category.

    Values absent on a given day contribute in proportion to their baseline counts, so they collapse into one term.
    If ``features`` is given, the results for all other features are null.
    """
    selected = histograms if features is None else histograms.only(features)
    n, m = (
        nullif(col(name), lit(0)).cast("double")
        for name in ("baseline_count", "current_count")
    )
    a = coalesce("baseline_rows", lit(0))
    b = col("current_rows")
    p, q = a / n, b / m
    entropy = when(a > 0, p * F.log(2 * p / (p + q))).otherwise(0.0) + q * F.log(
        2 * q / (p + q)
    )
    paired_counts = selected.current.join(
        selected.baseline, ["feature_name", "value"], "left"
    )
    sums = (
        paired_counts.join(
            broadcast(selected.sizes.select(*SAMPLE_SIZE_COLUMNS)), DAY_FEATURE_KEYS
        )
        .groupBy(*DAY_FEATURE_KEYS)
        .agg(
            F.sum(entropy).alias("entropy"),
            F.sum(F.pow(p - q, 2) * n * m / (a + b)).alias("deviance"),
            F.sum(a).alias("matched_rows"),
            count_if(a == 0).alias("new_values"),
        )
    )
    joined = histograms.sizes.join(sums, DAY_FEATURE_KEYS, "left")
    unmatched_share = (n - col("matched_rows")) / n
    divergence = F.abs(col("entropy") + unmatched_share * math.log(2)) / 2
    return joined.select(
        *SAMPLE_SIZE_COLUMNS,
        sqrt(when(divergence > math.log(2), math.log(2)).otherwise(divergence)).alias(
            "jensen_shannon"
        ),
        (col("deviance") + unmatched_share * m).alias("chi_square"),
        (col("baseline_values") + col("new_values") - 1).cast("int").alias("freedom"),
    )


def _compute_cumulative_counts(histograms: Histograms) -> DataFrame:
    """Add cumulative baseline and current counts to each day's values, for features that have a baseline.

    The baseline columns are ``baseline_below`` (rows below the value), ``baseline_through`` (rows at or
    below it) and ``baseline_total``.
    """
    join_keys = ["feature_name", "value"]
    current_values = histograms.current.select(
        *join_keys, lit(0).alias("baseline_rows")
    )
    all_values = (
        histograms.baseline.unionByName(current_values)
        .groupBy(*join_keys)
        .agg(F.sum("baseline_rows").alias("rows"))
    )
    running_counts = with_running_aggregates(
        all_values,
        ["feature_name"],
        ["value"],
        sums=["rows"],
        largest_group=histograms.entries,
    )
    baseline_cumulative = running_counts.filter("rows_total > 0").selectExpr(
        *join_keys,
        "rows_before as baseline_below",
        "rows_before + rows as baseline_through",
        "rows_total as baseline_total",
    )
    joined = histograms.current.join(baseline_cumulative, join_keys)
    return with_running_aggregates(
        joined,
        DAY_FEATURE_KEYS,
        ["value"],
        ["current_rows"],
        largest_group=histograms.day_entries,
    )


def _select_drift_method() -> Column:
    """Select the method by baseline size and cardinality. A null ``freedom`` is treated as high cardinality."""
    cardinality = col("freedom") + 1
    is_categorical = cardinality <= MAX_CATEGORICAL_VALUES
    distance_method = when(is_categorical, "jensen_shannon").otherwise("wasserstein")
    test_method = (
        when(cardinality <= 2, "z").when(is_categorical, "chi_square").otherwise("ks")
    )
    return (
        when(~_has_both_samples(), "none")
        .when(col("baseline_count") > MAX_BASELINE_ROWS_FOR_TESTS, distance_method)
        .otherwise(test_method)
    )


def _has_both_samples() -> Column:
    return (col("baseline_count") > 0) & (col("current_count") > 0)


def _exceeds_drift_threshold(distance: Column) -> Column:
    return coalesce(distance >= MIN_DRIFT_DISTANCE, lit(False))


def _is_significant(p_value: Column) -> Column:
    return coalesce(p_value < SIGNIFICANCE, lit(False))


def _with_p_value(test_stats: DataFrame, p_value: Column) -> DataFrame:
    return test_stats.withColumn("p_value", p_value).withColumn(
        "drifted", _is_significant(col("p_value"))
    )
