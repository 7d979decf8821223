"""Tests for drift statistics against reference implementations."""

from datetime import date
from fractions import Fraction

import numpy as np
import pytest

from holdfast.jobs.drift import estimate_drift
from holdfast.operators import distributions, mean_shift
from holdfast.operators.distributions import Histograms
from holdfast.schema import MissingColumnsError
from tests.support import INF, NAN, collect_by_key, make_df

INVALID_VALUES = [None, NAN, INF]


def make_samples(size):
    rng = np.random.default_rng(5)
    baseline = rng.normal(50, 10, size).round(1)
    daily_samples = [
        baseline,
        rng.normal(53, 10, size).round(1),
        rng.normal(50, 25, size // 2),
        rng.normal(50, 10, 7),
        baseline * 100,
        baseline - 1_000,
        np.full(20, 50.0),
        np.array([]),
    ]
    return baseline, {
        date(2025, 3, day): values for day, values in enumerate(daily_samples, start=1)
    }


def make_drift_dfs(spark, baseline, daily_samples):
    log_rows = [
        (day, value)
        for day, values in daily_samples.items()
        for value in [*map(float, values), *INVALID_VALUES]
    ]
    baseline_rows = [(value,) for value in [*map(float, baseline), *INVALID_VALUES]]
    return make_df(spark, "tenure double", baseline_rows), make_df(
        spark, "log_date date, tenure double", log_rows
    )


def reference_ks_and_wasserstein(baseline, current):
    if not len(current):
        return None, None
    grid = np.union1d(baseline, current)
    baseline_cdf, current_cdf = (
        np.searchsorted(np.sort(sample), grid, "right") / len(sample)
        for sample in (baseline, current)
    )
    return abs(baseline_cdf - current_cdf).max(), abs(baseline_cdf - current_cdf)[
        :-1
    ] @ np.diff(grid)


def reference_js_and_chi_square(baseline, current):
    if not len(current):
        return None, None, None
    counts = np.array(
        [
            (sample[:, None] == np.union1d(baseline, current)).sum(0)
            for sample in (baseline, current)
        ]
    )
    proportions = counts / counts.sum(1, keepdims=True)
    kl_sum = proportions[counts > 0] @ np.log(
        (proportions / proportions.mean(0))[counts > 0]
    )
    expected = np.outer(counts.sum(1), counts.sum(0)) / counts.sum()
    return (
        np.sqrt(kl_sum / 2),
        ((counts - expected) ** 2 / expected).sum(),
        counts.shape[1] - 1,
    )


@pytest.mark.usefixtures("either_size")
def test_ks_and_wasserstein_match_reference(spark):
    baseline, daily_samples = make_samples(200)
    histograms = Histograms.of(
        *make_drift_dfs(spark, baseline, daily_samples), ["tenure"]
    )
    ks_statistics = collect_by_key(
        distributions.kolmogorov_smirnov(histograms), "log_date", "ks_statistic"
    )
    distances = collect_by_key(
        distributions.wasserstein(histograms), "log_date", "distance"
    )
    for day, values in daily_samples.items():
        expected = (
            pytest.approx(
                reference_ks_and_wasserstein(baseline, values), rel=1e-9, abs=0
            )
            if len(values)
            else (None, None)
        )
        assert (ks_statistics[day], distances[day]) == expected


def exact_area(baseline, current):
    def empirical_cdf(values, bound):
        return Fraction(int(sum(values <= bound)), len(values))

    grid = sorted({*baseline, *current})
    cdf_diffs = [
        empirical_cdf(baseline, bound) - empirical_cdf(current, bound) for bound in grid
    ]
    return float(
        sum(
            abs(diff) * (Fraction(high) - Fraction(low))
            for diff, low, high in zip(cdf_diffs, grid, grid[1:])
        )
    )


@pytest.mark.usefixtures("either_size")
def test_wasserstein_keeps_precision_with_extreme_sentinel_in_both_samples(spark):
    rng = np.random.default_rng(1)
    sentinels = {"low": -1e18, "high": 1e18, "huge": 1e30}
    baseline, current = (
        np.vstack([rng.normal(mean, 9, (99, 3)), list(sentinels.values())])
        for mean in (50, 53)
    )
    schema = ", ".join(f"{name} double" for name in sentinels)
    log_df = make_df(
        spark,
        f"log_date date, {schema}",
        [(date(2025, 3, 1), *row) for row in current.tolist()],
    )

    distances_df = distributions.wasserstein(
        Histograms.of(
            make_df(spark, schema, baseline.tolist()), log_df, list(sentinels)
        )
    )

    expected = dict(zip(sentinels, map(exact_area, baseline.T, current.T)))
    assert collect_by_key(distances_df, "feature_name", "distance") == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.usefixtures("either_size")
def test_jensen_shannon_and_chi_square_use_union_of_values(spark):
    baseline, daily_samples = make_samples(200)
    baseline, daily_samples = baseline // 10, {
        day: values // 10 for day, values in daily_samples.items()
    }
    histograms = Histograms.of(
        *make_drift_dfs(spark, baseline, daily_samples), ["tenure"]
    )
    distances = collect_by_key(
        distributions.jensen_shannon(histograms), "log_date", "drift_score"
    )
    chi_square_results = collect_by_key(
        distributions.chi_square(histograms), "log_date", "chi_square", "freedom"
    )
    for day, values in daily_samples.items():
        assert (distances[day], *chi_square_results[day]) == pytest.approx(
            reference_js_and_chi_square(baseline, values)
        )


def test_drift_estimates_are_within_tolerance_and_reuse_baseline_summary(
    spark, tmp_path
):
    baseline, daily_samples = make_samples(10_000)
    baseline_df, log_df = make_drift_dfs(spark, baseline, daily_samples)
    estimate_drift(baseline_df, log_df, str(tmp_path), ["tenure"])
    estimates_df = estimate_drift(
        baseline_df.limit(0), log_df, str(tmp_path), ["tenure"]
    )
    for day, (count, ks_statistic, distance) in collect_by_key(
        estimates_df, "log_date", "current_count", "ks_statistic", "distance"
    ).items():
        expected_ks, expected_distance = reference_ks_and_wasserstein(
            baseline, daily_samples[day]
        )
        assert count == len(daily_samples[day]) and ks_statistic == pytest.approx(
            expected_ks, abs=0.003
        )
        assert distance == pytest.approx(
            expected_distance,
            abs=0.003 * np.ptp(np.append(baseline, daily_samples[day])),
        )


@pytest.mark.parametrize(
    ("size", "methods"),
    [
        (1_000, ["z", "z", "chi_square", "ks"]),
        (1_001, [*["jensen_shannon"] * 3, "wasserstein"]),
    ],
)
def test_report_selects_method_by_baseline_size_and_cardinality(spark, size, methods):
    features = ["one", "two", "five", "six", "absent"]
    schema = ", ".join(f"{name} int" for name in features)
    baseline_df = make_df(
        spark, schema, [(1, i % 2, i % 5, i % 5, 1) for i in range(size)]
    )
    log_df = make_df(
        spark,
        f"log_date date, {schema}",
        [(date(2025, 3, 1), 1, 1, i % 5, 5, None) for i in range(100)],
    )

    report_df = distributions.build_drift_report(baseline_df, log_df, features)

    actual = collect_by_key(
        report_df,
        "feature_name",
        "drift_method",
        "drifted",
        "drift_share",
        "dataset_drift",
        "alert",
    )
    expected = zip(features, [*methods, "none"], [False, True, False, True, False])
    assert actual == {
        name: (method, drifted, 0.4, False, True) for name, method, drifted in expected
    }


def test_mean_drifts_only_beyond_two_stddevs_and_drift_share_counts_string_columns(
    spark,
):
    schema = "far double, edge double, flat double, empty double, word string"
    baseline_df = make_df(
        spark, schema, [(value, value, 0.1, value, "a") for value in (-1.0, 0.0, 1.0)]
    )
    log_df = make_df(
        spark,
        f"log_date date, {schema}",
        [(date(2025, 3, 1), -2.1, 2.0, 99.0, NAN, "z")],
    )

    shifts_df = mean_shift.compute_mean_shifts(
        baseline_df, log_df, features=baseline_df.columns
    )
    summary = mean_shift.summarise_shifts(shifts_df, total_columns=5).first()

    assert collect_by_key(shifts_df, "feature_name", "mean_shift") == {
        "far": 2.1,
        "edge": 2.0,
        "flat": None,
        "empty": None,
    }
    assert (summary.drifted_features, summary.drift_share, summary.drift_detected) == (
        ["far"],
        0.2,
        False,
    )


def test_feature_missing_from_log_raises(spark):
    baseline_df, log_df = make_drift_dfs(spark, *make_samples(10))
    with pytest.raises(MissingColumnsError, match="tenure"):
        Histograms.of(baseline_df, log_df.drop("tenure"), ["tenure"])
