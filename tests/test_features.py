"""Tests for summary statistics and value counts across multiple features."""

import math

from holdfast.operators.features import (
    COUNT,
    MEAN,
    ROW_COUNT,
    SAMPLE_STD,
    feature_moments,
    feature_statistics,
    value_counts,
)
from tests.support import make_df

FEATURE_COLUMNS = ["value", "a.b c"]


def readings(spark):
    rows = [
        ("mon", 1, math.nan),
        ("mon", 3, 0.1),
        ("mon", 5, 0.1),
        (None, None, math.inf),
    ]
    return make_df(spark, "day string, first int, second double", rows).toDF(
        "day", *FEATURE_COLUMNS
    )


def test_aggregates_finite_values_per_group_and_feature(spark):
    statistics_df = feature_statistics(
        readings(spark),
        FEATURE_COLUMNS,
        ["day"],
        size=ROW_COUNT,
        usable=COUNT,
        mean=MEAN,
        std=SAMPLE_STD,
    )
    assert set(map(tuple, statistics_df.collect())) == {
        ("mon", "value", 0, 3, 3, 3.0, 2.0),
        ("mon", "a.b c", 1, 3, 2, 0.1, 0.0),
        (None, "value", 0, 1, 0, None, None),
        (None, "a.b c", 1, 1, 0, None, None),
    }


def test_moments_match_ungrouped_statistics(spark):
    aggregates = {"size": ROW_COUNT, "mean": MEAN, "std": SAMPLE_STD}
    moments_df, statistics_df = (
        func(readings(spark), FEATURE_COLUMNS, **aggregates)
        for func in (feature_moments, feature_statistics)
    )
    assert moments_df.dtypes == statistics_df.dtypes and set(
        moments_df.collect()
    ) == set(statistics_df.collect())


def test_aggregates_before_unpivoting(spark, capsys):
    feature_statistics(readings(spark), FEATURE_COLUMNS, ["day"], mean=MEAN).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Generate") < plan.index("HashAggregate")


def test_statistics_are_empty_without_rows_or_features(spark):
    assert (
        feature_statistics(readings(spark).limit(0), FEATURE_COLUMNS, mean=MEAN).count()
        == 0
    )
    assert feature_statistics(readings(spark), [], ["day"], mean=MEAN).count() == 0


def test_non_finite_values_are_counted_as_null(spark):
    counts_df = value_counts(readings(spark), ["a.b c"], "rows")
    assert set(map(tuple, counts_df.collect())) == {
        (0.1, "a.b c", 2),
        (None, "a.b c", 2),
    }
