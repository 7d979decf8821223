"""Tests for column expressions on edge cases that a plain cast or comparison would mishandle."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from holdfast.functions import documents, numbers, periods, risk, tails, text, vectors
from holdfast.session import allow_duplicate_json_keys
from tests.support import INF, NAN, evaluate_expression


def assert_maps_values(spark, function, sql_type, expected):
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, function(col("x")), sql_type, expected),
            )
        )
        == expected
    )


def test_parse_number_accepts_only_finite_decimal_numbers(spark):
    valid = {
        " 412.5 ": 412.5,
        "1.2e3": 1200.0,
        "+75.": 75.0,
        "\t-.5\r\n": -0.5,
        "0": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        "nan",
        "inf",
        "1.5d",
        "0x1p3",
        "1,204.50",
        "1e999",
        ".",
        "1 2",
        "\x0b1",
        "１２",
    ]
    assert_maps_values(
        spark, numbers.parse_number, "string", valid | dict.fromkeys(invalid)
    )


def test_non_finite_values_become_null(spark):
    assert evaluate_expression(
        spark, numbers.finite_or_null(col("x")), "double", [1.5, NAN, INF, -INF, None]
    ) == [1.5, *[None] * 4]


def test_rounds_half_up_despite_floating_point_error(spark):
    assert_maps_values(
        spark,
        numbers.reported_metric,
        "double",
        {0.81245: 0.8125, 0.8124499999999999: 0.8125, 0.812449: 0.8124},
    )


def test_strict_and_lenient_label_parsing(spark):
    assert_maps_values(
        spark,
        text.strict_label,
        "string",
        {"Yes": 1, "yes": 0, " Yes": 0, "No": 0, None: 0},
    )
    assert_maps_values(
        spark,
        text.lenient_label,
        "string",
        {"Yes": 1, "yES": 1, "\tYes\n": 1, "yeſ": 0, "No": 0, None: 0},
    )


def test_null_and_empty_strings_map_to_same_category(spark):
    assert_maps_values(
        spark,
        text.category_text,
        "string",
        {None: "nan", "": "nan", " ": " ", "DSL": "DSL"},
    )


def test_parse_json_requires_exactly_one_value(spark):
    valid = ['{"a": 1}', " [1, 2]\n", "null", '"text"', "-1e3"]
    # The malformed documents are synthetic test data.
    malformed = [
        None,
        "",
        "{} junk",
        "{}{}",
        "1, 2",
        "1]",
        "{'a': 1}",
        "[1,]",
        "[NaN]",
        "[01]",
        '{"a": ',
        '1, "x"] ',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert_maps_values(
        spark, lambda x: documents.parse_json(x).isNotNull(), "string", expected
    )


def test_json_number_rejects_non_numbers_and_uses_last_duplicate_key(spark):
    def extract_number(x):
        return documents.json_number(
            documents.json_value(documents.parse_json(x), "$.a")
        )

    allow_duplicate_json_keys(spark)
    expected = {'{"a": 1, "a": 0.25}': 0.25, '{"a": 2}': 2.0, '{"a": 8e-1}': 0.8}
    invalid = [
        '{"a": "2"}',
        '{"a": true}',
        '{"a": null}',
        '{"a": 1e999}',
        '{"A": 1}',
        "[1]",
    ]
    assert_maps_values(
        spark, extract_number, "string", expected | dict.fromkeys(invalid)
    )


def test_only_numeric_json_arrays_parse_as_vectors(spark):
    expected = {
        "[]": [],
        "[1, -2.50, 3e2, 1E-7]": [1.0, -2.5, 300.0, 1e-7],
        "[0.1234567890123456789, 123456789012345678901234567890]": [
            0.1234567890123456789,
            1.2345678901234568e29,
        ],
        "[1e999, -1e999]": [INF, -INF],
    }
    invalid = [
        '[1, "2"]',
        "[1, null]",
        "[true]",
        "[[1]]",
        '["Infinity"]',
        '"[1]"',
        "{}",
        "1",
    ]
    expected |= dict.fromkeys(invalid)
    assert_maps_values(
        spark,
        lambda x: documents.json_numbers(documents.parse_json(x)),
        "string",
        expected,
    )


def test_json_and_comma_separated_vectors_parse_consistently(spark):
    expected = {
        " [1, 2.5] ": [1.0, 2.5],
        "1, ,2.5,": [1.0, 2.5],
        ",,": [],
        "[]": [],
        "1,two": [1.0, None],
    }
    assert_maps_values(
        spark,
        vectors.typed_numbers,
        "string",
        expected | dict.fromkeys([None, " ", "[1,"]),
    )


def test_periods_use_utc_regardless_of_session_time_zone(spark):
    expected = {
        datetime(2025, 3, 9, 2, 34, 59, 999_999): datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 2, 35): datetime(2025, 3, 9, 2, 35),
        datetime(1969, 12, 31, 23, 59, 59): datetime(1969, 12, 31, 23, 55),
    }
    assert_maps_values(
        spark,
        lambda x: periods.period_start(x, periods.FIVE_MINUTES),
        "timestamp_ntz",
        expected,
    )


def test_period_must_divide_day_evenly():
    with pytest.raises(ValueError, match="divide the day"):
        periods.validate_period(7)


def test_tier_thresholds_are_inclusive_and_decision_threshold_is_exclusive(spark):
    tiers = {0.3499: "LOW", 0.35: "MEDIUM", 0.6999: "MEDIUM", 0.7: "HIGH", None: None}
    assert_maps_values(spark, risk.risk_tier, "double", tiers)
    assert_maps_values(
        spark,
        risk.decision_label,
        "double",
        {0.5: "Will Stay", 0.500001: "Will Churn", None: None},
    )
    assert_maps_values(
        spark,
        lambda x: risk.prediction_columns(x)["risk_tier"],
        "double",
        {0.69996: "HIGH"},
    )


def test_tail_probabilities_match_closed_forms_and_critical_values(spark):
    x = col("x")
    normal = evaluate_expression(
        spark, tails.normal_two_sided_tail(x), "double", [0.0, -1.0, 2.5, 7.0, None]
    )
    assert normal == pytest.approx(
        [1.0, math.erfc(1 / math.sqrt(2)), math.erfc(2.5 / math.sqrt(2)), 0.0, None]
    )
    chi_square = evaluate_expression(
        spark, tails.chi_square_tail(x, lit(2)), "double", [0.0, 3.0, 1e12]
    )
    assert chi_square == pytest.approx([1.0, math.exp(-1.5), 0.0])
    kolmogorov = evaluate_expression(
        spark,
        tails.kolmogorov_tail(x),
        "double",
        [0.0, 0.16, 1.3581, 1.6276, 5.0, None],
    )
    assert kolmogorov.pop() is None
    assert kolmogorov == pytest.approx([1.0, 1.0, 0.05, 0.01, 0.0], rel=1e-3)
