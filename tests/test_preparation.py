"""Tests for data cleaning, categorical encoding and feature scaling."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from holdfast.jobs.preparation import load_export, preprocess, save_matrices
from holdfast.operators import cleaning, encoding
from holdfast.operators.cleaning import Preparation
from holdfast.operators.scaling import Scaler, compute_scaler_statistics
from holdfast.schema import FEATURES, MissingColumnsError
from tests.support import (
    INF,
    NAN,
    evaluate_expression,
    collect_by_key,
    make_table_df,
    collect_records,
    make_df,
)

# Synthetic customer records.
EXPORT = [
    {
        "row_id": 1,
        "customer_id": "A",
        "contract": "Two year",
        "total_charges": "10",
        "churn": "Yes",
    },
    {
        "row_id": 2,
        "customer_id": "B",
        "contract": "One year",
        "total_charges": " 20.0 ",
        "churn": "No",
    },
    {
        "row_id": 3,
        "customer_id": "B",
        "contract": "",
        "total_charges": " ",
        "churn": "yes",
    },
    {
        "row_id": 4,
        "customer_id": "",
        "contract": None,
        "total_charges": "4e1",
        "churn": None,
    },
    {
        "row_id": 5,
        "customer_id": None,
        "contract": "one year",
        "total_charges": "90",
        "churn": "Yes",
    },
    {
        "row_id": 6,
        "customer_id": 'C, "Jr"',
        "contract": "One year",
        "total_charges": "nan",
        "churn": " Yes",
    },
]
CONTRACT_CODES = {1: 1, 2: 0, 3: 2, 4: 2, 5: 3, 6: 0}


@pytest.fixture
def export(spark):
    return make_table_df(spark, "subscribers", EXPORT)


def test_cleaning_drops_customer_id_imputes_charges_and_binarises_label(export):
    cleaned_df = cleaning.clean_export(export, cleaning.median_charges(export))
    assert "customer_id" not in cleaned_df.columns
    assert collect_by_key(
        cleaned_df, "row_id", "total_charges", "charges_filled", "churn"
    ) == {
        1: (10.0, False, 1),
        2: (20.0, False, 0),
        3: (30.0, True, 0),
        4: (40.0, False, 0),
        5: (90.0, False, 1),
        6: (30.0, True, 0),
    }


def test_cleaning_requires_customer_id_column(export):
    with pytest.raises(MissingColumnsError, match="customer_id"):
        cleaning.clean_export(export.drop("customer_id"), 0.0)


@pytest.mark.parametrize("approximate", [False, True])
def test_median_is_none_without_valid_charges(export, approximate):
    assert (
        cleaning.median_charges(
            export.filter("row_id in (3, 6)"), approximate=approximate
        )
        is None
    )


def test_approximate_median_is_within_rank_error_tolerance(spark):
    charges = np.random.default_rng(3).lognormal(6, 2, 60_000)
    export_df = make_df(
        spark,
        "total_charges string",
        [(str(value),) for value in charges] + [("junk",), (None,)],
    )
    assert np.mean(
        charges < cleaning.median_charges(export_df, approximate=True)
    ) == pytest.approx(0.5, abs=0.001)


def test_category_codes_follow_unicode_code_point_order(spark):
    sorted_categories = [" a", "Z", "a", "nan", "é", "Ａ", "😀"]
    categories_df = make_df(
        spark,
        "contract string",
        [(text,) for text in [*reversed(sorted_categories), None, ""]],
    )
    dictionary_df = encoding.fit_dictionary(categories_df, ["contract"])
    expected = {
        text: (code, 3 if text == "nan" else 1)
        for code, text in enumerate(sorted_categories)
    }
    assert (
        collect_by_key(dictionary_df, "category_text", "category_code", "row_count")
        == expected
    )


@pytest.mark.usefixtures("either_size")
def test_encodes_vocabularies_exceeding_inline_limits(spark):
    columns = ["gender", "contract"]
    genders = ["a" * (encoding.MAX_INLINE_CATEGORY_BYTES + 1), "b"]
    train_rows = [
        (i, genders[i % 2], f"plan {i:04d}")
        for i in range(2 * encoding.MAX_INLINE_CATEGORIES)
    ]
    df = make_df(
        spark,
        "number int, gender string, contract string",
        [*train_rows, (-1, "other", "other")],
    )
    encoded_df = encoding.CategoryEncoder(
        encoding.fit_dictionary(df.filter("number >= 0"), columns), columns
    ).encode(df)
    expected = {i: (i % 2, i) for i, _, _ in train_rows} | {
        -1: (encoding.UNSEEN_CODE, encoding.UNSEEN_CODE)
    }
    assert collect_by_key(encoded_df, "number", *columns) == expected


UPLOADS = [
    (1, 1, "Two year", "7", "100"),
    (1, 2, "Weekly", "many", "300"),
    (1, 3, "Two year", None, ""),
    (2, 1, "Weekly", "1", "junk"),
]
UPLOAD_SCHEMA = "upload_id bigint, row_no bigint, contract string, tenure string, total_charges string"


@pytest.mark.usefixtures("either_size")
def test_preprocesses_uploads_independently_and_zero_fills_missing_features(spark):
    prepared_df = cleaning.preprocess_per_upload(make_df(spark, UPLOAD_SCHEMA, UPLOADS))
    assert collect_by_key(
        prepared_df,
        ["upload_id", "row_no"],
        "contract",
        "tenure",
        "total_charges",
        "gender",
    ) == {
        (1, 1): (0, 7.0, 100.0, 0),
        (1, 2): (1, 0.0, 300.0, 0),
        (1, 3): (0, 0.0, 200.0, 0),
        (2, 1): (0, 1.0, 0.0, 0),
    }


def test_fitted_preparation_reuses_training_codes_and_median(spark, export):
    prepared_df = Preparation.fit(export).for_scoring(
        make_df(spark, UPLOAD_SCHEMA, UPLOADS)
    )
    expected = {
        (1, 1): (1, 100.0),
        (1, 2): (-1, 300.0),
        (1, 3): (1, 30.0),
        (2, 1): (-1, 30.0),
    }
    assert (
        collect_by_key(
            prepared_df, ["upload_id", "row_no"], "contract", "total_charges"
        )
        == expected
    )


def test_encodes_arbitrary_string_columns(export):
    renamed_df = export.selectExpr(
        "row_id", "customer_id", "contract as region", "total_charges", "churn"
    )
    processed_df = Preparation.fit(renamed_df).for_training(renamed_df)
    assert processed_df.columns == ["row_id", "region", "total_charges", "churn"]
    assert collect_by_key(processed_df, "row_id", "region") == CONTRACT_CODES


def test_scaler_uses_population_stddev_and_unit_scale_for_constant_features(spark):
    rows = [(1.0, 0.1, None), (3.0, 0.1, NAN), (INF, 0.1, None), (None, 0.1, None)]
    df = make_df(spark, "varied double, flat double, empty double", rows)
    stats_df = compute_scaler_statistics(df, df.columns)
    assert collect_by_key(
        stats_df,
        "feature_name",
        "value_count",
        "mean_value",
        "std_value",
        "scale_value",
    ) == {
        "varied": (2, 2.0, 1.0, 1.0),
        "flat": (4, pytest.approx(0.1), 0.0, 1.0),
        "empty": (0, None, None, 1.0),
    }
    scaled_col = Scaler.fit(df, df.columns).standardise(col("x"))
    assert evaluate_expression(
        spark, scaled_col, "array<double>", [[5.0, NAN, 1.0]]
    ) == [[3.0, None, None]]


def test_matrices_are_standardised_using_only_train_split_statistics(spark, tmp_path):
    rows = [{"row_id": i, "tenure": i**2, "churn": int(i % 4 == 0)} for i in range(100)]
    saved_rows = collect_records(
        save_matrices(make_table_df(spark, "training_features", rows), str(tmp_path))
    )

    train_tenures = [
        row["row_id"] ** 2 for row in saved_rows if row["split_name"] == "train"
    ]
    assert (
        len(train_tenures) == 64
        and len(list(tmp_path.glob("*/matrices/split_name=*"))) == 3
    )
    for row in saved_rows:
        expected_tenure = pytest.approx(
            (row["row_id"] ** 2 - np.mean(train_tenures)) / np.std(train_tenures)
        )
        assert row["features"] == [
            expected_tenure if name == "tenure" else None for name in FEATURES
        ]
