"""Tests for holdout splits and sampling."""

import hashlib
import math

import pytest

from holdfast.operators import splitting
from tests.support import collect_by_key, make_df


def make_labelled_df(spark, num_negatives, num_positives):
    return make_df(
        spark,
        "row_id bigint, churn int",
        enumerate([0] * num_negatives + [1] * num_positives, start=-3),
    )


def sort_by_hash(row_ids):
    return sorted(
        row_ids, key=lambda row_id: hashlib.md5(f"{row_id}|42".encode()).hexdigest()
    )


@pytest.mark.parametrize(("stayers", "churners"), [(713, 288), (8, 2), (3, 0), (0, 0)])
def test_stratified_split_has_exact_class_counts_and_follows_hash_order(
    spark, stayers, churners
):
    df = make_labelled_df(spark, stayers, churners)
    labels = collect_by_key(df, "row_id", "churn")
    expected = {}
    for label in (0, 1):
        row_ids = sort_by_hash(row_id for row_id in labels if labels[row_id] == label)
        test_size = math.floor(0.2 * len(row_ids) + 0.5)
        validation_size = math.floor(0.2 * (len(row_ids) - test_size) + 0.5)
        expected |= zip(
            row_ids,
            ["test"] * test_size
            + ["validation"] * validation_size
            + ["train"] * len(row_ids),
        )

    assert (
        collect_by_key(
            splitting.split_train_validation_test(df.repartition(3)),
            "row_id",
            "split_name",
        )
        == expected
    )


def test_holdout_assignment_is_stable_when_rows_are_added(spark):
    before = collect_by_key(
        splitting.stable_holdout(make_labelled_df(spark, 500, 0)), "row_id", "is_test"
    )
    after = collect_by_key(
        splitting.stable_holdout(make_labelled_df(spark, 500, 9_500)),
        "row_id",
        "is_test",
    )
    assert before.items() <= after.items()
    assert sum(after.values()) == pytest.approx(2_000, abs=200)


@pytest.mark.parametrize("size", [10, 1_000])
def test_seeded_sample_is_independent_of_partitioning(spark, size):
    sample_df = splitting.seeded_sample(
        make_labelled_df(spark, 60, 40).repartition(5), size
    )
    assert set(collect_by_key(sample_df, "row_id", "churn")) == set(
        sort_by_hash(range(-3, 97))[:size]
    )
