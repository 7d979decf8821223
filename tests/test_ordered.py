"""Tests for running totals, ranks and quantiles on skewed data against plain Python references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from holdfast.operators import ordered
from tests.support import collect_by_key, make_df


def make_skewed_rows():
    rng = random.Random(1)
    group_sizes = {"hot": 700, None: 150, "": 12, "lonely": 1}
    rows = [
        (key, position, rng.randint(-5, 50))
        for key, size in group_sizes.items()
        for position in [None, *rng.sample(range(-5_000, 5_000), size - 1)]
    ]
    rng.shuffle(rows)
    return rows


@pytest.mark.usefixtures("either_size")
def test_running_aggregates_match_reference(spark):
    rows = make_skewed_rows()
    expected = {}
    preceding_amounts = defaultdict(list)
    for key, position, amount in sorted(
        rows, key=lambda row: (row[1] is not None, row[1] or 0)
    ):
        total = sum(row[2] for row in rows if row[0] == key)
        expected[key, position] = (
            sum(preceding_amounts[key]),
            total,
            max(preceding_amounts[key], default=None),
        )
        preceding_amounts[key].append(amount)

    df = make_df(spark, "key string, place int, amount int", rows).withColumn(
        "peak", col("amount")
    )
    result_df = ordered.with_running_aggregates(
        df, ["key"], ["place"], sums=["amount"], peaks=["peak"]
    )

    assert (
        collect_by_key(
            result_df, ["key", "place"], "amount_before", "amount_total", "peak_before"
        )
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_window_partition_size_is_bounded_for_skewed_keys(spark, monkeypatch):
    partition_sizes = []
    original_accumulate = ordered._accumulate_within

    def record_partition_sizes(df, partition_columns, *args):
        partition_sizes.append(Counter(df.select(*partition_columns).collect()))
        return original_accumulate(df, partition_columns, *args)

    monkeypatch.setattr(ordered, "_accumulate_within", record_partition_sizes)
    ordered.with_rank(
        make_df(spark, "key string, place int, amount int", make_skewed_rows()),
        ["key"],
        ["place"],
        "rank",
    )

    assert (
        max(max(sizes.values()) for sizes in partition_sizes) <= 2 * ordered.SLICE_ROWS
    )


@pytest.mark.usefixtures("either_size")
def test_ranks_globally_without_partition_keys(spark):
    words = [f"{i:x}" for i in range(300)]
    ranked_df = ordered.with_rank(
        make_df(spark, "word string", [(word,) for word in words]), [], ["word"], "rank"
    )
    assert collect_by_key(ranked_df, "word", "rank") == {
        word: rank for rank, word in enumerate(sorted(words))
    }


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("share", [0.5, 0.99])
def test_quantiles_use_linear_interpolation(spark, share):
    rng = np.random.default_rng(2)
    groups = {
        "fine": rng.normal(size=500),
        "ties": rng.integers(0, 4, 200),
        "pair": [1, 2],
        "one": [7],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("one", None), ("none", None)]

    summary_df = ordered.describe(
        make_df(spark, "key string, x double", rows), ["key"], col("x"), share
    )

    assert collect_by_key(summary_df, "key", "count", "sum", "quantile") == {
        key: pytest.approx((len(values), sum(values), np.quantile(values, share)))
        for key, values in groups.items()
    }
