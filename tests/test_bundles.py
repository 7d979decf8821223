"""Tests for scoring with saved model bundles."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from holdfast.operators import bundles
from holdfast.operators.bundles import Bundle
from holdfast.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    evaluate_expression,
    collect_by_key,
    make_table_df,
    make_tenure_bundle,
)


def reference_probability(bundle_row, vector):
    nodes = {(node.tree_no, node.node_no): node for node in bundle_row.nodes}
    values = [NAN if value is None else value for value in vector]
    scaled = [
        (value - mean) / scale
        for value, mean, scale in zip(
            values, bundle_row.scaler_mean, bundle_row.scaler_scale
        )
    ]
    margin = bundle_row.base_margin
    for tree in {tree for tree, _ in nodes}:
        node = nodes[tree, 0]
        while node.leaf_value is None:
            node = nodes[
                tree,
                (
                    node.yes_node
                    if scaled[node.feature_no] < node.threshold
                    else node.no_node
                ),
            ]
        margin += node.leaf_value
    return 1 / (1 + math.exp(-margin))


def test_scores_match_reference_tree_traversal(spark, tables):
    rng = np.random.default_rng(7)
    for row in read_table(spark, tables, "model_bundles").collect():
        num_features = len(row.feature_names)
        vectors = rng.normal(
            row.scaler_mean, row.scaler_scale, (30, num_features)
        ).tolist()
        vectors += [
            [edge_value] * num_features for edge_value in (None, NAN, INF, -INF, 1e308)
        ]
        actual = evaluate_expression(
            spark,
            Bundle.from_row(row).probability(col("x")),
            "array<double>",
            [None, *vectors],
        )
        assert actual == pytest.approx(
            [None, *[reference_probability(row, vector) for vector in vectors]],
            abs=1e-11,
        )


def test_missing_or_malformed_bundle_fails_fast(spark):
    malformed_bundle = make_tenure_bundle()
    malformed_bundle["nodes"].pop()
    with pytest.raises(LookupError, match="no saved model"):
        Bundle.newest(make_table_df(spark, "model_bundles", []))
    with pytest.raises(ValueError, match="lacks node 2"):
        Bundle.newest(make_table_df(spark, "model_bundles", [malformed_bundle]))


def test_compares_bundles_across_scans_and_selects_oldest_on_tie(spark, monkeypatch):
    monkeypatch.setattr(bundles, "BUNDLES_PER_SCAN", 2)
    bundles_df = make_table_df(
        spark,
        "model_bundles",
        [
            make_tenure_bundle(9, 5.0),
            make_tenure_bundle(1, 2.0),
            make_tenure_bundle(4, 4.5),
        ],
    )
    features_df = make_table_df(
        spark,
        "training_features",
        [{"tenure": months, "churn": int(months < 5)} for months in range(10)],
    )
    actual = collect_by_key(
        bundles.compare_bundles(bundles_df, features_df),
        "bundle_id",
        "correct_rows",
        "selected",
    )
    assert actual == {1: (7, False), 4: (10, True), 9: (10, False)}
