"""Tests for predefined queries that have no exact SQL reference, using small synthetic tables."""

import math
import random
from datetime import date, datetime

import numpy as np
import pytest

from holdfast.plans import drift, evaluation, preparation, streams
from holdfast.schema import FEATURES
from tests.support import (
    INF,
    NAN,
    accuracy,
    collect_by_key,
    make_customers,
    to_raw_export,
    collect_records,
    make_tenure_bundle,
    write_parquet,
)

CUSTOMERS = make_customers()
LATENCIES = [float(value) for value in random.Random(9).sample(range(10**6), 20_000)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    now = datetime(2025, 3, 1)
    series = {
        "metric_namespace": "Test",
        "metric_name": "PredictLatencyP99",
        "dimension": "",
        "measured_at": now,
    }
    log_defaults = {
        "log_date": now.date(),
        "scored_at": now,
        **dict.fromkeys(FEATURES, 1.0),
    }
    tables = {
        "training_features": [dict.fromkeys(FEATURES, 0) | row for row in CUSTOMERS],
        "subscribers": [
            row | {"total_charges": str(i) if i <= 300 else "junk"}
            for i, row in enumerate(to_raw_export(CUSTOMERS))
        ],
        "cohort_rows": [
            {
                "upload_id": upload_id,
                "row_no": row_no,
                "tenure": tenure,
                "contract": "never seen",
            }
            for upload_id, tenures in enumerate([["3", "60", "junk", None], ["3"]])
            for row_no, tenure in enumerate(tenures)
        ],
        "prediction_log": [
            log_defaults
            | {
                "prediction_id": i,
                "customer_id": f"C{i}",
                "tenure": row["tenure"] + 100,
            }
            for i, row in enumerate(CUSTOMERS)
        ],
        "holdout_scores": [
            {
                "run_id": "r",
                "candidate_no": 0,
                "row_no": row_no,
                "churn": churn,
                "churn_probability": score,
            }
            for row_no, (churn, score) in [
                *enumerate([(0, 0.1), (1, 0.4), (0, 0.4), (1, 1.0), (1, NAN)])
            ]
            * 2
        ],
        "metric_points": [
            series | {"ingested_at": now, "metric_value": value}
            for value in [*LATENCIES, None, INF]
        ],
        "model_bundles": [make_tenure_bundle()],
        "model_versions": [
            {"model_name": "churn-main", "version_no": 4, "created_ms": 0}
        ],
    }
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, rows in tables.items():
        write_parquet(tables_dir / f"{name}.parquet", name, rows)
    return str(tables_dir)


def test_imputes_only_invalid_charges_with_approximate_median(spark, folder):
    actual = collect_by_key(
        preparation.approx_median_fill(spark, folder),
        "row_id",
        "total_charges",
        "charges_filled",
    )
    assert actual == {
        row_id: (row_id, False) if row_id <= 300 else (150, True)
        for row_id in range(400)
    }


def test_training_features_are_standardised(spark, folder):
    rows = collect_records(
        preparation.split_and_scale(spark, folder).filter("split_name = 'train'")
    )
    tenures = [row["features"][FEATURES.index("tenure")] for row in rows]
    assert (np.mean(tenures), np.std(tenures)) == pytest.approx((0.0, 1.0))


def test_ranking_estimates_ignore_duplicates_and_count_ties_as_half(spark, folder):
    (row,) = evaluation.approx_ranking_metrics(spark, folder).collect()
    assert tuple(row) == ("r", 0, 2, 2, 3.5 / 4, pytest.approx((1 + 2 / 3) / 2))


def test_estimated_drift_distance_equals_constant_shift(spark, folder):
    actual = collect_by_key(
        drift.approx_drift_distances(spark, folder),
        "feature_name",
        "ks_statistic",
        "distance",
    )
    assert actual["tenure"] == pytest.approx((1.0, 100.0))


def test_p99_is_within_tolerance_when_period_exceeds_sketch_capacity(spark, folder):
    (period,) = streams.stream_latency_p99(spark, folder).collect()
    assert period.point_count == len(LATENCIES)
    assert np.mean(np.array(LATENCIES) <= period.p99_latency) == pytest.approx(
        0.99, abs=0.005
    )
