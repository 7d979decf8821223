"""Tests for the daily drift jobs: inputs, stored outputs and reruns."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from holdfast.jobs.drift import check_drift, report_drift
from holdfast.schema import FEATURES, MissingColumnsError
from holdfast.sources.stores import MonitoringStore
from tests.support import make_arrow_table, collect_by_key, write_parquet, write_text

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture
def baseline(spark, tmp_path):
    rows = [
        {"row_id": row_id, **dict.fromkeys(FEATURES, row_id % 2), "churn": 0}
        for row_id in range(40)
    ]
    return write_parquet(tmp_path / "baseline.parquet", "training_features", rows)


@pytest.fixture
def store(spark, tmp_path):
    return MonitoringStore(spark, str(tmp_path / "store"))


def write_csv_day(log_dir, day, shifted):
    """Write a daily CSV log that matches the baseline except for a large shift in the first ``shifted`` features."""
    lines = [
        ",".join(["9"] * shifted + [str(i % 2)] * (len(FEATURES) - shifted))
        for i in range(20)
    ]
    header = ",".join(name.title().replace("_", "") for name in FEATURES)
    write_text(log_dir / str(day) / "predictions.csv", "\n".join([header, *lines]))


def test_rerunning_a_day_overwrites_its_outputs(spark, tmp_path, baseline, store):
    log_dir = tmp_path / "log"
    write_csv_day(log_dir, FIRST, shifted=4)
    write_csv_day(log_dir, THIRD, shifted=5)

    daily_results = collect_by_key(
        check_drift(spark, baseline, str(log_dir), store),
        "log_date",
        "day_status",
        "drift_detected",
    )
    assert daily_results == {
        FIRST: ("ok", True),
        SECOND: ("no_data", None),
        THIRD: ("ok", True),
    }

    write_csv_day(log_dir, THIRD, shifted=3)
    check_drift(spark, baseline, str(log_dir), store, THIRD, THIRD)

    assert collect_by_key(
        store.table("drift_alerts").read(), "log_date", "share_line"
    ) == {FIRST: "Drift Share: 21.1%"}
    points = collect_by_key(
        store.table("metric_points").read(), "measured_at", "metric_value"
    )
    assert {timestamp.date(): value for timestamp, value in points.items()} == {
        FIRST: 0.2105,
        THIRD: 0.1579,
    }
    (result_path,) = (tmp_path / "store" / "drift_results" / f"log_date={THIRD}").glob(
        "*.json"
    )
    assert json.loads(result_path.read_text())["drifted_columns"] == 3


def test_reads_only_requested_partitions_and_requires_all_features(
    spark, tmp_path, baseline, store
):
    partition_dir = tmp_path / "log" / f"log_date={FIRST}"
    partition_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("prediction_log", [{}]).drop_columns(["log_date", "tenure"]),
        partition_dir / "part.parquet",
    )

    result_df = check_drift(
        spark, baseline, str(partition_dir.parent), store, SECOND, SECOND
    )
    assert collect_by_key(result_df, "log_date", "day_status", "row_count") == {
        SECOND: ("no_data", 0)
    }
    with pytest.raises(MissingColumnsError, match="tenure"):
        check_drift(spark, baseline, str(partition_dir.parent), store, FIRST, SECOND)


def test_missing_baseline_raises(spark, tmp_path, store):
    with pytest.raises(FileNotFoundError):
        check_drift(spark, str(tmp_path / "nothing"), str(tmp_path / "log"), store)


def test_alert_includes_report_path(spark, tmp_path, baseline, store):
    write_csv_day(tmp_path / "log", FIRST, shifted=0)
    write_csv_day(tmp_path / "log", SECOND, shifted=10)

    report_drift(spark, baseline, str(tmp_path / "log"), store)

    alerts = collect_by_key(
        store.table("report_alerts").read(), "log_date", "message_text"
    )
    report_path = f"{store.path}/drift_reports/log_date={SECOND}"
    assert list(alerts) == [SECOND] and report_path in alerts[SECOND]
    assert (
        spark.read.parquet(report_path).filter("drifted and dataset_drift").count()
        == 10
    )


def test_missing_day_falls_back_to_scaled_sample(
    spark, tmp_path, baseline, store, caplog
):
    report_df = report_drift(
        spark, baseline, str(tmp_path / "log"), store, THIRD, THIRD, stand_in=True
    )
    assert collect_by_key(report_df.filter("drifted"), "feature_name", "log_date") == {
        "tenure": THIRD
    }
    assert "stands in" in caplog.text
