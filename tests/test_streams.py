"""Test stream recovery: each job gets three micro-batches, fails after writing the second, and is restarted."""

import math
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from holdfast.operators.cleaning import Preparation
from holdfast.plans import drift_sql, scoring_sql, streams_sql
from holdfast.sources.models import load_latest_bundle
from holdfast.sources.tables import read_table, table_path
from holdfast.streaming import metrics, scoring, traffic
from holdfast.streaming.runner import read_parquet_stream
from tests.support import assert_matches_sql, collect_by_key, run_sql


@pytest.fixture
def interrupted(spark, tables, tmp_path, monkeypatch):
    """Provide a function that runs a streaming job on a table, fails and restarts it, and returns the final result."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def fail_before_second_commit(writer, handle_batch):
        def handle_batch_with_failure(batch_df, batch_id):
            handle_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError("stopped for the test")

        return original_foreach_batch(writer, handle_batch_with_failure)

    def run_with_restart(table_name, job, *job_args):
        source_table = pq.read_table(table_path(tables, table_name))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        # Alternate the first half of the rows between two files so that duplicates and periods span batches.
        midpoint = len(source_table) // 2
        for file_index, row_indices in enumerate(
            [
                range(0, midpoint, 2),
                range(1, midpoint, 2),
                range(midpoint, len(source_table)),
            ]
        ):
            pq.write_table(
                source_table.take(list(row_indices)),
                input_dir / f"{file_index}.parquet",
            )
        stream_df = read_parquet_stream(
            spark, str(input_dir), table_name, files_per_batch=1
        )
        output_path = str(tmp_path / "output")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", fail_before_second_commit)
            job(stream_df, *job_args, output_path)
        return job(stream_df, *job_args, output_path)

    return run_with_restart


def test_requests_are_scored_or_rejected_exactly_once(
    spark, tables, tmp_path, interrupted
):
    predictions_df = interrupted(
        "serving_requests", scoring.score_requests, load_latest_bundle(spark, tables)
    )
    assert_matches_sql(predictions_df, tables, streams_sql.REQUEST_PREDICTIONS)
    rejected_df = spark.read.parquet(str(tmp_path / "output" / "refused")).select(
        "request_id"
    )
    expected_sql = f"select request_id from ({scoring_sql.GATEWAY_RESULTS}) where status_code != 200"
    assert_matches_sql(rejected_df, tables, expected_sql)


def test_customer_rows_are_scored_exactly_once(spark, tables, interrupted):
    preparation = Preparation.fit(read_table(spark, tables, "subscribers"))
    scored_df = interrupted(
        "cohort_rows",
        scoring.score_customer_rows,
        load_latest_bundle(spark, tables),
        preparation,
    )
    assert_matches_sql(
        scored_df, tables, scoring_sql.UPLOADS_SCORED_WITH_TRAINING_ENCODING
    )


def test_predictions_are_ingested_exactly_once(tables, interrupted):
    assert_matches_sql(
        interrupted("prediction_log", traffic.ingest_log),
        tables,
        streams_sql.STORED_DAYS,
    )


def test_late_prediction_does_not_overwrite_newer_one(tables, interrupted):
    assert_matches_sql(
        interrupted("prediction_log", traffic.track_customer_risk),
        tables,
        streams_sql.CUSTOMER_RISK,
    )


def test_daily_drift_matches_batch_result(spark, tables, interrupted):
    daily_drift_df = interrupted(
        "prediction_log",
        traffic.track_daily_drift,
        read_table(spark, tables, "training_features"),
    )
    assert_matches_sql(daily_drift_df, tables, drift_sql.DAILY_DRIFT_SHARES)


def test_live_accuracy_counts_each_prediction_once(spark, tables, interrupted):
    hourly_accuracy_df = interrupted(
        "prediction_log",
        traffic.track_live_accuracy,
        read_table(spark, tables, "subscribers"),
    )
    assert_matches_sql(hourly_accuracy_df, tables, streams_sql.HOURLY_MODEL_ACCURACY)


def test_every_point_is_aggregated_or_routed_to_late_output(
    spark, tables, tmp_path, interrupted
):
    periods_df = interrupted("metric_points", metrics.aggregate_periods)
    assert_matches_sql(periods_df, tables, streams_sql.ON_TIME_PERIODS)
    late_points_df = spark.read.parquet(str(tmp_path / "output" / "late_points")).drop(
        "batch_id"
    )
    assert_matches_sql(late_points_df, tables, streams_sql.LATE_POINTS)


def test_alarm_transitions_are_independent_of_batch_boundaries(tables, interrupted):
    assert_matches_sql(
        interrupted("metric_points", metrics.track_alarms),
        tables,
        streams_sql.STATE_TRANSITIONS,
    )


def test_stream_can_start_with_empty_input_directory(spark, tables, tmp_path):
    (tmp_path / "inbox").mkdir()
    points_df = read_parquet_stream(spark, str(tmp_path / "inbox"), "metric_points")
    output_path = str(tmp_path / "output")
    assert metrics.track_alarms(points_df, output_path).count() == 0

    shutil.copy(table_path(tables, "metric_points"), tmp_path / "inbox")
    assert_matches_sql(
        metrics.track_alarms(points_df, output_path),
        tables,
        streams_sql.STATE_TRANSITIONS,
    )


def test_merged_latency_sketch_rank_error_is_within_half_a_percent(tables, interrupted):
    key_columns = ["metric_namespace", "dimension", "period_start"]
    actual_by_key = collect_by_key(
        interrupted("metric_points", metrics.track_latency),
        key_columns,
        "point_count",
        "p99_latency",
        "breaching",
    )
    expected_periods = run_sql(tables, streams_sql.SORTED_LATENCIES).to_pylist()
    assert len(actual_by_key) == len(expected_periods)
    for period in expected_periods:
        point_count, p99_latency, breaching = actual_by_key[
            tuple(period[name] for name in key_columns)
        ]
        min_rank = max(1, math.floor(0.985 * point_count))
        max_rank = math.ceil(0.995 * point_count)
        assert point_count == len(period["latencies"]) and breaching == (
            p99_latency > 2_000
        )
        assert (
            period["latencies"][min_rank - 1]
            <= p99_latency
            <= period["latencies"][max_rank - 1]
        )
