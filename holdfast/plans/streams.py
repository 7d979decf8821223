"""Queries that run the streaming jobs over a table's files until all available data is processed."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators.cleaning import Preparation
from holdfast.session import new_scratch_path
from holdfast.sources.models import load_latest_bundle
from holdfast.sources.tables import read_table, table_path
from holdfast.streaming import metrics, scoring, traffic
from holdfast.streaming.runner import read_parquet_stream


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each accepted request exactly once and return the predictions."""
    requests_df = _read_table_stream(spark, sf_dir, "serving_requests")
    return scoring.score_requests(
        requests_df,
        load_latest_bundle(spark, sf_dir),
        new_scratch_path(spark, "request-stream"),
    )


def stream_score_cohort_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score a stream of raw customer rows using preprocessing fitted on the training export."""
    preparation = Preparation.fit(read_table(spark, sf_dir, "subscribers"))
    cohort_df = _read_table_stream(spark, sf_dir, "cohort_rows")
    model = load_latest_bundle(spark, sf_dir)
    return scoring.score_customer_rows(
        cohort_df, model, preparation, new_scratch_path(spark, "cohort-stream")
    )


def stream_ingest_prediction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate and ingest the prediction stream, then return a summary of each date partition."""
    return traffic.ingest_log(
        _read_table_stream(spark, sf_dir, "prediction_log"),
        new_scratch_path(spark, "log-ingest"),
    )


def stream_customer_risk_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each customer's current and peak risk and return the resulting table."""
    return traffic.track_customer_risk(
        _read_table_stream(spark, sf_dir, "prediction_log"),
        new_scratch_path(spark, "customer-risk"),
    )


def stream_daily_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute the daily drift share from the prediction stream."""
    log_df = _read_table_stream(spark, sf_dir, "prediction_log")
    baseline_df = read_table(spark, sf_dir, "training_features")
    return traffic.track_daily_drift(
        log_df, baseline_df, new_scratch_path(spark, "drift-stream")
    )


def stream_live_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute hourly accuracy per served model, updating it as late predictions arrive."""
    log_df = _read_table_stream(spark, sf_dir, "prediction_log")
    subscribers_df = read_table(spark, sf_dir, "subscribers")
    return traffic.track_live_accuracy(
        log_df, subscribers_df, new_scratch_path(spark, "accuracy-stream")
    )


def stream_metric_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each metric series in five-minute windows, excluding points that arrive over an hour late."""
    return metrics.aggregate_periods(
        _read_table_stream(spark, sf_dir, "metric_points"),
        new_scratch_path(spark, "metric-periods"),
    )


def stream_alarm_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all state transitions of the standard alarms."""
    return metrics.track_alarms(
        _read_table_stream(spark, sf_dir, "metric_points"),
        new_scratch_path(spark, "alarm-stream"),
    )


def stream_latency_p99(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate p99 latency per endpoint and five-minute window."""
    return metrics.track_latency(
        _read_table_stream(spark, sf_dir, "metric_points"),
        new_scratch_path(spark, "latency-stream"),
    )


def _read_table_stream(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, table_path(sf_dir, table), table)
