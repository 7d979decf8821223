"""Streaming commands that read incoming Parquet files from a directory.

Each processes the available data and exits, or keeps running if ``every`` sets a trigger interval (e.g. '1 minute').
Restarting with the same ``output`` resumes from the last checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.monitoring import load_rules
from holdfast.sources.models import load_preparation, load_scorer
from holdfast.sources.tables import read_baseline, read_declared_input
from holdfast.streaming import metrics, scoring, traffic
from holdfast.streaming.runner import read_parquet_stream


def stream_requests(
    spark: SparkSession,
    requests: str,
    model: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming request exactly once."""
    scorer = load_scorer(spark, model)
    return scoring.score_requests(
        read_parquet_stream(spark, requests, "serving_requests"), scorer, output, every
    )


def stream_customers(
    spark: SparkSession,
    rows: str,
    model: str,
    output: str,
    codes: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming raw customer rows using the fitted encodings in --codes (default: those saved with the model)."""
    scorer = load_scorer(spark, model)
    preprocessor = load_preparation(spark, codes or model)
    return scoring.score_customer_rows(
        read_parquet_stream(spark, rows, "cohort_rows"),
        scorer,
        preprocessor,
        output,
        every,
    )


def stream_log(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> DataFrame:
    """Ingest incoming predictions into daily partitions, deduplicating redelivered records."""
    return traffic.ingest_log(
        read_parquet_stream(spark, log, "prediction_log"), output, every
    )


def stream_risk(
    spark: SparkSession, log: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the table of each customer's current risk."""
    return traffic.track_customer_risk(
        read_parquet_stream(spark, log, "prediction_log"), output, every
    )


def stream_drift(
    spark: SparkSession, log: str, baseline: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the daily drift share."""
    baseline_df = read_baseline(spark, baseline)
    return traffic.track_daily_drift(
        read_parquet_stream(spark, log, "prediction_log"), baseline_df, output, every
    )


def stream_accuracy(
    spark: SparkSession, log: str, export: str, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the hourly accuracy of each served model."""
    labels_df = read_declared_input(spark, export, "subscribers")
    return traffic.track_live_accuracy(
        read_parquet_stream(spark, log, "prediction_log"), labels_df, output, every
    )


def stream_periods(
    spark: SparkSession, points: str, output: str, every: str | None = None
) -> DataFrame:
    """Aggregate incoming metric points into five-minute windows, quarantining late data."""
    return metrics.aggregate_periods(
        read_parquet_stream(spark, points, "metric_points"), output, every
    )


def stream_latency(
    spark: SparkSession, points: str, output: str, every: str | None = None
) -> DataFrame:
    """Track approximate p99 latency per endpoint and five-minute window."""
    return metrics.track_latency(
        read_parquet_stream(spark, points, "metric_points"), output, every
    )


def stream_alarms(
    spark: SparkSession,
    points: str,
    output: str,
    rules: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record every alarm state transition, using the default rules or rules from a JSON file."""
    return metrics.track_alarms(
        read_parquet_stream(spark, points, "metric_points"),
        output,
        every,
        load_rules(spark, rules),
    )


COMMANDS = (
    stream_requests,
    stream_customers,
    stream_log,
    stream_risk,
    stream_drift,
    stream_accuracy,
    stream_periods,
    stream_latency,
    stream_alarms,
)
