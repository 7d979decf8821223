"""Monitoring queries for metric statistics, alarms and the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import monitoring as jobs
from holdfast.operators import alarms
from holdfast.operators.alarms import ACCURACY_RULE, DRIFT_RULE, LATENCY_RULE
from holdfast.session import new_scratch_path
from holdfast.sources.stores import MonitoringStore
from holdfast.sources.tables import read_table


def metric_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the hourly count, min, max, sum, mean and 99th percentile for each metric series."""
    return alarms.compute_period_statistics(_read_metric_points(spark, sf_dir))


def monitoring_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the dashboard and return its drift share, model accuracy and prediction latency series."""
    return jobs.refresh_dashboard(
        _read_metric_points(spark, sf_dir), new_scratch_path(spark, "dashboard")
    )


def alarm_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the default alarm rules and return the notifications they send."""
    return jobs.run_alarms(
        _read_metric_points(spark, sf_dir),
        MonitoringStore(spark, new_scratch_path(spark, "alarms")),
    )


def active_alarms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current state of each alarm and, if active, when it started firing."""
    points_df = _read_metric_points(spark, sf_dir)
    return alarms.get_current_states(
        alarms.alarm_states(alarms.compute_rule_statistics(points_df)),
        alarms.get_latest_epoch_seconds(points_df),
    )


def drift_share_alarm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily drift alarm state for each monitored model."""
    return alarms.build_alarm_timeline(
        _read_metric_points(spark, sf_dir), DRIFT_RULE
    ).selectExpr(
        "metric_namespace",
        "dimension",
        "date(period_start) as period_day",
        "point_count",
        "statistic_value as max_share",
        "alarm_state",
        "state_changed",
    )


def accuracy_alarm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hourly accuracy alarm state for each monitored model."""
    return alarms.build_alarm_timeline(
        _read_metric_points(spark, sf_dir), ACCURACY_RULE
    ).selectExpr(
        "metric_namespace",
        "dimension",
        "period_start",
        "point_count",
        "statistic_value as mean_accuracy",
        "breach_run",
        "alarm_state",
    )


def latency_alarm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latency alarm state per endpoint for each five-minute period that has data points."""
    rules = [LATENCY_RULE]
    return alarms.alarm_states(
        alarms.compute_rule_statistics(_read_metric_points(spark, sf_dir), rules), rules
    ).selectExpr(
        "metric_namespace",
        "dimension",
        "period_start",
        "point_count",
        "statistic_value as p99_latency",
        "breaching",
        "alarm_state",
    )


def live_accuracy_alarm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the accuracy alarm on the observed hourly accuracy of logged predictions."""
    predictions_df = read_table(spark, sf_dir, "prediction_log")
    subscribers_df = read_table(spark, sf_dir, "subscribers")
    return jobs.watch_live_accuracy(
        predictions_df,
        subscribers_df,
        MonitoringStore(spark, new_scratch_path(spark, "live-accuracy")),
    )


def _read_metric_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "metric_points")
