"""Production monitoring commands. They share one ``store`` directory for metrics, alerts and state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import drift, monitoring
from holdfast.operators.distributions import summarise_report
from holdfast.operators.mean_shift import DRIFT_SHARE_THRESHOLD
from holdfast.sources.stores import DEFAULT_MODEL_NAME, MonitoringStore
from holdfast.sources.tables import read_declared_input


def check_drift(
    spark: SparkSession,
    baseline: str,
    log: str,
    store: str,
    first_day: date | None = None,
    last_day: date | None = None,
    threshold: float = DRIFT_SHARE_THRESHOLD,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Compare daily means with the baseline; store results, the DriftShare metric and alerts."""
    monitoring_store = MonitoringStore(spark, store, model_name)
    return drift.check_drift(
        spark, baseline, log, monitoring_store, first_day, last_day, threshold
    ).orderBy("log_date")


def report_drift(
    spark: SparkSession,
    baseline: str,
    log: str,
    store: str,
    first_day: date | None = None,
    last_day: date | None = None,
    threshold: float = DRIFT_SHARE_THRESHOLD,
    stand_in: bool = False,
) -> DataFrame:
    """Compare daily distributions with the baseline; store reports, summaries and alerts.

    With --stand-in, fall back to a scaled sample of the baseline if --last-day has no log data.
    """
    monitoring_store = MonitoringStore(spark, store)
    report_df = drift.report_drift(
        spark,
        baseline,
        log,
        monitoring_store,
        first_day,
        last_day,
        threshold,
        stand_in=stand_in,
    )
    return summarise_report(report_df).orderBy("log_date")


def watch_accuracy(
    spark: SparkSession,
    log: str,
    export: str,
    store: str,
    model_name: str = DEFAULT_MODEL_NAME,
) -> DataFrame:
    """Publish the hourly accuracy of logged predictions and show the hours in the ALARM state."""
    predictions_df = read_declared_input(spark, log, "prediction_log")
    labels_df = read_declared_input(spark, export, "subscribers")
    hourly_df = monitoring.watch_live_accuracy(
        predictions_df, labels_df, MonitoringStore(spark, store, model_name)
    )
    return hourly_df.filter("alarm_state = 'ALARM'").orderBy("hour_start")


def run_alarms(
    spark: SparkSession, points: str, store: str, rules: str | None = None
) -> DataFrame:
    """Evaluate metric points against the default alarm rules, or rules from a JSON file, and send notifications."""
    points_df = read_declared_input(spark, points, "metric_points")
    return monitoring.run_alarms(
        points_df, MonitoringStore(spark, store), monitoring.load_rules(spark, rules)
    )


def refresh_dashboard(
    spark: SparkSession,
    points: str,
    output: str,
    rules: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Overwrite the dashboard's time series for a date range."""
    points_df = read_declared_input(spark, points, "metric_points")
    return monitoring.refresh_dashboard(
        points_df, output, monitoring.load_rules(spark, rules), first_day, last_day
    )


COMMANDS = (check_drift, report_drift, watch_accuracy, run_alarms, refresh_dashboard)
