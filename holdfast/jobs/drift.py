"""Daily drift detection jobs that compare the production log with a baseline on the baseline's features.

Rerunning a job overwrites its output for the dates it covers.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, concat, lit

from holdfast.operators import alarms, distributions, mean_shift, sketches
from holdfast.operators.alarms import DRIFT_RULE
from holdfast.operators.mean_shift import DRIFT_SHARE_THRESHOLD
from holdfast.schema import CONTINUOUS_FEATURES, get_feature_columns
from holdfast.session import run_concurrently, materialize, materialize_and_aggregate
from holdfast.sources.folders import (
    DatePartitionedTable,
    repartition_for_write,
    partition_overwrite_writer,
)
from holdfast.sources.stores import MonitoringStore
from holdfast.sources.tables import read_baseline, read_logged_features, read_processed
from holdfast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def check_drift(
    spark: SparkSession,
    baseline_path: str,
    log_path: str,
    store: MonitoringStore,
    first_day: date | None = None,
    last_day: date | None = None,
    threshold: float = DRIFT_SHARE_THRESHOLD,
) -> DataFrame:
    """Compare daily feature means with the baseline and write the results, drift metric and any alerts.

    Returns one row per calendar day. Days with no log data are reported as missing and do not fail the job.
    """
    baseline = read_baseline(spark, baseline_path)
    current = read_logged_features(
        spark, log_path, first_day, last_day, baseline.columns
    )
    shifts = mean_shift.compute_mean_shifts(
        baseline, current, features=baseline.columns
    )
    daily_summary, date_filter = _cache_with_day_filter(
        mean_shift.summarise_shifts(
            shifts, "log_date", threshold, len(baseline.columns)
        )
    )
    alerts = mean_shift.build_alert_messages(daily_summary.filter("drift_detected"))
    run_concurrently(
        spark,
        lambda: _write_daily_json(daily_summary, f"{store.path}/drift_results"),
        lambda: store.publish(
            daily_summary, DRIFT_RULE.metric_name, at="log_date", value="drift_share"
        ),
        lambda: _replace_alerts(store, "drift_alerts", alerts, date_filter),
    )
    return mean_shift.fill_missing_days(daily_summary, first_day, last_day)


def report_drift(
    spark: SparkSession,
    baseline_path: str,
    log_path: str,
    store: MonitoringStore,
    first_day: date | None = None,
    last_day: date | None = None,
    threshold: float = DRIFT_SHARE_THRESHOLD,
    *,
    stand_in: bool = False,
) -> DataFrame:
    """Compare daily feature distributions with the baseline and write the report, summary and any alerts.

    If ``stand_in`` is set and the date range has no log data, fall back to synthetic data dated ``last_day``.
    """
    baseline = read_processed(spark, baseline_path)
    features = get_feature_columns(baseline.columns)
    current = read_logged_features(spark, log_path, first_day, last_day, features)
    if stand_in and last_day and current.isEmpty():
        current = generate_fallback_traffic(baseline, last_day).withColumn(
            "log_date", lit(last_day)
        )
    report, date_filter = _cache_with_day_filter(
        distributions.build_drift_report(baseline, current, features, threshold)
    )

    report_table = DatePartitionedTable(spark, f"{store.path}/drift_reports")
    report_path = concat(
        lit(f"{report_table.path}/log_date="), col("log_date").cast("string")
    )
    daily_summary = distributions.summarise_report(report).withColumn(
        "report_path", report_path
    )
    alerts = mean_shift.build_alert_messages(daily_summary.filter("alert"), report_path)
    run_concurrently(
        spark,
        lambda: report_table.replace_days(report),
        lambda: _write_daily_json(daily_summary, f"{store.path}/drift_summaries"),
        lambda: _replace_alerts(store, "report_alerts", alerts, date_filter),
    )
    return report


def generate_fallback_traffic(
    baseline: DataFrame, day: date | None = None
) -> DataFrame:
    """Generate synthetic rows for a day with no log data, and warn that they are not real traffic."""
    log.warning(
        "no production log for %s: a stretched sample of the baseline stands in",
        day or "the day",
    )
    return mean_shift.generate_synthetic_drift(baseline)


def record_alerts(
    baseline: DataFrame, traffic: DataFrame, store: MonitoringStore
) -> DataFrame:
    """Upsert an alert for each day whose feature means have drifted, and return the alerts table."""
    daily_summary = mean_shift.summarise_shifts(
        mean_shift.compute_mean_shifts(baseline, traffic)
    )
    alerts = mean_shift.build_alert_messages(daily_summary.filter("drift_detected"))
    return store.table("drift_alerts", "log_date").upsert(alerts).read()


def trace_alarm_episodes(
    baseline: DataFrame, traffic: DataFrame, store: MonitoringStore
) -> DataFrame:
    """Publish the daily drift share, evaluate the drift alarm on it, and return the alarm episodes."""
    daily_summary = materialize(
        mean_shift.summarise_shifts(mean_shift.compute_mean_shifts(baseline, traffic))
    )
    points = store.publish(
        daily_summary, DRIFT_RULE.metric_name, at="log_date", value="drift_share"
    )
    rules = [DRIFT_RULE]
    latest_epoch_seconds = alarms.get_latest_epoch_seconds(points)
    states = alarms.alarm_states(alarms.compute_rule_statistics(points, rules), rules)
    store.notify(alarms.get_notifications(states, latest_epoch_seconds, rules))
    return alarms.get_alarm_episodes(states, latest_epoch_seconds, rules).selectExpr(
        "date(first_period) as first_day",
        "date(last_period) as last_day",
        "period_count as day_count",
        "highest_value as peak_share",
        "date(cleared_at) as cleared_on",
    )


def estimate_drift(
    baseline: DataFrame,
    traffic: DataFrame,
    summary_path: str,
    features: Sequence[str] = CONTINUOUS_FEATURES,
) -> DataFrame:
    """Estimate daily distribution distances. The baseline is scanned only if ``summary_path`` has no summary yet."""
    summary_table = VersionedTable(baseline.sparkSession, summary_path)
    if not summary_table.exists:
        summary_table.replace(sketches.compute_quantile_summaries(baseline, features))
    return sketches.estimate_distances(
        summary_table.read(),
        sketches.compute_quantile_summaries(traffic, features, ["log_date"]),
    )


def _cache_with_day_filter(df: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with a predicate matching its log dates."""
    materialized, log_dates = materialize_and_aggregate(df, collect_set("log_date"))
    return materialized, col("log_date").isin(list(log_dates))


def _write_daily_json(df: DataFrame, path: str) -> None:
    partition_overwrite_writer(
        repartition_for_write(df, ["log_date"]), "log_date"
    ).json(path)


def _replace_alerts(
    store: MonitoringStore, table_name: str, alerts: DataFrame, date_filter: Column
) -> None:
    store.table(table_name, "log_date").upsert(alerts, replacing=date_filter)
