"""Alarm and dashboard jobs for metric data points."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.periods import period_number, in_date_range
from holdfast.operators import alarms, traffic
from holdfast.operators.alarms import (
    ACCURACY_RULE,
    STANDARD_RULES,
    AlarmRule,
    get_rule_attribute,
)
from holdfast.schema import SERIES_KEYS
from holdfast.session import run_concurrently, materialize
from holdfast.sources import files
from holdfast.sources.folders import repartition_for_write, partition_overwrite_writer
from holdfast.sources.stores import MonitoringStore


def load_rules(spark: SparkSession, path: str | None) -> Sequence[AlarmRule]:
    """Load a JSON list of ``AlarmRule`` objects, or return the standard rules if no path is given."""
    return (
        [AlarmRule(**fields) for fields in files.read_json(spark, path)]
        if path
        else STANDARD_RULES
    )


def run_alarms(
    points: DataFrame,
    store: MonitoringStore,
    rules: Sequence[AlarmRule] = STANDARD_RULES,
) -> DataFrame:
    """Evaluate the alarm rules for each series, store new notifications, and upsert the current alarm states."""
    spark = points.sparkSession
    states, latest_epoch_seconds = run_concurrently(
        spark,
        lambda: materialize(
            alarms.alarm_states(alarms.compute_rule_statistics(points, rules), rules)
        ),
        lambda: alarms.get_latest_epoch_seconds(points),
    )
    notifications, _ = run_concurrently(
        spark,
        lambda: store.notify(
            alarms.get_notifications(states, latest_epoch_seconds, rules)
        ),
        lambda: store.table("alarm_states", *SERIES_KEYS).upsert(
            alarms.get_current_states(states, latest_epoch_seconds, rules)
        ),
    )
    return notifications


def refresh_dashboard(
    points: DataFrame,
    output_path: str,
    rules: Sequence[AlarmRule] = STANDARD_RULES,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Recompute and return the dashboard series for whole days, overwriting their metric and day partitions."""
    points_in_range = points.filter(
        in_date_range(col("measured_at").cast("date"), first_day, last_day)
    )
    series = alarms.compute_rule_statistics(points_in_range, rules).select(
        *SERIES_KEYS,
        "period_start",
        get_rule_attribute(rules, lambda rule: rule.period_seconds).alias(
            "period_seconds"
        ),
        get_rule_attribute(rules, lambda rule: rule.statistic).alias("statistic_name"),
        "point_count",
        "statistic_value",
        get_rule_attribute(rules, lambda rule: rule.guide_line)
        .cast("double")
        .alias("guide_line"),
    )
    series = materialize(series)
    partition_columns = ["metric_name", "period_day"]
    output_df = series.withColumn("period_day", col("period_start").cast("date"))
    partition_overwrite_writer(
        repartition_for_write(output_df, partition_columns), *partition_columns
    ).parquet(output_path)
    return series


def watch_live_accuracy(
    prediction_log: DataFrame, export: DataFrame, store: MonitoringStore
) -> DataFrame:
    """Publish the hourly accuracy of logged predictions and evaluate the accuracy alarm on it."""
    hourly_accuracy = materialize(
        traffic.compute_hourly_accuracy(
            traffic.label_predictions(
                prediction_log, traffic.build_label_lookup(export)
            )
        )
    )
    points = store.publish(
        hourly_accuracy, ACCURACY_RULE.metric_name, at="hour_start", value="accuracy"
    )
    period_no = period_number(col("hour_start"), ACCURACY_RULE.period_seconds)
    periods = points.withColumns(
        {"period_no": period_no, "statistic_value": col("accuracy")}
    )
    return alarms.alarm_states(periods, [ACCURACY_RULE]).select(
        *hourly_accuracy.columns, "breaching", "alarm_state"
    )
