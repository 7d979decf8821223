"""Tests for alarm rules against an hour-by-hour reference implementation."""

import json
import random
from dataclasses import asdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from holdfast.jobs import monitoring
from holdfast.operators import alarms
from holdfast.operators.alarms import ACCURACY_RULE, AlarmRule
from holdfast.sources.stores import MonitoringStore
from tests.support import NAN, collect_by_key, make_table_df, collect_records

START = datetime(2025, 3, 8)
HOURS = 120
RULE = AlarmRule("Load", "p90", 3_600, "above", 5.0, periods=2, notify_on_recovery=True)


def make_metric_point(name, dimension, hour, value):
    timestamp = START + timedelta(hours=hour)
    series = {"metric_namespace": "Test", "metric_name": name, "dimension": dimension}
    return {
        **series,
        "measured_at": timestamp,
        "ingested_at": timestamp,
        "metric_value": value,
    }


@pytest.fixture(scope="module")
def points():
    rng = random.Random(6)
    values = [None, NAN, 1.0, 5.0, 5.0, 6.0, 9.0]
    random_points = [
        make_metric_point("Load", dimension, rng.uniform(0, HOURS), rng.choice(values))
        for dimension in ["", "a"] * 250
    ]
    breaching_points = [
        make_metric_point("Load", "firing", hour, 9.0)
        for hour in range(HOURS - 4, HOURS)
    ]
    return random_points + breaching_points + [make_metric_point("Other", "a", 3, 9.0)]


def reference_alarm_states(points):
    """Compute the expected hourly alarm state of each series."""
    states = {}
    for dimension in {row["dimension"] for row in points}:
        series_points = [
            row
            for row in points
            if (row["metric_name"], row["dimension"]) == ("Load", dimension)
        ]
        consecutive_breaches = 0
        for start in (START + timedelta(hours=hour) for hour in range(HOURS)):
            values = [
                row["metric_value"]
                for row in series_points
                if start <= row["measured_at"] < start + timedelta(hours=1)
            ]
            values = [
                value for value in values if value is not None and np.isfinite(value)
            ]
            consecutive_breaches = (
                consecutive_breaches + 1
                if values and np.quantile(values, 0.9) > RULE.threshold
                else 0
            )
            states[dimension, start] = (
                "ALARM" if consecutive_breaches >= RULE.periods else "OK"
            )
    return states


def test_timeline_covers_every_hour_between_first_and_last_point(spark, points):
    timeline_df = alarms.build_alarm_timeline(
        make_table_df(spark, "metric_points", points), RULE
    )
    actual = collect_by_key(timeline_df, ["dimension", "period_start"], "alarm_state")
    hours = [start for dimension, start in actual if dimension == "a"]
    assert actual.items() <= reference_alarm_states(points).items()
    assert len(hours) == (max(hours) - min(hours)) / timedelta(hours=1) + 1


def test_notifies_once_per_state_transition_across_reruns(spark, tmp_path, points):
    states = reference_alarm_states(points)
    transitions = {
        (dimension, start): state
        for (dimension, start), state in states.items()
        if state != states.get((dimension, start - timedelta(hours=1)), "OK")
    }
    (tmp_path / "rules.json").write_text(json.dumps([asdict(RULE)]))
    rules = monitoring.load_rules(spark, str(tmp_path / "rules.json"))
    store = MonitoringStore(spark, str(tmp_path))
    points_df = make_table_df(spark, "metric_points", points)

    monitoring.run_alarms(
        points_df.filter("date(measured_at) <= '2025-03-10'"), store, rules
    )
    notifications_df = monitoring.run_alarms(points_df, store, rules)

    assert (
        collect_by_key(notifications_df, ["dimension", "period_start"], "new_state")
        == transitions
    )
    current_states = collect_by_key(
        store.table("alarm_states").read(), "dimension", "alarm_state", "alarm_since"
    )
    assert current_states["firing"] == ("ALARM", START + timedelta(hours=HOURS - 3))
    assert current_states["a"][0] == states["a", START + timedelta(hours=HOURS - 1)]


def test_average_of_points_at_threshold_does_not_breach(spark):
    rows = [
        make_metric_point("ModelAccuracy", "a", count, 0.8)
        for count in range(1, 30)
        for _ in range(count)
    ]
    timeline_df = alarms.build_alarm_timeline(
        make_table_df(spark, "metric_points", rows), ACCURACY_RULE
    )
    assert {row["breach_run"] for row in collect_records(timeline_df)} == {0}


def test_dashboard_refresh_overwrites_only_requested_days(spark, tmp_path):
    def make_drift_share_df(value):
        return make_table_df(
            spark,
            "metric_points",
            [make_metric_point("DriftShare", "a", hour, value) for hour in (0, 24)],
        )

    monitoring.refresh_dashboard(make_drift_share_df(0.1), str(tmp_path))
    monitoring.refresh_dashboard(
        make_drift_share_df(0.3), str(tmp_path), first_day=date(2025, 3, 9)
    )

    actual = collect_by_key(
        spark.read.parquet(str(tmp_path)), "period_day", "statistic_value"
    )
    assert actual == {date(2025, 3, 8): 0.1, date(2025, 3, 9): 0.3}


@pytest.mark.parametrize(
    "change", [{"statistic": "Mode"}, {"breach_when": "near"}, {"periods": 0}]
)
def test_rejects_invalid_rule(change):
    with pytest.raises(ValueError):
        AlarmRule(**asdict(RULE) | change)
