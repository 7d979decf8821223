"""Per-period statistics and threshold alarms for metric time series.

Data points are aggregated to one row per period before any window function runs, so the size of a
window partition is bounded by the number of periods, regardless of how many points the series has.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from holdfast.functions.numbers import is_finite
from holdfast.functions.periods import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    validate_period,
    epoch_seconds,
    from_epoch_seconds,
    period_number,
)
from holdfast.operators.ordered import describe
from holdfast.schema import SERIES_KEYS

OK, ALARM = "OK", "ALARM"

_PERCENTILE = re.compile(r"p(100|[0-9]{1,2}(\.[0-9]+)?)")
_PLAIN_STATISTICS = {
    "Minimum": "min",
    "Maximum": "max",
    "Sum": "sum",
    "Average": "mean",
    "SampleCount": "count",
}


@dataclass(frozen=True)
class AlarmRule:
    """A rule that fires while a series' statistic breaches the threshold for ``periods`` consecutive periods.

    ``statistic`` is Minimum, Maximum, Sum, Average, SampleCount or a percentile such as p99.
    Periods with no data points are treated as not breaching.
    """

    metric_name: str
    statistic: str
    period_seconds: int
    breach_when: str
    threshold: float
    periods: int = 1
    notify_on_recovery: bool = False
    guide_line: float | None = None

    def __post_init__(self):
        validate_period(self.period_seconds)
        if self.statistic not in _PLAIN_STATISTICS and self.quantile is None:
            raise ValueError(f"unknown statistic {self.statistic}")
        if self.breach_when not in ("above", "below") or self.periods < 1:
            raise ValueError(
                "a rule breaches 'above' or 'below' its threshold, for at least one period"
            )

    @property
    def quantile(self) -> float | None:
        """The percentile as a fraction in [0, 1], or None if the statistic is not a percentile."""
        match = _PERCENTILE.fullmatch(self.statistic)
        return float(match[1]) / 100 if match else None

    def breached_by(self, value: Column) -> Column:
        """Return whether ``value`` breaches the threshold. Values equal to the threshold do not."""
        return (
            value > self.threshold
            if self.breach_when == "above"
            else value < self.threshold
        )


# Standard alarm rules for drift, model quality and serving latency (in milliseconds).
DRIFT_RULE = AlarmRule(
    "DriftShare",
    "Maximum",
    DAY,
    "above",
    0.20,
    periods=1,
    notify_on_recovery=True,
    guide_line=0.20,
)
ACCURACY_RULE = AlarmRule(
    "ModelAccuracy", "Average", HOUR, "below", 0.80, periods=3, guide_line=0.80
)
LATENCY_RULE = AlarmRule(
    "PredictLatencyP99", "p99", FIVE_MINUTES, "above", 2000.0, periods=3
)
STANDARD_RULES = (DRIFT_RULE, ACCURACY_RULE, LATENCY_RULE)


def get_rule_attribute(
    rules: Sequence[AlarmRule], getter: Callable[[AlarmRule], Any]
) -> Column:
    """Return a column holding ``getter(rule)`` for the rule that matches each row's metric."""
    return coalesce(
        *[when(col("metric_name") == rule.metric_name, getter(rule)) for rule in rules]
    )


def filter_monitored_points(points: DataFrame, rules: Sequence[AlarmRule]) -> DataFrame:
    """Keep the finite data points of metrics that have an alarm rule."""
    metric_names = [rule.metric_name for rule in rules]
    if not metric_names or len(set(metric_names)) < len(metric_names):
        raise ValueError("give at least one rule, and no more than one per metric")
    return points.filter(
        col("metric_name").isin(metric_names) & is_finite(col("metric_value"))
    )


def get_latest_epoch_seconds(points: DataFrame) -> int | None:
    """Return the latest event time across all metrics in epoch seconds, used as the as-of time for alarms."""
    return points.agg(epoch_seconds(F.max("measured_at"))).first()[0]


def compute_period_statistics(
    points: DataFrame, period_seconds: int = HOUR
) -> DataFrame:
    """Compute count, min, max, sum, mean and exact p99 for each series and non-empty period."""
    validate_period(period_seconds)
    value = col("metric_value")
    period_no = period_number(col("measured_at"), period_seconds)
    bucketed = points.filter(is_finite(value)).withColumn("period_no", period_no)
    return describe(bucketed, [*SERIES_KEYS, "period_no"], value, 0.99).select(
        *SERIES_KEYS,
        from_epoch_seconds(col("period_no") * period_seconds).alias("period_start"),
        col("count").alias("point_count"),
        *[col(name).alias(f"{name}_value") for name in ("min", "max", "sum")],
        _clamped_mean().alias("mean_value"),
        col("quantile").alias("p99_value"),
    )


def compute_rule_statistics(
    points: DataFrame, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Compute ``point_count`` and the rule's ``statistic_value`` for each series and non-empty period."""
    return finalise_rule_statistics(to_partial_aggregates(points, rules), rules)


def to_partial_aggregates(points: DataFrame, rules: Sequence[AlarmRule]) -> DataFrame:
    """Convert each monitored point to a partial aggregate: its period, ``count``, ``min``, ``max`` and ``sum``.

    Rows with the same series, period and ``kept_value`` can be merged with ``build_merge_aggregates``.
    ``kept_value`` is the metric value for percentile rules and a constant for all other rules.
    """
    monitored = filter_monitored_points(points, rules)
    value = col("metric_value")
    period_no = period_number(col("measured_at"), _period_seconds(rules))
    return monitored.select(
        *SERIES_KEYS,
        period_no.alias("period_no"),
        _period_start(period_no, rules).alias("period_start"),
        get_rule_attribute(
            rules, lambda rule: 0.0 if rule.quantile is None else value
        ).alias("kept_value"),
        lit(1).alias("count"),
        *[value.alias(name) for name in ("min", "max", "sum")],
    )


def build_merge_aggregates() -> dict[str, Column]:
    """Return the expressions that merge partial aggregates, keyed by column name."""
    agg_funcs = {"count": F.sum, "min": F.min, "max": F.max, "sum": F.sum}
    return {name: agg_func(name).alias(name) for name, agg_func in agg_funcs.items()}


def finalise_rule_statistics(
    partial_aggs: DataFrame, rules: Sequence[AlarmRule]
) -> DataFrame:
    """Build the result of ``compute_rule_statistics`` from merged or unmerged partial aggregates."""
    keys, results = [*SERIES_KEYS, "period_no"], []
    for quantile in dict.fromkeys(rule.quantile for rule in rules):
        rule_group = [rule for rule in rules if rule.quantile == quantile]
        group_aggs = partial_aggs.filter(
            col("metric_name").isin([rule.metric_name for rule in rule_group])
        )
        if quantile is None:
            period_stats = (
                group_aggs.groupBy(*keys)
                .agg(*build_merge_aggregates().values())
                .withColumn("mean", _clamped_mean())
            )
            statistic = get_rule_attribute(
                rule_group,
                lambda rule: col(_PLAIN_STATISTICS[rule.statistic]).cast("double"),
            )
        else:
            period_stats = describe(
                group_aggs, keys, col("kept_value"), quantile, col("count")
            )
            statistic = col("quantile")
        results.append(
            period_stats.select(
                *keys,
                col("count").alias("point_count"),
                statistic.alias("statistic_value"),
            )
        )
    return reduce(DataFrame.unionByName, results).withColumn(
        "period_start", _period_start(col("period_no"), rules)
    )


def alarm_states(
    period_stats: DataFrame, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Add ``breaching``, ``breach_run`` (the consecutive breach count) and ``alarm_state`` to each period."""
    period_no = col("period_no")
    breaching = col("breaching")
    evaluated = period_stats.withColumn(
        "breaching",
        get_rule_attribute(
            rules, lambda rule: rule.breached_by(col("statistic_value"))
        ),
    )
    continues_run = (
        lag(when(breaching, period_no)).over(_series_window()).eqNullSafe(period_no - 1)
    )
    with_run_start = evaluated.withColumn("_run_start", when(~continues_run, period_no))
    run_length = when(
        breaching, period_no - F.max("_run_start").over(_series_window()) + 1
    ).otherwise(0)
    state = when(col("breach_run") >= _evaluation_periods(rules), ALARM).otherwise(OK)
    return (
        with_run_start.withColumn("breach_run", run_length.cast("int"))
        .withColumn("alarm_state", state)
        .drop("_run_start")
    )


def build_alarm_timeline(points: DataFrame, rule: AlarmRule) -> DataFrame:
    """Return each series' state for every period from its first to its last point, including empty periods."""
    period_no = col("period_no")
    state = col("alarm_state")
    previous_state = when(
        lag(period_no).over(_series_window()) == period_no - 1,
        lag(state).over(_series_window()),
    )
    states = alarm_states(compute_rule_statistics(points, [rule]), [rule]).withColumns(
        {
            "previous_state": coalesce(previous_state, lit(OK)),
            "silent_periods": coalesce(
                lead(period_no).over(_series_window()) - period_no - 1, lit(0)
            ),
        }
    )
    offset = col("offset")
    has_points = offset == 0
    state_changed = when(has_points, state != col("previous_state")).otherwise(
        (offset == 1) & (state == ALARM)
    )
    return states.withColumn(
        "offset", explode(sequence(lit(0), "silent_periods"))
    ).select(
        *SERIES_KEYS,
        _period_start(period_no + offset, [rule]).alias("period_start"),
        when(has_points, col("point_count")).otherwise(0).alias("point_count"),
        when(has_points, col("statistic_value")).alias("statistic_value"),
        when(has_points, col("breach_run")).otherwise(0).alias("breach_run"),
        when(has_points, state).otherwise(OK).alias("alarm_state"),
        state_changed.alias("state_changed"),
    )


def get_state_transitions(
    states: DataFrame, as_of: int | None, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Return each state transition and its triggering statistic, up to the period containing ``as_of``.

    An alarm clears in the period after its last breach, so empty periods do not need to be gap-filled.
    """
    period_no = col("period_no")
    next_row = lead(struct(period_no, "breaching", "statistic_value")).over(
        _series_window()
    )
    with_next = states.withColumn("next", next_row).withColumn(
        "next", when(col("next.period_no") == period_no + 1, col("next"))
    )

    def build_transition(period: Column, state: str, value_col: str) -> Column:
        return struct(
            period.alias("period_no"),
            lit(state).alias("new_state"),
            col(value_col).alias("value"),
        )

    triggered = col("breach_run") == _evaluation_periods(rules)
    cleared = (col("alarm_state") == ALARM) & ~col("next.breaching").eqNullSafe(True)
    transitions = array(
        when(triggered, build_transition(period_no, ALARM, "statistic_value")),
        when(
            cleared & (period_no < _period_number(as_of, rules)),
            build_transition(period_no + 1, OK, "next.statistic_value"),
        ),
    )
    return with_next.select(*SERIES_KEYS, inline(array_compact(transitions))).select(
        *SERIES_KEYS,
        _period_start(period_no, rules).alias("period_start"),
        "new_state",
        col("value").alias("statistic_value"),
    )


def get_notifications(
    states: DataFrame, as_of: int | None, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Return all transitions to ALARM, plus recoveries for rules with ``notify_on_recovery`` set."""
    should_notify = (col("new_state") == ALARM) | get_rule_attribute(
        rules, lambda rule: rule.notify_on_recovery
    )
    return get_state_transitions(states, as_of, rules).filter(should_notify)


def get_current_states(
    states: DataFrame, as_of: int | None, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Return each series' state, statistic and alarm start time for the period containing ``as_of``."""
    is_current = col("period_no") == _period_number(as_of, rules)
    firing_from = col("period_no") - col("breach_run") + _evaluation_periods(rules)
    series = states.groupBy(*SERIES_KEYS).agg(
        F.max(when(is_current, col("statistic_value"))).alias("statistic_value"),
        F.max(when(is_current & (col("alarm_state") == ALARM), firing_from)).alias(
            "firing_from"
        ),
    )
    return series.select(
        *SERIES_KEYS,
        when(isnull("firing_from"), OK).otherwise(ALARM).alias("alarm_state"),
        "statistic_value",
        _period_start(col("firing_from"), rules).alias("alarm_since"),
    )


def get_alarm_episodes(
    states: DataFrame, as_of: int | None, rules: Sequence[AlarmRule] = STANDARD_RULES
) -> DataFrame:
    """Return one row per run of consecutive ALARM periods, with its bounds, length, max statistic and recovery time."""
    recovery_period = F.max("period_no") + 1
    return (
        states.filter(col("alarm_state") == ALARM)
        .groupBy(*SERIES_KEYS, (col("period_no") - col("breach_run")).alias("_episode"))
        .agg(
            F.min("period_start").alias("first_period"),
            F.max("period_start").alias("last_period"),
            count("*").cast("int").alias("period_count"),
            F.max("statistic_value").alias("highest_value"),
            when(
                recovery_period <= _period_number(as_of, rules),
                _period_start(recovery_period, rules),
            ).alias("cleared_at"),
        )
        .drop("_episode")
    )


def _clamped_mean() -> Column:
    """Clamp the mean to [min, max] so rounding error cannot cause a breach when all points equal the threshold."""
    return greatest("min", least("max", col("sum") / col("count")))


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("period_no")


def _period_seconds(rules: Sequence[AlarmRule]) -> Column:
    return get_rule_attribute(rules, lambda rule: rule.period_seconds)


def _evaluation_periods(rules: Sequence[AlarmRule]) -> Column:
    return get_rule_attribute(rules, lambda rule: rule.periods)


def _period_number(as_of: int | None, rules: Sequence[AlarmRule]) -> Column:
    return floor(lit(as_of) / _period_seconds(rules))


def _period_start(period_no: Column, rules: Sequence[AlarmRule]) -> Column:
    return from_epoch_seconds(period_no * _period_seconds(rules))
