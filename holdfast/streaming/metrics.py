"""Streaming jobs over metric points: period aggregates, latency percentiles and alarms.

Lateness is determined from each point's event and ingestion timestamps rather than a watermark,
so results do not depend on file read order. Since any period can still change, aggregates are
stored and updated in tables rather than in streaming state that could never be evicted.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)

from holdfast.functions.numbers import is_finite
from holdfast.functions.periods import FIVE_MINUTES, epoch_seconds, period_start
from holdfast.operators import alarms
from holdfast.operators.alarms import LATENCY_RULE, STANDARD_RULES, AlarmRule
from holdfast.schema import SERIES_KEYS
from holdfast.session import run_concurrently
from holdfast.sources.folders import BatchPartitionedTable
from holdfast.sources.versioned import VersionedTable
from holdfast.streaming.folding import START_COLUMN, PeriodAggregateTable
from holdfast.streaming.runner import run_stream

ALLOWED_LATENESS = "1 hour"

# The KLL sketch is exact up to this many points; beyond that, the rank error is within about 0.1%.
SKETCH_SIZE = 2_048


def aggregate_periods(
    points: DataFrame,
    output_path: str,
    every: str | None = None,
    period_seconds: int = FIVE_MINUTES,
) -> DataFrame:
    """Maintain the count, maximum and mean per series and period, routing late points to a separate table."""
    spark = points.sparkSession
    late_points_table = BatchPartitionedTable(spark, f"{output_path}/late_points")
    value = col("metric_value")
    merge_aggs = {
        "point_count": F.sum("point_count"),
        "max_value": F.max("max_value"),
        "sum_value": F.sum("sum_value"),
    }
    derived_columns = {"mean_value": col("sum_value") / col("point_count")}
    period_table = PeriodAggregateTable(
        spark,
        f"{output_path}/periods",
        "period_start",
        SERIES_KEYS,
        merge_aggs,
        derived_columns,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs_df = _group_by_period(
            batch_df.filter(~_is_late()), period_seconds
        ).agg(
            count("*").alias("point_count"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("sum_value"),
        )
        run_concurrently(
            spark,
            lambda: period_table.fold(partial_aggs_df, batch_id),
            lambda: late_points_table.append(batch_df.filter(_is_late()), batch_id),
        )

    run_stream(points.filter(is_finite(value)), process_batch, output_path, every)
    return period_table.read().drop("sum_value")


def track_latency(
    points: DataFrame,
    output_path: str,
    every: str | None = None,
    rule: AlarmRule = LATENCY_RULE,
) -> DataFrame:
    """Maintain p99 latency per endpoint and period, storing a KLL sketch so that later points can be merged in."""
    merge_aggs = {
        "point_count": F.sum("point_count"),
        "sketch": kll_merge_agg_double("sketch", SKETCH_SIZE),
    }
    percentile = kll_sketch_get_quantile_double("sketch", lit(0.99))
    derived_columns = {
        "p99_latency": percentile,
        "breaching": rule.breached_by(percentile),
    }
    period_table = PeriodAggregateTable(
        points.sparkSession,
        f"{output_path}/latency",
        "period_start",
        SERIES_KEYS,
        merge_aggs,
        derived_columns,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs_df = _group_by_period(batch_df, rule.period_seconds).agg(
            count("*").alias("point_count"),
            kll_sketch_agg_double("metric_value", SKETCH_SIZE).alias("sketch"),
        )
        period_table.fold(partial_aggs_df, batch_id)

    run_stream(
        alarms.filter_monitored_points(points, [rule]),
        process_batch,
        output_path,
        every,
    )
    return period_table.read().drop("metric_name", "sketch")


def track_alarms(
    points: DataFrame,
    output_path: str,
    every: str | None = None,
    rules: Sequence[AlarmRule] = STANDARD_RULES,
) -> DataFrame:
    """Maintain and return the table of all alarm state transitions.

    Only per-period aggregates are stored, not raw points. A transition depends on its own period and a
    short lookback window. Each batch therefore re-evaluates from the earliest period it affects, or from
    the period of the previous maximum event time if that is earlier, which lets a series with no new data
    return to OK. Transitions invalidated by later points are retracted.
    """
    spark = points.sparkSession
    key_columns = [*SERIES_KEYS, "period_no", "kept_value"]
    merge_aggs = alarms.build_merge_aggregates()
    summary_table = PeriodAggregateTable(
        spark, f"{output_path}/summaries", "period_start", key_columns, merge_aggs
    )
    transition_table = VersionedTable(
        spark, f"{output_path}/state_changes", [START_COLUMN, *SERIES_KEYS]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if transition_table.has_batch(batch_id):
            return
        time_bounds = F.min(when(~_is_late(), col("measured_at"))), F.max("measured_at")
        candidate_times = (
            transition_table.notes.get("clock"),
            *batch_df.agg(*map(epoch_seconds, time_bounds)).first(),
        )
        event_times = [
            event_time for event_time in candidate_times if event_time is not None
        ]
        recompute_from = min(event_times, default=0)
        max_event_time = max(event_times, default=None)
        update_filter = _is_period_since(recompute_from, rules)
        lookback_filter = _is_period_since(recompute_from, rules, with_run_up=True)

        grouped_partials = alarms.to_partial_aggregates(
            batch_df.filter(~_is_late()), rules
        ).groupBy("period_start", *key_columns)
        summary_table.fold(
            grouped_partials.agg(*merge_aggs.values()), batch_id, touched=update_filter
        )
        states_df = alarms.alarm_states(
            alarms.finalise_rule_statistics(summary_table.read(lookback_filter), rules),
            rules,
        )
        transitions_df = alarms.get_state_transitions(
            states_df, max_event_time, rules
        ).withColumn(START_COLUMN, epoch_seconds(col("period_start")))
        transition_table.upsert(
            transitions_df.filter(update_filter).drop("statistic_value"),
            replacing=update_filter,
            batch_id=batch_id,
            clock=max_event_time,
        )

    run_stream(points, process_batch, output_path, every)
    return transition_table.read().drop(START_COLUMN)


def _is_late() -> Column:
    return col("ingested_at") > col("measured_at") + expr(
        f"interval {ALLOWED_LATENESS}"
    )


def _is_period_since(
    second: int, rules: Sequence[AlarmRule], *, with_run_up: bool = False
) -> Column:
    """Match periods from the one containing ``second`` onwards, plus each rule's lookback if ``with_run_up`` is set."""

    def build_rule_filter(rule: AlarmRule) -> Column:
        first_period = second // rule.period_seconds - (
            rule.periods if with_run_up else 0
        )
        return (col("metric_name") == rule.metric_name) & (
            col(START_COLUMN) >= first_period * rule.period_seconds
        )

    return reduce(operator.or_, map(build_rule_filter, rules))


def _group_by_period(points: DataFrame, seconds: int) -> GroupedData:
    return points.groupBy(
        *SERIES_KEYS, period_start(col("measured_at"), seconds).alias("period_start")
    )
