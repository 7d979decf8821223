"""DuckDB reference SQL for the monitoring queries. Periods without data are gap-filled with one row each."""

from holdfast.plans.shared_sql import ACCURACY_COLUMNS, LABELLED_PREDICTIONS

SERIES_KEYS = "metric_namespace, metric_name, dimension"

_RULES = """(values
    ('DriftShare', 86400, 'Maximum', 1, 0.2::double),
    ('ModelAccuracy', 3600, 'Average', 3, 0.8::double),
    ('PredictLatencyP99', 300, 'p99', 3, null))
    as rules(metric_name, period_seconds, statistic_name, needed, guide_line)"""


def _period_statistics_sql(points: str) -> str:
    return f"""(
    select {SERIES_KEYS}, time_bucket(to_seconds(period_seconds), measured_at) as period_start, period_seconds,
           statistic_name, count(*) as point_count,
           case statistic_name when 'Maximum' then max(metric_value) when 'Average' then avg(metric_value)
                               else quantile_cont(metric_value, 0.99::double) end as statistic_value,
           guide_line, needed
    from {points} join {_RULES} using (metric_name) where isfinite(metric_value)
    group by {SERIES_KEYS}, period_start, period_seconds, statistic_name, guide_line, needed)"""


def alarm_history_sql(points: str = "metric_points") -> str:
    """Build a subquery of each series' alarm state per period, from its first data point to the table's latest."""
    return f"""(
    with periods as {_period_statistics_sql(points)},
    calendar as (
        select {SERIES_KEYS}, needed, max(period_start) as last_with_points,
               unnest(generate_series(min(period_start), (select max(measured_at) from metric_points),
                                      to_seconds(period_seconds))) as period_start
        from periods group by {SERIES_KEYS}, needed, period_seconds),
    judged as (
        select *, row_number() over (partition by {SERIES_KEYS} order by period_start) as period_no,
               coalesce(case metric_name when 'DriftShare' then statistic_value > 0.2
                                         when 'ModelAccuracy' then statistic_value < 0.8
                                         else statistic_value > 2000 end, false) as breaching
        from calendar left join periods using ({SERIES_KEYS}, needed, period_start)),
    states as (
        select *, if(breach_run >= needed, 'ALARM', 'OK') as alarm_state from (
            select *,
                   (period_no - max(if(breaching, 0, period_no)) over (partition by {SERIES_KEYS} order by period_no))::int
                      as breach_run
            from judged))
    select *, alarm_state != lag(alarm_state, 1, 'OK') over (partition by {SERIES_KEYS} order by period_no) as state_changed
    from states)"""


HOURLY_STATISTICS = f"""
select {SERIES_KEYS}, date_trunc('hour', measured_at) as period_start, count(*) as point_count,
       min(metric_value) as min_value, max(metric_value) as max_value, sum(metric_value) as sum_value,
       avg(metric_value) as mean_value, quantile_cont(metric_value, 0.99::double) as p99_value
from metric_points where isfinite(metric_value) group by all"""

DASHBOARD_SERIES = (
    f"select * exclude (needed) from {_period_statistics_sql('metric_points')}"
)

NOTIFICATIONS = f"""
select {SERIES_KEYS}, period_start, alarm_state as new_state, statistic_value from {alarm_history_sql()}
where state_changed and (alarm_state = 'ALARM' or metric_name = 'DriftShare')"""

CURRENT_ALARM_STATES = f"""
select {SERIES_KEYS}, alarm_state, statistic_value,
       if(alarm_state = 'ALARM', max(period_start) filter (state_changed) over (partition by {SERIES_KEYS}), null)
           as alarm_since
from {alarm_history_sql()} qualify period_no = max(period_no) over (partition by {SERIES_KEYS})"""

DAILY_DRIFT_STATES = f"""
select metric_namespace, dimension, period_start::date as period_day, coalesce(point_count, 0) as point_count,
       statistic_value as max_share, alarm_state, state_changed
from {alarm_history_sql()} where metric_name = 'DriftShare' and period_start <= last_with_points"""

HOURLY_ACCURACY_STATES = f"""
select metric_namespace, dimension, period_start, coalesce(point_count, 0) as point_count,
       statistic_value as mean_accuracy, breach_run, alarm_state
from {alarm_history_sql()} where metric_name = 'ModelAccuracy' and period_start <= last_with_points"""

LATENCY_STATES = f"""
select metric_namespace, dimension, period_start, point_count, statistic_value as p99_latency, breaching, alarm_state
from {alarm_history_sql()} where metric_name = 'PredictLatencyP99' and point_count > 0"""

LIVE_ACCURACY_STATES = f"""
select *, if(sum(breaching::int) over (order by hour_start range interval 2 hours preceding) = 3, 'ALARM', 'OK')
          as alarm_state
from (select hour_start, {ACCURACY_COLUMNS}, accuracy < 0.8 as breaching
      from {LABELLED_PREDICTIONS} group by hour_start)"""
