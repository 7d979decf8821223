"""DuckDB reference SQL for the output of the streaming jobs after all input is processed."""

from holdfast.plans.monitoring_sql import SERIES_KEYS, alarm_history_sql
from holdfast.plans.scoring_sql import SCORED_REQUESTS
from holdfast.plans.shared_sql import (
    ACCURACY_COLUMNS,
    DECISION_LABEL_COLUMN,
    LABELLED_PREDICTIONS,
    LATEST_PREDICTIONS,
    PREDICTION_COLUMNS,
    expand_template,
)
from holdfast.schema import FEATURES

_ON_TIME_POINTS = "(select * from metric_points where ingested_at <= measured_at + interval 1 hour and isfinite(metric_value))"

REQUEST_PREDICTIONS = f"""
with recursive {SCORED_REQUESTS}
select request_id, instance_no, {PREDICTION_COLUMNS}, {DECISION_LABEL_COLUMN} from scored"""

STORED_DAYS = f"""
select scored_at::date as scored_day, count(*) as stored_rows,
       count(*) filter (log_date > scored_at::date) as late_rows,
       count(*) filter (({expand_template("isfinite({0})", FEATURES, " and ")}) is not true) as incomplete_rows,
       min(scored_at) as first_scored_at, max(scored_at) as last_scored_at
from (select distinct * from prediction_log) group by all"""

CUSTOMER_RISK = f"""
select customer_id, prediction_id, scored_at, served_model, churn_probability, risk_tier, peak_probability
from {LATEST_PREDICTIONS}"""

HOURLY_MODEL_ACCURACY = f"""
select served_model, hour_start, {ACCURACY_COLUMNS} from {LABELLED_PREDICTIONS} group by served_model, hour_start"""

ON_TIME_PERIODS = f"""
select {SERIES_KEYS}, time_bucket(interval 5 minutes, measured_at) as period_start, count(*) as point_count,
       max(metric_value) as max_value, avg(metric_value) as mean_value
from {_ON_TIME_POINTS} group by all"""

LATE_POINTS = "select * from metric_points where ingested_at > measured_at + interval 1 hour and isfinite(metric_value)"

SORTED_LATENCIES = """
select metric_namespace, dimension, time_bucket(interval 5 minutes, measured_at) as period_start,
       list(metric_value order by metric_value) as latencies
from metric_points where metric_name = 'PredictLatencyP99' and isfinite(metric_value) group by all"""

STATE_TRANSITIONS = f"""
select {SERIES_KEYS}, period_start, alarm_state as new_state from {alarm_history_sql(_ON_TIME_POINTS)} where state_changed"""
