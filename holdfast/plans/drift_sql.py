"""DuckDB reference SQL for the drift queries, using the textbook definition of each statistic."""

from collections.abc import Sequence

from holdfast.plans.shared_sql import (
    ACCURACY_COLUMNS,
    LABELLED_PREDICTIONS,
    expand_template,
    unpivot_features_sql,
    parse_number_sql,
)
from holdfast.schema import (
    CONTINUOUS_FEATURES,
    DISCRETE_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    BINARY_FEATURES,
)


def _mean_shifts_sql(
    baseline: str, current: str, group_key: str, features: Sequence[str]
) -> str:
    return f"""
    select {group_key}, feature_name, baseline_count, current_count, baseline_mean, baseline_std, current_mean,
           abs(current_mean - baseline_mean) / nullif(baseline_std, 0) as mean_shift,
           coalesce(mean_shift > 2, false) as drifted
    from (select {group_key}, feature_name, count(value) as current_count, avg(value) as current_mean
          from {unpivot_features_sql(current, features, group_key)} group by all)
    join (select feature_name, count(value) as baseline_count, avg(value) as baseline_mean,
                 stddev_samp(value) as baseline_std
          from {unpivot_features_sql(baseline, features)} group by all) using (feature_name)"""


def _shift_summary_sql(shifts: str, current: str, group_key: str) -> str:
    return f"""
    select {group_key}, row_count, count(*) filter (drifted)::int as drifted_columns,
           round(drifted_columns / 19, 4) as drift_share, drifted_columns / 19 > 0.2 as drift_detected
    from ({shifts}) join (select {group_key}, count(*) as row_count from {current} group by all) using ({group_key})
    group by {group_key}, row_count"""


def _chi_square_tail_sql(statistic: str, dof: str) -> str:
    """Build the chi-square survival function: one minus the regularised lower incomplete gamma power series."""
    half_statistic = f"({statistic} / 2)"
    shape = f"({dof} / 2)"
    term = f"exp(({shape} + k) * ln(nullif({half_statistic}, 0)) - {half_statistic} - lgamma({shape} + k + 1))"
    tail_probability = f"1 - list_sum(list_transform(range(0, 2000), lambda k: {term}))"
    return f"(case when {dof} = 0 or {statistic} = 0 then 1 when {statistic} > 1500 then 0 else {tail_probability} end)"


def _p_value_sql(tail_probability: str) -> str:
    return f"if({tail_probability} < 1e-9, 0, {tail_probability}) as p_value, coalesce(p_value < 0.05, false) as drifted"


def _drift_statistics_sql(features: Sequence[str]) -> str:
    """Build a subquery of drift statistics per day and feature from the full baseline and current value counts."""
    return f"""(
    with baseline as {unpivot_features_sql("training_features", features)},
    logged as {unpivot_features_sql("prediction_log", features, "log_date")},
    sizes as (
        select * from (select log_date, feature_name, count(value) as current_count from logged group by all)
        join (select feature_name, count(value) as baseline_count, stddev_pop(value) as deviation
              from baseline group by all) using (feature_name)),
    cells as (
        select log_date, feature_name, value, sum(a) as a, sum(b) as b from (
            select log_date, feature_name, value, a, 0 as b
            from (select feature_name, value, count(*) as a from baseline group by all) join sizes using (feature_name)
            union all
            select log_date, feature_name, value, 0, 1 from logged)
        where value is not null group by all),
    shares as (
        select *, a / baseline_count as p, b / current_count as q,
               (a + b) * baseline_count / (baseline_count + current_count) as expected_a,
               a + b - expected_a as expected_b,
               abs(sum(a) over upwards / baseline_count - sum(b) over upwards / current_count) as gap,
               coalesce(lead(value) over upwards - value, 0) as width
        from cells join sizes using (log_date, feature_name) where baseline_count > 0 and current_count > 0
        window upwards as (partition by log_date, feature_name order by value)),
    measures as (
        select log_date, feature_name, (count(*) - 1)::int as freedom, max(gap) as ks_statistic,
               sum(gap * width) as distance,
               sqrt(abs(sum(coalesce(p * ln(nullif(2 * p / (p + q), 0)), 0)
                            + coalesce(q * ln(nullif(2 * q / (p + q), 0)), 0))) / 2) as jensen_shannon,
               sum(pow(a - expected_a, 2) / expected_a + pow(b - expected_b, 2) / expected_b) as chi_square
        from shares group by all)
    select *, distance / greatest(deviation, 0.001) as wasserstein,
           {_chi_square_tail_sql("chi_square", "freedom")} as chi_square_tail,
           ks_statistic * sqrt(baseline_count * current_count / (baseline_count + current_count)) as t,
           if(t < 0.05, 1,
              2 * list_sum(list_transform(range(1, 200), lambda k: pow(-1, k - 1) * exp(-2 * k * k * t * t))))
               as ks_tail
    from sizes left join measures using (log_date, feature_name))"""


_SAMPLE_SIZE_COLUMNS = "log_date, feature_name, baseline_count, current_count"
_DRIFTED_COLUMN = "coalesce(drift_score >= 0.1, false) as drifted"

MEAN_SHIFTS = _mean_shifts_sql(
    "training_features", "prediction_log", "log_date", FEATURES
)

DAILY_DRIFT_SHARES = _shift_summary_sql(MEAN_SHIFTS, "prediction_log", "log_date")

WASSERSTEIN_DISTANCES = f"select {_SAMPLE_SIZE_COLUMNS}, distance, wasserstein as drift_score, {_DRIFTED_COLUMN} from {_drift_statistics_sql(CONTINUOUS_FEATURES)}"

KOLMOGOROV_SMIRNOV_TESTS = f"select {_SAMPLE_SIZE_COLUMNS}, ks_statistic, {_p_value_sql('ks_tail')} from {_drift_statistics_sql(CONTINUOUS_FEATURES)}"

JENSEN_SHANNON_DISTANCES = f"select {_SAMPLE_SIZE_COLUMNS}, jensen_shannon as drift_score, {_DRIFTED_COLUMN} from {_drift_statistics_sql(DISCRETE_FEATURES)}"

CHI_SQUARE_TESTS = f"select {_SAMPLE_SIZE_COLUMNS}, chi_square, freedom, {_p_value_sql('chi_square_tail')} from {_drift_statistics_sql(DISCRETE_FEATURES)}"

PROPORTION_TESTS = f"""
with tested as (
    select *, (baseline_share * baseline_count + current_share * current_count) / (baseline_count + current_count) as p,
           if(p in (0, 1), 0,
              (current_share - baseline_share) / sqrt(p * (1 - p) * (1 / baseline_count + 1 / current_count)))
               as z_score
    from (select log_date, feature_name, count(value) as current_count, avg((value = 1)::int) as current_share
          from {unpivot_features_sql("prediction_log", BINARY_FEATURES, "log_date")} group by all)
    join (select feature_name, count(value) as baseline_count, avg((value = 1)::int) as baseline_share
          from {unpivot_features_sql("training_features", BINARY_FEATURES)} group by all) using (feature_name))
select {_SAMPLE_SIZE_COLUMNS}, baseline_share, current_share, z_score, {_p_value_sql("tail")}
from (select *, {_chi_square_tail_sql("pow(z_score, 2)", "1")} as tail from tested)"""

DISTRIBUTION_REPORT = f"""
with chosen as (
    select *, case when freedom is null then 'none'
                   when baseline_count > 1000 then if(freedom < 5, 'jensen_shannon', 'wasserstein')
                   when freedom < 2 then 'z' when freedom < 5 then 'chi_square' else 'ks' end as drift_method,
           if(drift_method = 'ks', ks_tail, chi_square_tail) as tail,
           case drift_method when 'jensen_shannon' then jensen_shannon when 'wasserstein' then wasserstein
                             else if(tail < 1e-9, 0, tail) end as drift_score,
           coalesce(if(baseline_count > 1000, drift_score >= 0.1, drift_score < 0.05), false) as drifted
    from {_drift_statistics_sql(FEATURES)})
select *, drift_share >= 0.5 as dataset_drift, drift_share > 0.2 as alert from (
    select log_date, feature_name, drift_method, drift_score, drifted,
           avg(drifted::int) over (partition by log_date) as drift_share
    from chosen)"""

ALERT_MESSAGES = f"""
select log_date, string_agg(feature_name, ',' order by feature_name) as drifted_features,
       printf('Drift Share: %.1f%%', 100 * count(*) / 19) as share_line,
       'Drifted Columns: ' || count(*) || ' / 19' as columns_line,
       concat_ws(chr(10), 'The churn model''s inputs drifted on ' || log_date, share_line, columns_line,
                 'Features: ' || drifted_features, 'Please review the data and consider retraining.') as message_text
from ({MEAN_SHIFTS}) where drifted group by log_date having count(*) / 19 > 0.2"""

ALARM_EPISODES = f"""
select min(log_date) as first_day, max(log_date) as last_day, count(*)::int as day_count,
       max(drift_share) as peak_share,
       if(max(log_date) < (select max(log_date) from prediction_log), max(log_date) + 1, null) as cleared_on
from (select *, log_date - (row_number() over (order by log_date))::int as episode
      from ({DAILY_DRIFT_SHARES}) where drift_share > 0.2)
group by episode"""

DAILY_DRIFT_WITH_ACCURACY = f"""
select log_date, drifted_columns, coalesce(labelled_rows, 0) as labelled_rows, accuracy
from ({DAILY_DRIFT_SHARES})
left join (select log_date, {ACCURACY_COLUMNS} from {LABELLED_PREDICTIONS} group by log_date) using (log_date)"""

SYNTHETIC_DRIFT_SAMPLE = """
select * replace (tenure * 1.5::double as tenure) from training_features
order by md5(row_id || '|42'), row_id limit 500"""

_EXPORT_NUMERIC_FEATURES = f"(select * replace ({parse_number_sql('total_charges')} as total_charges) from subscribers)"
_UPLOAD_NUMERIC_FEATURES = f"(select upload_id, {expand_template(parse_number_sql('{0}') + ' as {0}', NUMERIC_FEATURES)} from cohort_rows)"

UPLOAD_DRIFT_SHARES = _shift_summary_sql(
    _mean_shifts_sql(
        _EXPORT_NUMERIC_FEATURES,
        _UPLOAD_NUMERIC_FEATURES,
        "upload_id",
        NUMERIC_FEATURES,
    ),
    "cohort_rows",
    "upload_id",
)
