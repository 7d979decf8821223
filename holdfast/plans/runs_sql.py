"""DuckDB reference SQL for the run store and model registry queries."""

from holdfast.plans.shared_sql import (
    WHITESPACE_CHARS,
    expand_template,
    parse_number_sql,
    strict_json_sql,
)

_METRICS = ("accuracy", "roc_auc", "f1_score")
_PARAMS = ("n_estimators", "max_depth", "learning_rate", "subsample")
_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_REPORTS = f"""(
    select run_id, {strict_json_sql("file_text")} as report
    from run_files where file_path = 'artifacts/evaluation.json')"""

_LINES = """(
    select run_id, file_path, generate_subscripts(lines, 1)::int as line_no, unnest(lines) as line
    from (select *, string_split(file_text, chr(10)) as lines from run_files))"""

_MAX_VERSIONS = (
    "(select model_name, max(version_no) as highest from model_versions group by all)"
)

GATE_RESULTS = f"""
select run_id,
       if(json_type(report, '$.metrics.accuracy.value') in {_JSON_NUMERIC_TYPES},
          json_extract(report, '$.metrics.accuracy.value'), null)::double as accuracy,
       if(json_type(report, '$.dataset_size') in ('BIGINT', 'UBIGINT'),
          json_extract(report, '$.dataset_size'), null)::bigint as dataset_size,
       case when accuracy is null then 'unreadable' when accuracy >= 0.8 then 'promoted' else 'rejected' end
           as gate_result
from {_REPORTS}"""

_PROMOTED_RUNS = f"""(
    select *, experiment_name as model_name from training_runs join ({GATE_RESULTS}) using (run_id)
    where run_status = 'FINISHED' and lifecycle_stage = 'active' and end_ms is not null and gate_result = 'promoted')"""

REPORTED_METRICS = f"""
select run_id, metric_key, json_extract(entry, '$.value')::double as metric_value from (
    select run_id, unnest(json_keys(report, '$.metrics')) as metric_key,
           unnest(json_extract(report, '$.metrics.*')) as entry
    from {_REPORTS})
where json_type(entry, '$.value') in {_JSON_NUMERIC_TYPES}"""

STDOUT_METRICS = f"""
select run_id, line_no, metric_key, regexp_extract(line, metric_key || ': ([0-9.]+)', 1) as matched_text,
       {parse_number_sql("matched_text")} as metric_value, starts_with(line, metric_key || ': ' || matched_text) as at_line_start
from {_LINES}, (values ('accuracy'), ('roc_auc')) as wanted(metric_key)
where file_path = 'logs/stdout.txt' and matched_text != ''"""

METRIC_HISTORY = f"""
select run_id, file_path[9:] as metric_key, fields[1]::bigint as logged_ms, fields[3]::bigint as metric_step,
       {parse_number_sql("fields[2]")} as metric_value, count(*)::int as times_written
from (select *, string_split(trim(line, {WHITESPACE_CHARS}), ' ') as fields
      from {_LINES} where starts_with(file_path, 'metrics/'))
where regexp_full_match(fields[1], '[0-9]{{1,18}}') and regexp_full_match(fields[3], '[0-9]{{1,18}}')
      and metric_value is not null
group by all"""

_LATEST_VALUE = (
    "first(metric_value order by metric_step desc, logged_ms desc, metric_value desc)"
)
_LATEST_METRICS = f"""(
    select run_id, {expand_template(_LATEST_VALUE + " filter (metric_key = '{0}') as {0}", _METRICS)}
    from ({METRIC_HISTORY}) group by run_id)"""

RUN_COMPARISON = f"""
select run_id, experiment_name,
       (row_number() over (partition by experiment_name order by start_ms desc, run_id))::int as recency_no,
       end_ms - start_ms as duration_ms, {", ".join(_PARAMS + _METRICS)}
from training_runs
left join (select run_id, {expand_template("max(file_text) filter (file_path = 'params/{0}') as {0}", _PARAMS)}
           from run_files group by run_id) using (run_id)
left join {_LATEST_METRICS} using (run_id)
where lifecycle_stage = 'active'"""

_FOLDER = "if(experiment_name = '..', '%2E%2E', experiment_name)"

PUBLISHED_FILES = f"""
select run_id, file_path, experiment_name,
       {_FOLDER} || '/models/' || strftime(epoch_ms(end_ms), '%Y%m%d_%H%M%S') || '_' || run_id || file_path[10:]
           as target_path,
       strlen(file_text) as byte_count, is_latest
from (select *, row_number() over (partition by experiment_name order by end_ms desc, run_id) = 1 as is_latest
      from {_PROMOTED_RUNS})
join run_files using (run_id) where starts_with(file_path, 'artifacts/')"""

LATEST_POINTERS = f"""
select experiment_name, run_id, {_FOLDER} || '/models/' || stamp || '_' || run_id as path, stamp as timestamp
from (select *, strftime(epoch_ms(end_ms), '%Y%m%d_%H%M%S') as stamp from {_PROMOTED_RUNS})
qualify row_number() over (partition by experiment_name order by end_ms desc, run_id) = 1"""

REGISTRY_WITH_LATEST_RUNS = f"""
select model_name, version_no, run_id, false as is_new from model_versions
union all
select model_name, coalesce(highest, 0) + 1, run_id, true
from (select experiment_name as model_name, run_id from training_runs where lifecycle_stage = 'active'
      qualify row_number() over (partition by experiment_name order by start_ms desc, run_id) = 1)
anti join model_versions using (model_name, run_id) left join {_MAX_VERSIONS} using (model_name)"""

PENDING_VERSIONS = f"""
select model_name,
       coalesce(highest, 0) + row_number() over (partition by model_name order by end_ms, run_id) as version_no,
       run_id, accuracy, 'PendingManualApproval' as approval_status
from {_PROMOTED_RUNS} anti join model_versions using (model_name, run_id)
left join {_MAX_VERSIONS} using (model_name)"""

MODEL_HEALTH = f"""
select model_name, version_no, run_id, approval_status,
       (select count(*) = 2 from run_files where run_files.run_id = latest.run_id
        and file_path in ('artifacts/model.hex', 'artifacts/feature_names.json')) as model_loaded,
       {expand_template("coalesce({0}, 0) as {0}", _METRICS)}
from (select * from model_versions qualify version_no = max(version_no) over (partition by model_name)) as latest
left join {_LATEST_METRICS} using (run_id)"""

VERSION_FINDINGS = f"""
select model_name, version_no, run_id, accuracy,
       case when run_status is null then 'no_run' when run_status != 'FINISHED' then 'not_finished'
            when accuracy is null then 'no_report' when accuracy < 0.8 then 'below_gate' else 'ok' end as finding
from model_versions left join training_runs using (run_id) left join ({GATE_RESULTS}) using (run_id)"""

DECIDED_VERSIONS = f"""
select *, approval_status is distinct from previous_status as decided,
       version_no is not distinct from
           max(version_no) filter (approval_status = 'Approved') over (partition by model_name) as to_deploy
from (
    select model_name, version_no, model_versions.run_id, approval_status as previous_status,
           case when approval_status = 'PendingManualApproval' and finding = 'ok' then 'Approved'
                when approval_status = 'PendingManualApproval' and finding = 'below_gate' then 'Rejected'
                else approval_status end as approval_status
    from model_versions join ({VERSION_FINDINGS}) using (model_name, version_no))"""


def _yaml_field_sql(name: str) -> str:
    lines = f"list_filter(string_split(file_text, chr(10)), lambda line: starts_with(line, '{name}: '))"
    value = f"trim({lines}[-1][{len(name) + 3}:], {WHITESPACE_CHARS})"
    return f"""(case when len({value}) > 1 and {value}[1] = chr(39) and {value}[-1] = chr(39)
                     then replace({value}[2:-2], chr(39) || chr(39), chr(39))
                     when {value} not in ('', 'null') then {value} end)"""


def _yaml_integer_sql(name: str) -> str:
    return f"if(regexp_full_match({_yaml_field_sql(name)}, '[0-9]{{1,18}}'), {_yaml_field_sql(name)}, null)::bigint"


_STORE = "(select string_split(store_path, '/') as names, file_text from store_files)"
_EXPERIMENT_FILES = (
    f"(select * from {_STORE} where regexp_full_match(names[1], '[0-9]+'))"
)

IMPORTED_RUNS = f"""
select * from (
    select names[2] as run_id, experiment_name, {_yaml_field_sql("run_name")} as run_name,
           {_yaml_integer_sql("start_time")} as start_ms, {_yaml_integer_sql("end_time")} as end_ms,
           ['RUNNING', 'SCHEDULED', 'FINISHED', 'FAILED', 'KILLED'][{_yaml_integer_sql("status")}] as run_status,
           {_yaml_field_sql("lifecycle_stage")} as lifecycle_stage, files - 1 as file_count,
           (bytes - strlen(file_text))::bigint as byte_count
    from (select *, count(*) over folder as files, sum(strlen(file_text)) over folder as bytes
          from {_EXPERIMENT_FILES} window folder as (partition by names[:2]))
    join (select names[1] as experiment_id, {_yaml_field_sql("name")} as experiment_name
          from {_EXPERIMENT_FILES} where names[2:] = ['meta.yaml']) on names[1] = experiment_id
    where regexp_full_match(names[2], '[0-9a-f]{{32}}') and names[3:] = ['meta.yaml'])
where {expand_template("{0} is not null", ("experiment_name", "start_ms", "run_status", "lifecycle_stage"), " and ")}"""

IMPORTED_VERSIONS = f"""
with described as (
    select names[2] as model_name, names[3][9:]::bigint as version_no, {_yaml_integer_sql("creation_timestamp")} as created_ms,
           {_yaml_field_sql("current_stage")} as current_stage, {_yaml_field_sql("model_id")} as model_id, {_yaml_field_sql("run_id")} as run_id
    from {_STORE}
    where names[1] = 'models' and regexp_full_match(names[3], 'version-[1-9][0-9]{{0,17}}')
          and names[4:] = ['meta.yaml']),
sources as (
    select names[3] as model_id, min(nullif({_yaml_field_sql("source_run_id")}, '')) as source_run_id
    from {_EXPERIMENT_FILES} where names[2] = 'models' and names[4:] = ['meta.yaml'] group by all),
linked as (
    select described.* replace (coalesce(nullif(run_id, ''), source_run_id) as run_id)
    from described left join sources using (model_id) where created_ms is not null)
select linked.*, experiment_name from linked left join ({IMPORTED_RUNS}) using (run_id)"""
