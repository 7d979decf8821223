"""DuckDB reference SQL for the scoring queries.

For duplicate JSON keys, DuckDB keeps the first value and this library keeps the last, so these
queries are only valid for payloads with unique keys. Duplicate keys are tested separately.
"""

from holdfast.plans.shared_sql import (
    WHITESPACE_CHARS,
    DECISION_LABEL_COLUMN,
    EXPORT_MEDIAN,
    IS_PROBABILITY,
    LATEST_PREDICTIONS,
    LATEST_BUNDLE,
    ROUNDED_METRICS,
    RISK_TIER_COLUMN,
    UPLOAD_FROZEN_CODES,
    INDEPENDENTLY_PREPARED_UPLOADS,
    FEATURE_VECTOR,
    PREDICTION_COLUMNS,
    is_numeric_array_sql,
    evaluation_metrics_sql,
    parse_number_sql,
    prepared_uploads_sql,
    scored,
    strict_json_sql,
    risk_tier_sql,
)

_REQUESTS = (
    f"(select distinct *, {strict_json_sql('payload')} as body from serving_requests)"
)

_DISPATCHED = f"""(
    select *, case when request_kind = 'unknown' then 400 when request_kind = 'health' or usable then 200 else 500 end
              as status_code
    from (
        select request_id, received_at,
               case when payload is not null and body is null then 'error'
                    when http_method = 'GET' then 'health'
                    when json_type(body) is distinct from 'OBJECT' then 'error'
                    when json_extract_string(body, '$.action') = 'health' then 'health'
                    when json_exists(body, '$.features') then 'single'
                    when json_exists(body, '$.instances') then 'batch'
                    else 'unknown' end as request_kind,
               case request_kind when 'single' then [json_extract(body, '$.features')]
                                 when 'batch' then json_extract(body, '$.instances[*]') end as offered,
               list_bool_and(list_transform(
                   offered, lambda item: {is_numeric_array_sql("item")} and json_array_length(item) = 19)) as usable
        from {_REQUESTS}))"""

ACCEPTED_VECTORS = f"""
select request_id, generate_subscripts(offered, 1)::int as instance_no, received_at::date as log_date,
       unnest(offered)::double[] as features
from {_DISPATCHED} where usable"""

SCORED_REQUESTS = scored(f"select *, features as vector from ({ACCEPTED_VECTORS})")

GATEWAY_RESULTS = f"""
with recursive {SCORED_REQUESTS}
select request_id, coalesce(instance_no, 0) as instance_no, request_kind, status_code, {PREDICTION_COLUMNS}, {DECISION_LABEL_COLUMN}
from {_DISPATCHED} left join scored using (request_id)"""

_TYPED_REQUESTS = f"""(
with calls as (
    select *, case when route in ('/health', '/features') then 'GET'
                   when route in ('/predict', '/predict/batch') then 'POST' end as expected_method,
           case when http_method = 'POST' and route = '/predict' then [json_extract(body, '$.features')]
                when http_method = 'POST' and route = '/predict/batch' and json_type(body, '$.instances') = 'ARRAY'
                then json_extract(body, '$.instances[*]') end as offered,
           if(len(list_filter(offered, lambda item: not {is_numeric_array_sql("item")})) = 0, offered, null) as vectors,
           len(vectors)::int as vector_count,
           len(list_filter(vectors, lambda item: json_array_length(item) != 19))::int as bad_vectors
    from {_REQUESTS})
select request_id, route,
       case when expected_method is null then 404 when http_method is distinct from expected_method then 405
            when http_method = 'GET' then 200 when vectors is null then 422
            when vector_count = 0 or bad_vectors > 0 then 400 else 200 end as status_code,
       vector_count, bad_vectors, vectors
from calls)"""

TYPED_REQUEST_STATUSES = f"select * exclude (vectors) from {_TYPED_REQUESTS}"

_TYPED_VECTORS = f"""
    select request_id, generate_subscripts(vectors, 1)::int as instance_no, unnest(vectors)::double[] as vector
    from {_TYPED_REQUESTS} where status_code = 200"""

_HEALTH = f"""(
    with recursive {scored(f"select churn, {FEATURE_VECTOR} as vector from training_features")}
    select true as model_loaded, {ROUNDED_METRICS} from {evaluation_metrics_sql("scored", "bundle_id")})"""

TYPED_RESULTS = f"""
select request_id, coalesce(instance_no, 0) as instance_no, route, status_code, predicted_churn, churn_probability,
       if(route = '/predict', decision_label, null) as decision_label,
       if(route = '/features' and status_code = 200, (select feature_names from {LATEST_BUNDLE}), null)
           as feature_names,
       health.*
from {_TYPED_REQUESTS}
left join (with recursive {scored(_TYPED_VECTORS)}
           select request_id, instance_no, {PREDICTION_COLUMNS}, {DECISION_LABEL_COLUMN} from scored) using (request_id)
left join {_HEALTH} as health on model_loaded = (route = '/health' and status_code = 200)"""

_NUMERIC_LINES = f"""
    select *, if(bool_and(line_ok) over (partition by submission_id), cells, null) as vector from (
        select submission_id, line_no,
               list_transform(string_split(line_text, ',')[:19], lambda cell: {parse_number_sql("cell")}) as cells,
               coalesce(list_count(cells) = 19, false) as line_ok
        from vector_lines where input_mode = 'csv')"""

SCORED_NUMERIC_LINES = f"""
with recursive {scored(_NUMERIC_LINES)}
select submission_id, line_no, line_ok, if(vector is null, 'rejected', 'scored') as outcome, {PREDICTION_COLUMNS}, {RISK_TIER_COLUMN}
from scored"""

_TYPED_ENTRIES = f"""
    select submission_id, line_no, if(list_count(numbers) = len(numbers), len(numbers), null)::int as vector_width,
           if(vector_width = 19, numbers, null) as vector
    from (
        select *, trim(line_text, {WHITESPACE_CHARS}) as entry, {strict_json_sql("entry")} as document,
               list_filter(string_split(entry, ','), lambda piece: trim(piece, {WHITESPACE_CHARS}) != '') as pieces,
               case when starts_with(entry, '[') then if({is_numeric_array_sql("document")}, document, null)::double[]
                    when entry != '' then list_transform(pieces, lambda piece: {parse_number_sql("piece")}) end as numbers
        from vector_lines where input_mode = 'typed')"""

SCORED_TYPED_ENTRIES = f"""
with recursive {scored(_TYPED_ENTRIES)}
select submission_id, line_no,
       case when vector_width is null then 'invalid' when vector is null then 'wrong_width' else 'scored' end
           as outcome,
       vector_width, {PREDICTION_COLUMNS}, {RISK_TIER_COLUMN}
from scored"""

UPLOAD_SUMMARIES = f"""
with recursive {scored(INDEPENDENTLY_PREPARED_UPLOADS)}
select upload_id, count(*) as rows_scored, count(*) filter (probability > 0.5) as predicted_churners,
       avg(round(probability, 4)) as average_risk
from scored group by upload_id"""

UPLOADS_SCORED_WITH_TRAINING_ENCODING = f"""
with recursive {scored(prepared_uploads_sql(UPLOAD_FROZEN_CODES, EXPORT_MEDIAN))}
select upload_id, row_no, {PREDICTION_COLUMNS}, {RISK_TIER_COLUMN} from scored"""

ENCODING_IMPACT = f"""
select upload_id, count(*) as row_count,
       count(*) filter (own.predicted_churn != frozen.predicted_churn) as changed_decisions,
       count(*) filter (own.risk_tier != frozen.risk_tier) as changed_tiers,
       avg(abs(own.churn_probability - frozen.churn_probability)) as mean_probability_gap
from (with recursive {scored(INDEPENDENTLY_PREPARED_UPLOADS)} select upload_id, row_no, {PREDICTION_COLUMNS}, {RISK_TIER_COLUMN} from scored) as own
join ({UPLOADS_SCORED_WITH_TRAINING_ENCODING}) as frozen using (upload_id, row_no)
group by upload_id"""

UPLOAD_BACKTESTS = f"""
with recursive {scored(INDEPENDENTLY_PREPARED_UPLOADS)},
labelled as (
    select upload_id, probability,
           coalesce(regexp_full_match(trim(churn, {WHITESPACE_CHARS}), '[Yy][Ee][Ss]'), false)::int as churn
    from scored where upload_id in (select upload_id from cohort_rows where churn is not null))
select upload_id, tn, fp, fn, tp, accuracy from {evaluation_metrics_sql("labelled", "upload_id")}"""

_LOGGED_VECTORS = f"select distinct prediction_id, log_date, churn_probability, {FEATURE_VECTOR} as vector from prediction_log"

RESCORED_PREDICTIONS = f"""
with recursive {scored(_LOGGED_VECTORS)}
select prediction_id, log_date, round(probability, 4) as new_probability, (probability > 0.5)::int as predicted_churn,
       {risk_tier_sql("new_probability")} as new_tier,
       if({IS_PROBABILITY}, {risk_tier_sql("churn_probability")}, null) as logged_tier,
       new_tier != logged_tier as tier_changed
from scored"""

RETENTION_ACTIONS = f"""
select customer_id, prediction_id, scored_at, churn_probability, {DECISION_LABEL_COLUMN}, risk_tier, first_action, second_action
from {LATEST_PREDICTIONS} join (values
    ('HIGH', 'retention_offer', 'escalate_within_24h'),
    ('MEDIUM', 'support_outreach', 'annual_contract_offer'),
    ('LOW', 'monitor_sentiment', 'loyalty_stream')) as actions(risk_tier, first_action, second_action)
using (risk_tier)"""

VOLUME_BY_DAY_AND_TIER = f"""
select coalesce(log_date::text, 'ALL') as log_day, coalesce(tier, 'ALL') as risk_tier, count(*) as rows_scored,
       count(distinct customer_id) as customer_count, count(*) filter (churn_probability > 0.5) as predicted_churners,
       avg(churn_probability) as average_risk
from (select distinct *, {risk_tier_sql("churn_probability")} as tier from prediction_log where {IS_PROBABILITY})
group by rollup (log_date, tier)"""
