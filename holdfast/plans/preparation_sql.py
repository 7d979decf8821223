"""DuckDB reference SQL for the data preparation queries."""

from holdfast.plans.shared_sql import (
    CODE_COLUMNS,
    EXPORT_DICTIONARY,
    EXPORT_MEDIAN,
    UPLOAD_FROZEN_CODES,
    PER_UPLOAD_CODES,
    INDEPENDENTLY_PREPARED_UPLOADS,
    unpivot_features_sql,
    parse_number_sql,
)
from holdfast.schema import FEATURES

CLEANED_SUBSCRIBERS = f"""
select * exclude (customer_id, total_charges, churn, charges), coalesce(charges, {EXPORT_MEDIAN}) as total_charges,
       charges is null as charges_filled, (churn is not distinct from 'Yes')::int as churn
from (select *, {parse_number_sql("total_charges")} as charges from subscribers)"""

CATEGORY_CODES = f"select * from {EXPORT_DICTIONARY}"

UPLOADS_WITH_TRAINING_ENCODING = f"""
select upload_id, row_no, {CODE_COLUMNS}, count(*) filter (category_code is null)::int as unseen_count
from {UPLOAD_FROZEN_CODES} group by all"""

ENCODING_SKEW = f"""
select upload_id, feature_name, count(*) as row_count, count(distinct category_text)::int as distinct_texts,
       count(*) filter (training.category_code is null) as unseen_rows,
       count(*) filter (training.category_code != own.category_code) as miscoded_rows
from {PER_UPLOAD_CODES} as own left join {EXPORT_DICTIONARY} as training using (feature_name, category_text)
group by all"""

VECTORS_FOR_OLDEST_BUNDLE = f"""
select upload_id, row_no,
       list_transform(feature_names, lambda name: coalesce(vector[list_position({list(FEATURES)}, name)], 0))
           as features
from ({INDEPENDENTLY_PREPARED_UPLOADS}), (select feature_names from model_bundles order by bundle_id limit 1)"""

UPLOAD_PREVIEWS = """
select upload_id, row_no, (row_number() over (partition by upload_id order by row_no))::int as preview_no,
       count(*) over (partition by upload_id) as rows_detected,
       customer_id, tenure, contract, monthly_charges, total_charges
from cohort_rows qualify preview_no <= 8"""

FEATURE_SCALER = f"""
select feature_name, list_position({list(FEATURES)}, feature_name) - 1 as feature_no, count(value) as value_count,
       avg(value) as mean_value, stddev_pop(value) as std_value,
       if(min(value) < max(value), std_value, 1) as scale_value
from {unpivot_features_sql("training_features", FEATURES)} group by feature_name"""

STRATIFIED_TEST_ROWS = """
select row_id, churn,
       row_number() over (partition by churn order by md5(row_id || '|42'), row_id)
           <= floor(0.2 * count(*) over (partition by churn) + 0.5) as is_test
from training_features"""

UNSTRATIFIED_TEST_ROWS = """
select row_id, churn,
       row_number() over (order by md5(row_id || '|42'), row_id) <= floor(0.2 * count(*) over () + 0.5) as is_test
from training_features"""

STABLE_TEST_ROWS = """
select row_id, churn, ('0x' || left(md5(row_id || '|42'), 12))::bigint / pow(16, 12) < 0.2 as is_test
from training_features"""
