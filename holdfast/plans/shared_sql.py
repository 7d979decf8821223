"""Shared SQL fragments for the DuckDB reference queries, which compute expected results independently of Spark."""

from collections.abc import Iterable, Sequence

from holdfast.schema import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES

WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10)"
LATEST_BUNDLE = "(select * from model_bundles order by bundle_id desc limit 1)"

# DuckDB can optimize away a range predicate based on Parquet statistics, so isfinite is needed to exclude NaN.
IS_PROBABILITY = "(isfinite(churn_probability) and churn_probability between 0 and 1)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{0}", name) for name in names)


def parse_number_sql(text_expr: str) -> str:
    """Build SQL that parses a numeric string as a double, returning null if it is invalid or non-finite."""
    cast_expr = f"try_cast(trim({text_expr}, {WHITESPACE_CHARS}) as double)"
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(case when regexp_full_match(trim({text_expr}, {WHITESPACE_CHARS}), '{pattern}') and isfinite({cast_expr}) then {cast_expr} end)"


def risk_tier_sql(probability_expr: str) -> str:
    """Build SQL that maps a probability to its risk tier."""
    return (
        f"(case when {probability_expr} >= 0.7 then 'HIGH' when {probability_expr} >= 0.35 then 'MEDIUM'"
        f" when {probability_expr} < 0.35 then 'LOW' end)"
    )


def strict_json_sql(text_expr: str) -> str:
    """Build SQL that parses strict JSON, returning null if it is invalid.

    Rejects trailing commas, NaN and Infinity, which DuckDB would otherwise accept.
    """
    without_strings = rf"""regexp_replace({text_expr}, '"(\\.|[^"\\])*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf')"
    )
    return f"if(json_valid({text_expr}) and not {has_nonstandard_syntax}, {text_expr}, null)::json"


def is_numeric_array_sql(json_expr: str) -> str:
    """Build a predicate that checks whether a JSON value is an array of only numbers. It is never null."""
    non_numeric_types = f"list_filter(json_type({json_expr}, '$[*]'), lambda kind: kind not in ('BIGINT', 'UBIGINT', 'DOUBLE'))"
    return f"coalesce(json_type({json_expr}) = 'ARRAY' and len({non_numeric_types}) = 0, false)"


def unpivot_categories_sql(table: str, key_columns: str) -> str:
    """Build SQL that unpivots the categorical features into ``feature_name`` and ``category_text``."""
    select_template = f"select {key_columns}, '{{0}}' as feature_name, coalesce(nullif({{0}}, ''), 'nan') as category_text from {table}"
    return f"({expand_template(select_template, CATEGORICAL_FEATURES, ' union all ')})"


def unpivot_features_sql(
    table: str, features: Sequence[str], key_columns: str = "1 as everything"
) -> str:
    """Build SQL that unpivots features into ``feature_name`` and ``value``, with null for non-finite values."""
    value_template = "if(isfinite({0}::double), {0}::double, null)"
    select_template = f"select {key_columns}, '{{0}}' as feature_name, {value_template} as value from {table}"
    return f"({expand_template(select_template, features, ' union all ')})"


def scored(input_sql: str, bundles_sql: str = LATEST_BUNDLE) -> str:
    """Build recursive CTEs that score each input row's ``vector`` by traversing the model's trees.

    ``leaves`` holds the leaf reached in each tree, and ``scored`` holds the input rows with their ``probability``.
    """
    return f"""
    inputs as materialized (select row_number() over () as input_no, * from ({input_sql})),
    tree_nodes as materialized (
        select bundle_id, base_margin, node.*,
               list_position({list(FEATURES)}, feature_names[node.feature_no + 1]) as place,
               scaler_mean[node.feature_no + 1] as mean, scaler_scale[node.feature_no + 1] as scale
        from (select * exclude (nodes), unnest(nodes) as node from {bundles_sql})),
    walk as (
        select input_no, bundle_id, tree_no, node_no from inputs, tree_nodes where node_no = 0 and vector is not null
        union all
        select input_no, bundle_id, tree_no,
               if((if(place is null, 0, vector[place]) - mean) / scale < threshold, yes_node, no_node)
        from walk join tree_nodes using (bundle_id, tree_no, node_no) join inputs using (input_no)
        where leaf_value is null),
    leaves as (
        select input_no, bundle_id, tree_no, base_margin, leaf_value
        from walk join tree_nodes using (bundle_id, tree_no, node_no) where leaf_value is not null),
    scored as (
        select * from inputs left join (
            select input_no, bundle_id,
                   1 / (1 + exp(-(base_margin + round(list_sum(list(leaf_value order by tree_no)), 12))))
                       as probability
            from leaves group by input_no, bundle_id, base_margin) using (input_no))"""


def evaluation_metrics_sql(scores_table: str, group_keys: str) -> str:
    """Build SQL that computes each group's confusion matrix and metrics from ``churn`` and ``probability``."""
    return f"""(
    select *, tn + fp + fn + tp as dataset_size, tp + fn as positives, tn + fp as negatives,
           (tp + tn) / dataset_size as accuracy,
           list_avg([tp / nullif(tp + fn, 0), tn / nullif(tn + fp, 0)]) as balanced_accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0) as precision_score,
           coalesce(tp / nullif(tp + fn, 0), 0) as recall_score,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) as f1_score,
           (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) as roc_auc
    from (
        select {group_keys},
               count(*) filter (churn = 0 and probability <= 0.5) as tn,
               count(*) filter (churn = 0 and probability > 0.5) as fp,
               count(*) filter (churn = 1 and probability <= 0.5) as fn,
               count(*) filter (churn = 1 and probability > 0.5) as tp,
               sum(middle_rank) filter (churn = 1) as rank_sum,
               avg(precision_here) filter (churn = 1) as pr_auc
        from (
            select *, (rank() over upwards + count(*) over upwards) / 2 as middle_rank,
                   avg(churn) over (partition by {group_keys} order by probability desc) as precision_here
            from {scores_table} window upwards as (partition by {group_keys} order by probability))
        group by {group_keys}))"""


FEATURE_VECTOR = f"[{expand_template('{0}::double', FEATURES)}]"
PREDICTION_COLUMNS = "(probability > 0.5)::int as predicted_churn, round(probability, 4) as churn_probability"
RISK_TIER_COLUMN = f"{risk_tier_sql('round(probability, 4)')} as risk_tier"
DECISION_LABEL_COLUMN = """
    case when probability > 0.5 then 'Will Churn' when probability <= 0.5 then 'Will Stay' end as decision_label"""
ROUNDED_METRICS = expand_template(
    "round({0}::decimal(18, 13), 4)::double as {0}",
    (
        "accuracy",
        "balanced_accuracy",
        "roc_auc",
        "pr_auc",
        "f1_score",
        "precision_score",
        "recall_score",
    ),
)

EXPORT_MEDIAN = f"(select median({parse_number_sql('total_charges')}) from subscribers)"
EXPORT_DICTIONARY = f"""(
    select feature_name, category_text,
           (rank() over (partition by feature_name order by category_text) - 1)::int as category_code,
           count(*) as row_count
    from {unpivot_categories_sql("subscribers", "row_id")} group by feature_name, category_text)"""

CODE_COLUMNS = expand_template(
    "max(coalesce(category_code, -1)) filter (feature_name = '{0}')::int as {0}",
    CATEGORICAL_FEATURES,
)
UNPIVOTED_UPLOAD_CATEGORIES = unpivot_categories_sql("cohort_rows", "upload_id, row_no")
PER_UPLOAD_CODES = f"""(
    select *, dense_rank() over (partition by upload_id, feature_name order by category_text) - 1 as category_code
    from {UNPIVOTED_UPLOAD_CATEGORIES})"""
UPLOAD_FROZEN_CODES = f"""(
    select * from {UNPIVOTED_UPLOAD_CATEGORIES} left join {EXPORT_DICTIONARY} using (feature_name, category_text))"""


def prepared_uploads_sql(codes_sql: str, median_expr: str) -> str:
    """Build SQL that assembles each uploaded row's feature ``vector``.

    Category codes come from ``codes_sql``, and missing total charges are imputed with ``median_expr``.
    """
    feature_exprs = {name: f"codes.{name}" for name in CATEGORICAL_FEATURES} | {
        name: parse_number_sql(f"raw.{name}") for name in NUMERIC_FEATURES
    }
    feature_exprs["total_charges"] += f", {median_expr}"
    return f"""
    select upload_id, row_no, customer_id, churn,
           [{", ".join(f"coalesce({feature_exprs[name]}, 0)" for name in FEATURES)}] as vector
    from cohort_rows as raw
    join (select upload_id, row_no, {CODE_COLUMNS} from {codes_sql} group by all) as codes using (upload_id, row_no)"""


INDEPENDENTLY_PREPARED_UPLOADS = prepared_uploads_sql(
    PER_UPLOAD_CODES,
    f"median({parse_number_sql('raw.total_charges')}) over (partition by upload_id)",
)

LABELLED_PREDICTIONS = f"""(
    select distinct prediction_id, log_date, date_trunc('hour', scored_at) as hour_start,
           coalesce(served_model, 'unknown') as served_model, churn_probability as probability, churn
    from prediction_log join (
        select customer_id, (churn is not distinct from 'Yes')::int as churn from subscribers
        qualify row_number() over (partition by customer_id order by row_id desc) = 1) using (customer_id)
    where {IS_PROBABILITY})"""
ACCURACY_COLUMNS = """
    count(*) as labelled_rows, count(*) filter ((probability > 0.5)::int = churn) as correct_rows,
    correct_rows / labelled_rows as accuracy"""

LATEST_PREDICTIONS = f"""(
    select *, churn_probability as probability, {risk_tier_sql("churn_probability")} as risk_tier,
           max(churn_probability) over (partition by customer_id) as peak_probability
    from prediction_log where customer_id is not null and {IS_PROBABILITY}
    qualify row_number() over (partition by customer_id order by scored_at desc, prediction_id desc) = 1)"""
