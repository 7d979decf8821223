"""DuckDB reference SQL for the evaluation queries."""

from holdfast.plans.shared_sql import (
    IS_PROBABILITY,
    LABELLED_PREDICTIONS,
    ROUNDED_METRICS,
    FEATURE_VECTOR,
    expand_template,
    evaluation_metrics_sql,
    scored,
)
from holdfast.schema import FEATURES

_VALID_SCORES = f"""(
    select distinct *, churn_probability as probability from holdout_scores
    where churn in (0, 1) and {IS_PROBABILITY})"""
_SCORE_SET_METRICS = evaluation_metrics_sql(_VALID_SCORES, "run_id, candidate_no")
_LABELLED_VECTORS = f"select churn, {FEATURE_VECTOR} as vector from training_features"
_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")

CONFUSION_METRICS = f"""
select run_id, candidate_no, tn, fp, fn, tp, accuracy, balanced_accuracy, precision_score, recall_score, f1_score
from {_SCORE_SET_METRICS}"""

ROC_AUC = f"select run_id, candidate_no, positives, negatives, roc_auc from {_SCORE_SET_METRICS}"

AVERAGE_PRECISION = f"select run_id, candidate_no, dataset_size as row_count, positives, pr_auc from {_SCORE_SET_METRICS}"

_CLASSIFICATION_REPORT_BODY = f"""
classes as (
    select run_id, class, count(*) filter (churn = class) as support,
           count(*) filter (predicted = class) as claimed, count(*) filter (churn = predicted) as hits,
           coalesce(hits / nullif(claimed, 0), 0) as precision_score,
           coalesce(hits / nullif(support, 0), 0) as recall_score, 2 * hits / (claimed + support) as f1_score
    from tests join (values (0), (1)) as known(class) on class in (churn, predicted) group by run_id, class)
select run_id, class::text as report_line, precision_score, recall_score, f1_score, support from classes
union all
select run_id, 'accuracy', null, null, sum(hits) / sum(support), sum(support)::bigint from classes group by run_id
union all
select run_id, 'macro avg', {expand_template("avg({0})", _CLASS_METRICS)}, sum(support)::bigint from classes group by run_id
union all
select run_id, 'weighted avg', {expand_template("sum({0} * support) / sum(support)", _CLASS_METRICS)}, sum(support)::bigint
from classes group by run_id"""

CLASSIFICATION_REPORTS = f"""
with tests as (select run_id, churn, (probability > 0.5)::int as predicted from {_VALID_SCORES} where candidate_no = 0),
{_CLASSIFICATION_REPORT_BODY}"""

LATEST_BUNDLE_CLASSIFICATION_REPORT = f"""
select * exclude (run_id) from (
    with recursive {scored(_LABELLED_VECTORS)},
    tests as (select bundle_id as run_id, churn, (probability > 0.5)::int as predicted from scored),
    {_CLASSIFICATION_REPORT_BODY})"""

BEST_CANDIDATES = f"""
select run_id, (count(*) over (partition by run_id))::int as candidate_count, candidate_no as best_candidate,
       accuracy as best_accuracy, dataset_size as validation_rows
from {_SCORE_SET_METRICS} where candidate_no >= 1
qualify row_number() over (partition by run_id order by accuracy desc, candidate_no) = 1"""

RUN_REPORTS = f"""
select *, accuracy >= 0.75 as gate_passed from (
    select run_id, experiment_name, dataset_size, {ROUNDED_METRICS}
    from {_SCORE_SET_METRICS} left join training_runs using (run_id) where candidate_no = 0)"""

QUALITY_BY_TREE_COUNT = f"""
with recursive {scored(_LABELLED_VECTORS)},
paths as (select input_no, base_margin, list(leaf_value order by tree_no) as reached from leaves group by all),
staged as (
    select round_no::int as round_no, churn,
           1 / (1 + exp(-(base_margin + round(list_sum(reached[:round_no]), 12)))) as probability
    from (select *, generate_subscripts(reached, 1) as round_no from paths) join inputs using (input_no))
select round_no, roc_auc, tp + tn as correct_rows, accuracy from {evaluation_metrics_sql("staged", "round_no")}"""

BUNDLE_COMPARISON = f"""
with recursive {scored(_LABELLED_VECTORS, "model_bundles")}
select bundle_id, list_unique(list_transform(nodes, lambda node: node.tree_no))::int as tree_count,
       len(list_filter(feature_names, lambda name: name not in {FEATURES}))::int as absent_features,
       tp + fp as predicted_churners, tp + tn as correct_rows, accuracy,
       row_number() over (order by tp + tn desc, bundle_id) = 1 as selected
from {evaluation_metrics_sql("scored", "bundle_id")} join model_bundles using (bundle_id)"""

SERVED_MODEL_QUALITY = f"""
select served_model, tn, fp, fn, tp, accuracy, roc_auc, accuracy >= 0.8 as gate_passed
from {evaluation_metrics_sql(LABELLED_PREDICTIONS, "served_model")}"""
