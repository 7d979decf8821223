"""Binary classification metrics for rows with a 0/1 ``churn`` label and a ``churn_probability``.

Metrics are computed for multiple score sets at once, grouped by ``keys``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from holdfast.functions.numbers import ratio_or_zero, reported_metric
from holdfast.functions.risk import DECISION_THRESHOLD, is_probability
from holdfast.operators.joins import Lookup
from holdfast.operators.ordered import with_running_aggregates
from holdfast.schema import LABEL, PROBABILITY
from holdfast.session import materialize_and_aggregate

# Minimum accuracy for a training run to succeed, and for its model to be promoted.
TRAINING_GATE_THRESHOLD = 0.75
PROMOTION_GATE_THRESHOLD = 0.80

CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")

# Maps metric names in the evaluation report to their column names.
REPORT_METRICS = {
    "accuracy": "accuracy",
    "balanced_accuracy": "balanced_accuracy",
    "roc_auc": "roc_auc",
    "pr_auc": "pr_auc",
    "f1_score": "f1_score",
    "precision": "precision_score",
    "recall": "recall_score",
}

SCORE_BINS = 4_096


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate stored scores and drop rows with an invalid label or probability."""
    return scores.filter(
        col(LABEL).isin(0, 1) & is_probability(col(PROBABILITY))
    ).distinct()


def compute_confusion_metrics(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, ``dataset_size`` and derived metrics in a single aggregation."""
    counts = _confusion_counts(col(PROBABILITY), col(LABEL), 1 - col(LABEL))
    return scored.groupBy(*keys).agg(*counts).withColumns(_threshold_metrics())


def evaluate(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the metrics of ``compute_confusion_metrics`` plus class counts and exact ``roc_auc`` and ``pr_auc``.

    Rows are first grouped by score, so ties get half credit in ROC-AUC and share a single
    threshold in average precision.
    """
    counts = scored.groupBy(*keys, PROBABILITY).agg(*_class_counts())
    cumulative = with_running_aggregates(
        counts, keys, [PROBABILITY], sums=["positives", "negatives"]
    )
    confusion_counts = _confusion_counts(
        col(PROBABILITY), col("positives"), col("negatives")
    )
    return (
        cumulative.groupBy(*keys)
        .agg(*confusion_counts, *_ranking_metrics())
        .withColumns(_threshold_metrics())
    )


def build_evaluation_report(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the dataset size, confusion matrix and the seven rounded metrics used by reports and quality gates."""
    metrics = [
        reported_metric(col(column)).alias(column) for column in REPORT_METRICS.values()
    ]
    return evaluate(scored, keys).select(
        *keys, "dataset_size", *CONFUSION_COLUMNS, *metrics
    )


def report_to_json() -> Column:
    """Serialize a ``build_evaluation_report`` row to the JSON format read by the promotion gate."""
    values = [
        struct(col(column).alias("value")).alias(name)
        for name, column in REPORT_METRICS.items()
    ]
    metrics = struct(*values, struct(*CONFUSION_COLUMNS).alias("confusion_matrix"))
    return to_json(
        struct(metrics.alias("metrics"), "dataset_size"), {"ignoreNullFields": "false"}
    )


def estimate_ranking_metrics(
    scored: DataFrame,
    keys: Sequence[str],
    roc_tolerance: float = 0.002,
    pr_tolerance: float = 0.005,
) -> DataFrame:
    """Return class counts and histogram-based estimates of ``roc_auc`` and ``pr_auc``, without sorting rows.

    The histogram also bounds the error caused by the unknown order within each bin. A group whose
    error bound exceeds the tolerance plus the weight of one row falls back to exact evaluation.
    """
    bins = scored.groupBy(*keys, floor(col(PROBABILITY) * SCORE_BINS).alias("bin")).agg(
        *_class_counts(),
        (F.min(PROBABILITY) < F.max(PROBABILITY)).cast("double").alias("blurred"),
    )
    group_window = Window.partitionBy(*keys)
    for name in ("positives", "negatives"):
        preceding_sum = F.sum(name).over(group_window.orderBy("bin")) - col(name)
        bins = bins.withColumns(
            {
                f"{name}_before": preceding_sum,
                f"{name}_total": F.sum(name).over(group_window),
            }
        )

    positives = col("positives")
    negatives = col("negatives")
    has_mixed_scores = col("blurred")
    tp, predicted_positives = _cumulative_counts_at_threshold()
    max_precision = try_divide(tp, predicted_positives - negatives)
    min_precision = (tp - positives + 1) / (predicted_positives - positives + 1)
    estimates = bins.groupBy(*keys).agg(
        *_ranking_metrics(),
        F.sum(has_mixed_scores * positives * negatives / 2).alias("doubtful_pairs"),
        F.sum(has_mixed_scores * positives * (max_precision - min_precision)).alias(
            "doubtful_precision"
        ),
    )
    exceeds_tolerance = (
        col("doubtful_pairs")
        > positives * roc_tolerance * negatives + greatest(positives, negatives)
    ) | (coalesce("doubtful_precision", lit(0.0)) > positives * pr_tolerance + 1)
    estimates, needs_fallback = materialize_and_aggregate(
        estimates.withColumn("rough", exceeds_tolerance), bool_or("rough")
    )

    columns = [*keys, "positives", "negatives", "roc_auc", "pr_auc"]
    accepted_estimates = estimates.filter("not rough").select(*columns)
    if not needs_fallback:
        return accepted_estimates
    fallback_scores = Lookup(estimates.filter("rough").select(*keys), keys).attach(
        scored, "inner"
    )
    return accepted_estimates.unionByName(
        evaluate(fallback_scores, keys).select(*columns)
    )


def build_classification_report(
    counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro/weighted averages, from confusion counts."""
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    class_metrics = counts.withColumns(
        {"stay": _class_metrics(tn, fn, fp), "go": _class_metrics(tp, fp, fn)}
    )
    retained = col("stay")
    churned = col("go")
    size = col("dataset_size")
    metric_names = ("precision_score", "recall_score", "f1_score")

    def build_line(title: str, scores: Sequence[Column], support: Column) -> Column:
        metric_columns = [
            score.cast("double").alias(name)
            for name, score in zip(metric_names, scores)
        ]
        return struct(
            lit(title).alias("report_line"), *metric_columns, support.alias("support")
        )

    class_count = retained.occurs.cast("int") + churned.occurs.cast("int")
    lines = array(
        when(
            retained.occurs,
            build_line(
                "0", [retained[name] for name in metric_names], retained.support
            ),
        ),
        when(
            churned.occurs,
            build_line("1", [churned[name] for name in metric_names], churned.support),
        ),
        build_line("accuracy", [lit(None), lit(None), (tn + tp) / size], size),
        build_line(
            "macro avg",
            [(retained[name] + churned[name]) / class_count for name in metric_names],
            size,
        ),
        build_line(
            "weighted avg",
            [
                (retained[name] * retained.support + churned[name] * churned.support)
                / size
                for name in metric_names
            ],
            size,
        ),
    )
    return class_metrics.filter(size > 0).select(*keys, inline(array_compact(lines)))


def select_best_candidates(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the most accurate candidate per group, breaking ties by lowest ``candidate_no``."""
    sort_key = struct(
        (-col("accuracy")).alias("shortfall"),
        "candidate_no",
        "accuracy",
        "dataset_size",
    )
    grouped = compute_confusion_metrics(scored, [*keys, "candidate_no"]).groupBy(*keys)
    return grouped.agg(
        F.count("*").alias("candidates"), F.min(sort_key).alias("best")
    ).selectExpr(
        *keys,
        "int(candidates) as candidate_count",
        "best.candidate_no as best_candidate",
        "best.accuracy as best_accuracy",
        "best.dataset_size as validation_rows",
    )


def _class_counts() -> list[Column]:
    return [F.sum(LABEL).alias("positives"), F.sum(1 - col(LABEL)).alias("negatives")]


def _confusion_counts(
    score: Column, positives: Column, negatives: Column
) -> list[Column]:
    predicts_churn = score > DECISION_THRESHOLD
    cells = zip(
        CONFUSION_COLUMNS,
        (~predicts_churn, predicts_churn, ~predicts_churn, predicts_churn),
        (negatives, negatives, positives, positives),
    )
    return [
        coalesce(F.sum(when(condition, count)), lit(0)).alias(name)
        for name, condition, count in cells
    ]


def _class_metrics(tp: Column, fp: Column, fn: Column) -> Column:
    return struct(
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, tp + fn).alias("recall_score"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        (tp + fn).alias("support"),
        (tp + fn + fp > 0).alias("occurs"),
    )


def _threshold_metrics() -> dict[str, Column]:
    tn, fp, fn, tp = map(col, CONFUSION_COLUMNS)
    size = tn + fp + fn + tp
    sensitivity = try_divide(tp, tp + fn)
    specificity = try_divide(tn, tn + fp)
    churn_metrics = _class_metrics(tp, fp, fn)
    return {
        "dataset_size": size,
        "accuracy": try_divide(tp + tn, size),
        "balanced_accuracy": coalesce(
            (sensitivity + specificity) / 2, sensitivity, specificity
        ),
        **{
            name: churn_metrics[name]
            for name in ("precision_score", "recall_score", "f1_score")
        },
    }


def _cumulative_counts_at_threshold() -> tuple[Column, Column]:
    """Return the true positive and predicted positive counts at or above the current score threshold."""
    tp = col("positives_total") - col("positives_before")
    return tp, tp + col("negatives_total") - col("negatives_before")


def _ranking_metrics() -> list[Column]:
    """Build class count and AUC aggregates over score thresholds. Pair counts use doubles to avoid 64-bit overflow."""
    positives = col("positives").cast("double")
    negatives = col("negatives")
    concordant_pairs = F.sum(positives * (col("negatives_before") + negatives / 2))
    tp, predicted_positives = _cumulative_counts_at_threshold()
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        try_divide(F.sum(positives * tp / predicted_positives), F.sum(positives)).alias(
            "pr_auc"
        ),
    ]
