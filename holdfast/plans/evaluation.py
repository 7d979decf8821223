"""Model evaluation queries for stored score sets, saved bundles and production traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.jobs.evaluation import evaluate_runs
from holdfast.operators import bundles, metrics, traffic
from holdfast.operators.metrics import CONFUSION_COLUMNS, PROMOTION_GATE_THRESHOLD
from holdfast.session import new_scratch_path
from holdfast.sources.models import load_latest_bundle
from holdfast.sources.tables import read_table, ensure_min_parallelism

SCORE_SET_KEYS = ["run_id", "candidate_no"]


def confusion_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix and derived metrics for each stored score set."""
    return metrics.compute_confusion_metrics(
        _read_valid_scores(spark, sf_dir), SCORE_SET_KEYS
    ).drop("dataset_size")


def exact_roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC for each stored score set, counting tied pairs as 0.5."""
    return metrics.evaluate(_read_valid_scores(spark, sf_dir), SCORE_SET_KEYS).select(
        *SCORE_SET_KEYS, "positives", "negatives", "roc_auc"
    )


def exact_average_precision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact average precision for each stored score set as a step sum, without interpolation."""
    metrics_df = metrics.evaluate(_read_valid_scores(spark, sf_dir), SCORE_SET_KEYS)
    return metrics_df.selectExpr(
        *SCORE_SET_KEYS, "dataset_size as row_count", "positives", "pr_auc"
    )


def approx_ranking_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate ROC-AUC and average precision for each stored score set from histograms, with a checked error bound."""
    return metrics.estimate_ranking_metrics(
        _read_valid_scores(spark, sf_dir), SCORE_SET_KEYS
    )


def per_class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the classification report for each run's final model."""
    confusion_df = metrics.compute_confusion_metrics(
        _read_valid_scores(spark, sf_dir).filter("candidate_no = 0"), ["run_id"]
    )
    return metrics.build_classification_report(confusion_df, ["run_id"])


def saved_model_class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the classification report for the latest bundle on the labelled table."""
    bundle = load_latest_bundle(spark, sf_dir)
    return metrics.build_classification_report(
        metrics.compute_confusion_metrics(
            bundle.score(read_table(spark, sf_dir, "training_features"))
        )
    )


def pick_best_candidate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the candidate with the highest validation accuracy for each run."""
    return metrics.select_best_candidates(
        _read_valid_scores(spark, sf_dir).filter("candidate_no >= 1"), ["run_id"]
    )


def evaluate_pending_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a report, log metrics and apply the quality gate for each run that has test scores."""
    scores_df = read_table(spark, sf_dir, "holdout_scores")
    runs_df = read_table(spark, sf_dir, "training_runs")
    output_dir = new_scratch_path(spark, "evaluations")
    return evaluate_runs(
        scores_df, runs_df, f"{output_dir}/reports", f"{output_dir}/runs"
    )


def boosting_round_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latest bundle's ROC-AUC and accuracy after each boosting round, to help tune the tree count."""
    bundle = load_latest_bundle(spark, sf_dir)
    return bundles.compute_learning_curve(
        bundle, ensure_min_parallelism(read_table(spark, sf_dir, "training_features"))
    )


def compare_saved_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each saved bundle's accuracy on the labelled table and flag the best one."""
    labelled_df = read_table(spark, sf_dir, "training_features")
    return bundles.compare_bundles(
        read_table(spark, sf_dir, "model_bundles"), labelled_df
    )


def live_model_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each served model's production predictions against ground-truth customer labels."""
    labels_df = traffic.build_label_lookup(read_table(spark, sf_dir, "subscribers"))
    labelled_df = traffic.label_predictions(
        read_table(spark, sf_dir, "prediction_log"), labels_df
    )
    gate_passed = (col("accuracy") >= PROMOTION_GATE_THRESHOLD).alias("gate_passed")
    metrics_df = metrics.evaluate(labelled_df, ["served_model"])
    return metrics_df.select(
        "served_model", *CONFUSION_COLUMNS, "accuracy", "roc_auc", gate_passed
    )


def _read_valid_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return metrics.filter_valid_scores(read_table(spark, sf_dir, "holdout_scores"))
