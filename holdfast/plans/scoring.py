"""Batch scoring queries that use the latest model bundle, and retention reports built on the predictions."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import scoring as jobs
from holdfast.jobs import serving
from holdfast.jobs.training import measure
from holdfast.operators import scoring, traffic
from holdfast.operators.cleaning import Preparation
from holdfast.session import new_scratch_path
from holdfast.sources.models import load_latest_bundle
from holdfast.sources.tables import read_table


def score_numeric_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each line of the uploaded numeric files, rejecting the whole file if any line is invalid."""
    lines_df = read_table(spark, sf_dir, "vector_lines")
    return jobs.score_numeric_files(
        lines_df,
        load_latest_bundle(spark, sf_dir),
        new_scratch_path(spark, "numeric-files"),
    )


def score_typed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all manually entered vectors, scoring those that parse and match the model's feature count."""
    lines_df = read_table(spark, sf_dir, "vector_lines")
    return jobs.score_typed_entries(
        lines_df,
        load_latest_bundle(spark, sf_dir),
        new_scratch_path(spark, "typed-vectors"),
    )


def cohort_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the scored row count, predicted churner count and average risk for each raw upload."""
    scored_df = scoring.score_uploads(
        read_table(spark, sf_dir, "cohort_rows"), load_latest_bundle(spark, sf_dir)
    )
    return scoring.summarise_cohorts(scored_df, "upload_id")


def backtest_labelled_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy for each labelled upload."""
    return scoring.backtest_uploads(
        read_table(spark, sf_dir, "cohort_rows"), load_latest_bundle(spark, sf_dir)
    )


def encoding_skew_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each upload's predictions and risk tiers that differ between per-upload and training encoding."""
    preparation = Preparation.fit(read_table(spark, sf_dir, "subscribers"))
    return scoring.compute_encoding_impact(
        read_table(spark, sf_dir, "cohort_rows"),
        load_latest_bundle(spark, sf_dir),
        preparation,
    )


def rescore_prediction_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rescore the prediction log and flag rows whose risk tier would change."""
    log_df = read_table(spark, sf_dir, "prediction_log")
    return jobs.rescore_log(
        log_df, load_latest_bundle(spark, sf_dir), new_scratch_path(spark, "rescored")
    )


def answer_gateway_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status code of each stored gateway request, with predictions for successful ones."""
    requests_df = read_table(spark, sf_dir, "serving_requests")
    return serving.answer_requests(
        requests_df,
        load_latest_bundle(spark, sf_dir),
        new_scratch_path(spark, "gateway"),
    )


def answer_typed_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed API response to each stored request: predictions, feature names, or health with metrics."""
    model = load_latest_bundle(spark, sf_dir)
    requests_df = read_table(spark, sf_dir, "serving_requests")
    _, metrics = measure(model.score(read_table(spark, sf_dir, "training_features")))
    return serving.answer_typed_requests(
        requests_df, model, metrics, new_scratch_path(spark, "typed-interface")
    )


def validate_api_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each stored request against the typed scoring API and return its status code."""
    return serving.validate_requests(
        read_table(spark, sf_dir, "serving_requests"),
        new_scratch_path(spark, "validation"),
    )


def requests_to_daily_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the feature vectors of accepted requests to a date-partitioned log and read them back."""
    return serving.build_daily_log(
        read_table(spark, sf_dir, "serving_requests"),
        new_scratch_path(spark, "daily-log"),
    )


def retention_action_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest churn risk and recommended retention actions for each customer."""
    return traffic.get_retention_actions(read_table(spark, sf_dir, "prediction_log"))


def risk_tier_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up prediction volume and risk by day and tier, with daily subtotals and a grand total."""
    return traffic.compute_tier_rollup(read_table(spark, sf_dir, "prediction_log"))
