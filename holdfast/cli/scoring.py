"""Scoring commands. ``model`` is the path to a saved model, a published model or a table of model bundles."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import scoring as jobs
from holdfast.jobs import serving
from holdfast.jobs.training import measure
from holdfast.operators import scoring, traffic
from holdfast.operators.bundles import Bundle
from holdfast.operators.splitting import SEED
from holdfast.sources.csv_files import read_data_lines
from holdfast.sources.models import load_metrics, load_scorer
from holdfast.sources.tables import read_declared_input, read_processed
from holdfast.sources.versioned import VersionedTable


def score_uploads(
    spark: SparkSession,
    uploads: str,
    model: str,
    output: str,
    frozen: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Score a directory of raw customer CSV files and show a summary of each upload.

    With --frozen, use the category encodings saved with the model instead of fitting them per upload.
    Use --single-line if no value contains a line break, so Spark can split large files across tasks.
    """
    scored_df = jobs.score_raw_files(
        spark, uploads, model, output, frozen=frozen, single_line=single_line
    )
    return scoring.summarise_cohorts(scored_df, "upload_id")


def score_numeric_files(
    spark: SparkSession, files: str, model: str, output: str
) -> DataFrame:
    """Score a directory of CSV files whose leading columns are the encoded features."""
    scorer = load_scorer(spark, model)
    return (
        jobs.score_numeric_files(read_data_lines(spark, files), scorer, output)
        .groupBy("outcome")
        .count()
    )


def score_typed_vectors(
    spark: SparkSession, lines: str, model: str, output: str
) -> DataFrame:
    """Score a table of manually entered feature vectors, quarantining those that are invalid for the model."""
    return jobs.score_typed_entries(
        read_declared_input(spark, lines, "vector_lines"),
        load_scorer(spark, model),
        output,
    )


def score_synthetic(
    spark: SparkSession, model: str, rows: int = 100, seed: int = SEED
) -> DataFrame:
    """Score random feature vectors and show their distribution across risk tiers."""
    return scoring.summarise_cohorts(
        scoring.score_synthetic(spark, load_scorer(spark, model), rows, seed),
        "risk_tier",
    )


def rescore_log(spark: SparkSession, log: str, bundles: str, output: str) -> DataFrame:
    """Rescore the prediction log with the latest bundle. Reruns process only incomplete or changed days."""
    bundle = Bundle.newest(read_declared_input(spark, bundles, "model_bundles"))
    return jobs.rescore_log(
        read_declared_input(spark, log, "prediction_log"), bundle, output
    )


def answer_requests(
    spark: SparkSession, requests: str, model: str, output: str
) -> DataFrame:
    """Write a JSON response for every stored gateway request."""
    scorer = load_scorer(spark, model)
    return serving.answer_requests(
        read_declared_input(spark, requests, "serving_requests"), scorer, output
    )


def answer_typed_requests(
    spark: SparkSession, requests: str, model: str, output: str, test: str | None = None
) -> DataFrame:
    """Write a JSON response for every stored request to the typed API.

    Health check responses include the model's saved metrics or, with --test, metrics computed on that labelled data.
    """
    scorer = load_scorer(spark, model)
    metrics = (
        measure(scorer.score(read_processed(spark, test)))[1]
        if test
        else load_metrics(spark, model)
    )
    return serving.answer_typed_requests(
        read_declared_input(spark, requests, "serving_requests"),
        scorer,
        metrics,
        output,
    )


def validate_requests(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Validate stored requests against the typed API and split them into accepted and rejected requests."""
    validated_df = serving.validate_requests(
        read_declared_input(spark, requests, "serving_requests"), output
    )
    return validated_df.groupBy("status_code").count()


def build_daily_log(spark: SparkSession, requests: str, output: str) -> DataFrame:
    """Write the feature vectors of accepted requests to the daily partitions read by the drift commands."""
    return serving.build_daily_log(
        read_declared_input(spark, requests, "serving_requests"), output
    )


def list_actions(spark: SparkSession, log: str, output: str) -> DataFrame:
    """Save each customer's latest risk and retention actions, and show prediction volume by day and risk tier."""
    predictions_df = read_declared_input(spark, log, "prediction_log")
    VersionedTable(spark, output).replace(traffic.get_retention_actions(predictions_df))
    return traffic.compute_tier_rollup(predictions_df).orderBy(
        "log_day", "risk_tier", ascending=False
    )


COMMANDS = (
    score_uploads,
    score_numeric_files,
    score_typed_vectors,
    score_synthetic,
    rescore_log,
    answer_requests,
    answer_typed_requests,
    validate_requests,
    build_daily_log,
    list_actions,
)
