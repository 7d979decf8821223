"""Score uploads, vector files and logged traffic, and summarise the scores."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    randn,
    size,
    struct,
    when,
)

from holdfast.functions.risk import is_probability, risk_tier, prediction_columns
from holdfast.functions.text import lenient_label
from holdfast.functions.vectors import all_finite, parse_leading_fields, typed_numbers
from holdfast.operators.cleaning import Preparation, preprocess_per_upload
from holdfast.operators.joins import Lookup
from holdfast.operators.metrics import CONFUSION_COLUMNS, compute_confusion_metrics
from holdfast.operators.splitting import SEED
from holdfast.schema import CATEGORICAL_FEATURES, FEATURES, LABEL, PROBABILITY, quoted
from holdfast.session import materialize

RESULT_COLUMNS = ("predicted_churn", PROBABILITY, "risk_tier")

# Synthetic features are normally distributed with this mean and standard deviation, clipped at zero.
SYNTHETIC_MEAN = 0.5
SYNTHETIC_STDDEV = 0.2


class Scorer(Protocol):
    """Model interface for scoring, implemented by both saved bundles and newly fitted models."""

    feature_names: Sequence[str]
    # Fill value that fitted preprocessing uses for numbers it cannot parse.
    missing_number: float | None

    def score(
        self, df: DataFrame, vector: Column | None = None, output_col: str = PROBABILITY
    ) -> DataFrame:
        """Add the unrounded probability for ``vector`` or the feature columns; null for a null vector."""


def with_predictions(
    df: DataFrame, model: Scorer, vector: Column | None = None
) -> DataFrame:
    """Add prediction, rounded probability, risk tier and decision label."""
    return model.score(df, vector).withColumns(prediction_columns(col(PROBABILITY)))


def score_uploads(
    uploads_df: DataFrame,
    model: Scorer,
    preprocessor: Preparation | None = None,
    categorical_features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Score uploads on the model's features and append the result columns to the unchanged raw rows.

    Without a fitted ``preprocessor``, the imputation median and the encodings of
    ``categorical_features`` are fitted separately on each upload.
    """
    passthrough_columns = [
        quoted(name) for name in uploads_df.columns if name not in RESULT_COLUMNS
    ]
    available_features = [
        name for name in model.feature_names if name in uploads_df.columns
    ]
    input_df = uploads_df.select(
        "upload_id", *available_features, struct(*passthrough_columns).alias("_raw")
    )
    if preprocessor:
        preprocessed_df = preprocessor.for_scoring(
            input_df, model.missing_number, model.feature_names
        )
    else:
        preprocessed_df = preprocess_per_upload(
            input_df, model.feature_names, categorical_features
        )
    return with_predictions(preprocessed_df, model).select("_raw.*", *RESULT_COLUMNS)


def compute_encoding_impact(
    uploads_df: DataFrame, model: Scorer, preprocessor: Preparation
) -> DataFrame:
    """Compare each upload's predictions using its own encodings and median with those using ``preprocessor``."""
    baseline_df = score_uploads(
        uploads_df.select("upload_id", "row_no", *FEATURES), model, preprocessor
    )
    comparison_df = score_uploads(
        baseline_df.withColumn("frozen", struct(*RESULT_COLUMNS)), model
    )
    return comparison_df.groupBy("upload_id").agg(
        count("*").alias("row_count"),
        expr(
            "count_if(predicted_churn != frozen.predicted_churn) as changed_decisions"
        ),
        expr("count_if(risk_tier != frozen.risk_tier) as changed_tiers"),
        expr(f"avg(abs({PROBABILITY} - frozen.{PROBABILITY})) as mean_probability_gap"),
    )


def backtest_uploads(uploads_df: DataFrame, model: Scorer) -> DataFrame:
    """Compute confusion matrix counts and accuracy for each upload with at least one label."""
    scored_df = model.score(preprocess_per_upload(uploads_df)).withColumn(
        LABEL, lenient_label(col(LABEL))
    )
    labelled_ids_df = uploads_df.filter(isnotnull(LABEL)).select("upload_id").distinct()
    return (
        compute_confusion_metrics(scored_df, ["upload_id"])
        .join(labelled_ids_df, "upload_id")
        .select("upload_id", *CONFUSION_COLUMNS, "accuracy")
    )


def score_numeric_files(
    lines_df: DataFrame, model: Scorer
) -> tuple[DataFrame, DataFrame]:
    """Score files of encoded features, matched by position. A file is rejected if any line is invalid.

    Returns all lines with ``line_ok``, ``outcome`` and the result columns, and one row per rejected
    file with its first invalid line and the rejection reason.
    """
    num_features = len(model.feature_names)
    vector = col("vector")
    parsed_df = lines_df.withColumn(
        "vector", parse_leading_fields(col("line_text"), num_features)
    )
    is_too_short = vector.isNull() | (size(vector) < num_features)
    parsed_df = parsed_df.withColumn(
        "fault",
        when(is_too_short, "too_narrow").when(~all_finite(vector), "not_numeric"),
    )
    parsed_df = materialize(parsed_df)
    rejected_df = (
        parsed_df.filter(isnotnull("fault"))
        .groupBy("submission_id")
        .agg(
            F.min("line_no").alias("first_bad_line"),
            min_by("fault", "line_no").alias("reason"),
        )
    )
    validated_df = Lookup(rejected_df, ["submission_id"]).attach(parsed_df)
    is_accepted = isnull("reason")
    scored_df = with_predictions(validated_df, model, when(is_accepted, vector)).select(
        *lines_df.columns,
        isnull("fault").alias("line_ok"),
        when(is_accepted, "scored").otherwise("rejected").alias("outcome"),
        *RESULT_COLUMNS,
    )
    return scored_df, rejected_df


def score_typed_entries(entries_df: DataFrame, model: Scorer) -> DataFrame:
    """Add ``outcome`` and ``vector_width`` to manually entered vectors, and score the valid ones."""
    vector = col("vector")
    width = col("vector_width")
    parsed_df = entries_df.withColumn("vector", typed_numbers(col("line_text")))
    with_width_df = parsed_df.withColumn(
        "vector_width", when(all_finite(vector), size(vector))
    )
    has_expected_width = width == len(model.feature_names)
    outcome = (
        when(has_expected_width, "scored")
        .when(~has_expected_width, "wrong_width")
        .otherwise("invalid")
    )
    scored_df = with_predictions(with_width_df, model, when(has_expected_width, vector))
    return scored_df.select(
        *entries_df.columns, outcome.alias("outcome"), width, *RESULT_COLUMNS
    )


def score_synthetic(
    spark: SparkSession, model: Scorer, num_rows: int, seed: int = SEED
) -> DataFrame:
    """Generate and score random ``features`` vectors to smoke-test a model without customer data."""
    samples = [randn(hash((seed, index))) for index in range(len(model.feature_names))]
    features = array(
        *[
            greatest(SYNTHETIC_MEAN + SYNTHETIC_STDDEV * sample, lit(0.0))
            for sample in samples
        ]
    )
    vectors_df = spark.range(num_rows).select(
        col("id").alias("row_no"), features.alias("features")
    )
    return with_predictions(vectors_df, model, col("features")).select(
        *vectors_df.columns, *RESULT_COLUMNS
    )


def rescore_predictions(log_df: DataFrame, model: Scorer) -> DataFrame:
    """Rescore and deduplicate logged predictions, flagging those whose risk tier would change."""
    logged_probability = col(PROBABILITY)
    with_tier_df = log_df.withColumn(
        "logged_tier",
        when(is_probability(logged_probability), risk_tier(logged_probability)),
    )
    # Deduplicate after scoring to avoid shuffling the feature columns.
    scored_df = with_predictions(with_tier_df, model).selectExpr(
        "prediction_id",
        "log_date",
        f"{PROBABILITY} as new_probability",
        "predicted_churn",
        "risk_tier as new_tier",
        "logged_tier",
    )
    return scored_df.distinct().withColumn(
        "tier_changed", col("new_tier") != col("logged_tier")
    )


def summarise_cohorts(scored_df: DataFrame, group_key: str) -> DataFrame:
    """Compute the row count, predicted churner count and average risk for each cohort."""
    return scored_df.groupBy(group_key).agg(
        count("*").alias("rows_scored"),
        F.sum("predicted_churn").alias("predicted_churners"),
        avg(PROBABILITY).alias("average_risk"),
    )
