"""Prediction log aggregations: customer risk, daily volumes and accuracy against ground-truth labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    lit,
    max_by,
    struct,
)

from holdfast.functions.periods import HOUR, period_start
from holdfast.functions.risk import (
    decision_label,
    is_probability,
    predicted_churn,
    retention_actions,
    risk_tier,
)
from holdfast.functions.text import strict_label
from holdfast.operators.joins import Lookup
from holdfast.schema import FEATURES, LABEL, PROBABILITY

ROLLUP_TOTAL_LABEL = "ALL"
UNKNOWN_MODEL = "unknown"


def get_current_risk(log_df: DataFrame) -> DataFrame:
    """Return each customer's latest valid prediction and peak probability. Supports streaming input.

    Uses an aggregation rather than a window so that skewed keys are partially aggregated before the shuffle.
    """
    probability = col(PROBABILITY)
    latest = F.max(struct("scored_at", "prediction_id", "served_model", probability))
    return (
        log_df.filter(isnotnull("customer_id") & is_probability(probability))
        .groupBy("customer_id")
        .agg(latest.alias("latest"), F.max(probability).alias("peak_probability"))
        .select(
            "customer_id",
            "latest.prediction_id",
            "latest.scored_at",
            "latest.served_model",
            f"latest.{PROBABILITY}",
            risk_tier(col(f"latest.{PROBABILITY}")).alias("risk_tier"),
            "peak_probability",
        )
    )


def get_retention_actions(log_df: DataFrame) -> DataFrame:
    """Return each customer's latest risk and the two retention actions for their tier."""
    actions = retention_actions(col("risk_tier"))
    return get_current_risk(log_df).select(
        "customer_id",
        "prediction_id",
        "scored_at",
        PROBABILITY,
        decision_label(col(PROBABILITY)).alias("decision_label"),
        "risk_tier",
        actions[0].alias("first_action"),
        actions[1].alias("second_action"),
    )


def compute_tier_rollup(log_df: DataFrame) -> DataFrame:
    """Roll up prediction, customer and churner counts and average risk by day and tier, by day, and overall."""
    probability = col(PROBABILITY)
    predictions_df = log_df.filter(is_probability(probability)).select(
        "prediction_id", "log_date", "customer_id", probability
    )
    # An all-null row, ignored by every measure, ensures a grand total even when there are no valid predictions.
    placeholder_df = log_df.sparkSession.range(1, numPartitions=1).select()
    padded_df = predictions_df.distinct().unionByName(
        placeholder_df, allowMissingColumns=True
    )
    tiered_df = padded_df.withColumn("tier", risk_tier(probability))
    measures = {
        "rows_scored": count(probability),
        "customer_count": count_distinct("customer_id"),
        "predicted_churners": count_if(predicted_churn(probability) == 1),
        "average_risk": avg(probability),
    }
    rollup_df = tiered_df.rollup("log_date", "tier").agg(
        grouping("log_date").alias("overall"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    return rollup_df.filter("rows_scored > 0 or overall = 1").select(
        coalesce(col("log_date").cast("string"), lit(ROLLUP_TOTAL_LABEL)).alias(
            "log_day"
        ),
        coalesce("tier", lit(ROLLUP_TOTAL_LABEL)).alias("risk_tier"),
        *measures,
    )


def build_label_lookup(export_df: DataFrame) -> Lookup:
    """Build a lookup of each customer's label from their latest record in the export."""
    latest_label = max_by(strict_label(col(LABEL)), "row_id").alias(LABEL)
    return Lookup(
        export_df.filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(latest_label),
        ["customer_id"],
    )


def label_predictions(log_df: DataFrame, label_lookup: Lookup) -> DataFrame:
    """Deduplicate valid predictions and join them to customer labels, dropping unknown customers."""
    valid_df = log_df.filter(is_probability(col(PROBABILITY))).select(
        "prediction_id",
        "customer_id",
        "log_date",
        "scored_at",
        coalesce("served_model", lit(UNKNOWN_MODEL)).alias("served_model"),
        PROBABILITY,
    )
    return label_lookup.attach(valid_df.distinct(), "inner", keys=valid_df).drop(
        "customer_id"
    )


def build_training_rows(log_df: DataFrame, label_lookup: Lookup) -> DataFrame:
    """Build a processed training table from each known customer's latest logged features and label.

    Keeping one row per customer prevents high-volume accounts from dominating or leaking across splits.
    """
    feature_row = struct(col("prediction_id").alias("row_id"), *FEATURES)
    latest = max_by(feature_row, struct("scored_at", "prediction_id"))
    customers_df = log_df.groupBy("customer_id").agg(latest.alias("latest"))
    return label_lookup.attach(customers_df, "inner").select("latest.*", LABEL)


def compute_accuracy_by(labelled_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``labelled_rows``, ``correct_rows`` and ``accuracy`` for each group."""
    correct_count = count_if(predicted_churn(col(PROBABILITY)) == col(LABEL))
    counts_df = labelled_df.groupBy(*group_keys).agg(
        count("*").alias("labelled_rows"), correct_count.alias("correct_rows")
    )
    return counts_df.withColumn("accuracy", col("correct_rows") / col("labelled_rows"))


def compute_hourly_accuracy(
    labelled_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute hourly accuracy by event time (``scored_at``), regardless of when predictions were logged."""
    return compute_accuracy_by(
        labelled_df.withColumn("hour_start", period_start(col("scored_at"), HOUR)),
        [*group_keys, "hour_start"],
    )
