"""Business rules that map a churn probability to a prediction, risk tier and retention actions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from holdfast.functions.numbers import round_for_report
from holdfast.schema import PROBABILITY

# Churn is predicted strictly above the decision threshold; risk tier lower bounds are inclusive.
DECISION_THRESHOLD = 0.5
HIGH_RISK = 0.7
MEDIUM_RISK = 0.35

# Primary and secondary retention actions for each risk tier.
RETENTION_ACTIONS = {
    "HIGH": ("retention_offer", "escalate_within_24h"),
    "MEDIUM": ("support_outreach", "annual_contract_offer"),
    "LOW": ("monitor_sentiment", "loyalty_stream"),
}


def is_probability(value: Column) -> Column:
    """Return whether the value is in [0, 1], which excludes NaN."""
    return value.between(0.0, 1.0)


def predicted_churn(probability: Column) -> Column:
    """Return 1 if the probability exceeds the decision threshold, 0 if not, or null for null input."""
    return (probability > DECISION_THRESHOLD).cast("int")


def decision_label(probability: Column) -> Column:
    """Return the prediction as a human-readable label."""
    will_churn = probability > DECISION_THRESHOLD
    return when(will_churn, "Will Churn").when(~will_churn, "Will Stay")


def risk_tier(probability: Column) -> Column:
    """Map a probability to HIGH, MEDIUM or LOW. Return null for null input."""
    return (
        when(probability >= HIGH_RISK, "HIGH")
        .when(probability >= MEDIUM_RISK, "MEDIUM")
        .when(probability.isNotNull(), "LOW")
    )


def retention_actions(tier: Column) -> Column:
    """Return the risk tier's two retention actions as an array."""
    return coalesce(
        *[
            when(tier == name, lit(list(actions)))
            for name, actions in RETENTION_ACTIONS.items()
        ]
    )


def prediction_columns(probability: Column) -> dict[str, Column]:
    """Return the prediction output columns, keyed by name.

    The churn decision uses the exact probability. The risk tier uses the rounded probability so that
    it is always consistent with the reported value.
    """
    rounded_probability = round_for_report(probability)
    return {
        "predicted_churn": predicted_churn(probability),
        PROBABILITY: rounded_probability,
        "risk_tier": risk_tier(rounded_probability),
        "decision_label": decision_label(probability),
    }
