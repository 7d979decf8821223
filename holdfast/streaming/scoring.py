"""Streaming jobs that score requests and raw customer rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.operators import requests as calls
from holdfast.operators.cleaning import Preparation
from holdfast.operators.scoring import Scorer, with_predictions
from holdfast.schema import PROBABILITY
from holdfast.session import run_concurrently, materialize
from holdfast.sources.folders import BatchPartitionedTable
from holdfast.streaming.ledger import DeduplicationStore
from holdfast.streaming.runner import run_stream

PREDICTIONS_SCHEMA = {
    "request_id": "bigint",
    "instance_no": "int",
    "predicted_churn": "int",
    PROBABILITY: "double",
    "decision_label": "string",
    "log_date": "date",
}
SCORED_ROWS_SCHEMA = {
    "upload_id": "bigint",
    "row_no": "bigint",
    "predicted_churn": "int",
    PROBABILITY: "double",
    "risk_tier": "string",
}


def score_requests(
    requests: DataFrame, model: Scorer, output_path: str, every: str | None = None
) -> DataFrame:
    """Score each incoming request exactly once, quarantine rejected requests, and return the predictions.

    A redelivered request is deduplicated against the partition for the day it was first received, so
    duplicates can arrive arbitrarily late without requiring unbounded streaming state.
    """
    spark = requests.sparkSession
    prediction_store = DeduplicationStore(
        spark, f"{output_path}/predictions", ["request_id", "instance_no"]
    )
    quarantine_store = DeduplicationStore(
        spark, f"{output_path}/refused", ["request_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dispatched_df = materialize(
            calls.dispatch_requests(batch_df, len(model.feature_names))
        )
        scored_df = with_predictions(
            calls.explode_instances(dispatched_df), model, col("features")
        ).select(*PREDICTIONS_SCHEMA)
        run_concurrently(
            spark,
            lambda: prediction_store.append_new(scored_df, batch_id),
            lambda: quarantine_store.append_new(
                calls.get_rejected_requests(dispatched_df), batch_id
            ),
        )

    run_stream(requests, process_batch, output_path, every)
    return prediction_store.read(PREDICTIONS_SCHEMA).drop("log_date")


def score_customer_rows(
    rows: DataFrame,
    model: Scorer,
    preparation: Preparation,
    output_path: str,
    every: str | None = None,
) -> DataFrame:
    """Score incoming raw rows using fixed preprocessing parameters, and return the scored table."""
    scored_table = BatchPartitionedTable(rows.sparkSession, f"{output_path}/scored")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prepared_df = preparation.for_scoring(
            batch_df, model.missing_number, model.feature_names
        )
        scored_table.append(
            with_predictions(prepared_df, model).select(*SCORED_ROWS_SCHEMA), batch_id
        )

    run_stream(rows, process_batch, output_path, every)
    return scored_table.read(SCORED_ROWS_SCHEMA)
