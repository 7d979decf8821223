"""Batch jobs that score, validate and log stored prediction requests."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from holdfast.functions.vectors import align_features
from holdfast.operators import requests as calls
from holdfast.operators.metrics import REPORT_METRICS
from holdfast.operators.scoring import Scorer
from holdfast.schema import FEATURES
from holdfast.session import run_concurrently, materialize
from holdfast.sources.folders import (
    DatePartitionedTable,
    repartition_for_write,
    partition_overwrite_writer,
)
from holdfast.sources.versioned import VersionedTable


def answer_requests(requests: DataFrame, model: Scorer, output_path: str) -> DataFrame:
    """Write one JSON response per gateway request, partitioned by date received, and return per-vector results."""
    results = materialize(
        calls.score_gateway_requests(
            calls.dispatch_requests(requests, len(model.feature_names)), model
        )
    )
    responses = repartition_for_write(
        calls.build_gateway_responses(results, model), ["log_date"]
    )
    partition_overwrite_writer(responses, "log_date").json(f"{output_path}/responses")
    return results.drop("log_date", "error")


def answer_typed_requests(
    requests: DataFrame,
    model: Scorer,
    metrics: Mapping[str, float | None],
    output_path: str,
) -> DataFrame:
    """Write one JSON response per typed API request, partitioned by date received, and return per-vector results.

    Fails before reading any requests if the feature names or ``metrics`` for the health check response are missing.
    """
    if (
        not model.feature_names
        or metrics.get("accuracy") is None
        or REPORT_METRICS.keys() - metrics.keys()
    ):
        raise LookupError(
            "the typed interface needs the model's feature names and its seven metrics"
        )
    results = materialize(
        calls.score_typed_requests(
            calls.validate_typed_requests(requests, len(model.feature_names)),
            model,
            metrics,
        )
    )
    responses = repartition_for_write(
        calls.build_typed_responses(results), ["log_date"]
    )
    partition_overwrite_writer(responses, "log_date").json(f"{output_path}/responses")
    return results.drop("log_date")


def validate_requests(requests: DataFrame, output_path: str) -> DataFrame:
    """Upsert accepted prediction requests with their parsed vectors, and quarantine rejected requests."""
    validated = materialize(calls.validate_typed_requests(requests))
    accepted = validated.filter((col("status_code") == calls.OK) & isnotnull("vectors"))
    output_df = accepted.select("request_id", "received_at", "route", "vectors")
    run_concurrently(
        requests.sparkSession,
        lambda: VersionedTable(
            requests.sparkSession, f"{output_path}/accepted", ["request_id"]
        ).upsert(output_df),
        lambda: _quarantine(validated, output_path),
    )
    return validated.select(
        "request_id", "route", "status_code", "vector_count", "bad_vectors"
    )


def build_daily_log(requests: DataFrame, output_path: str) -> DataFrame:
    """Write accepted vectors to the date-partitioned log used for drift monitoring, and return the log.

    Only partitions for the dates on which ``requests`` were received are overwritten.
    """
    dispatched = materialize(calls.dispatch_requests(requests))
    feature_exprs = [
        f"features[{index}] as {name}" for index, name in enumerate(FEATURES)
    ]
    instances = calls.explode_instances(dispatched).selectExpr(
        "request_id", "instance_no", "log_date", *feature_exprs
    )
    daily_log = DatePartitionedTable(requests.sparkSession, f"{output_path}/log")
    run_concurrently(
        requests.sparkSession,
        lambda: daily_log.replace_days(instances),
        lambda: _quarantine(dispatched, output_path),
    )
    log_df = daily_log.read(dict(instances.dtypes))
    return log_df.select(
        "request_id",
        "instance_no",
        "log_date",
        align_features(FEATURES).alias("features"),
    )


def _quarantine(validated: DataFrame, output_path: str) -> None:
    VersionedTable(
        validated.sparkSession, f"{output_path}/refused", ["request_id"]
    ).upsert(calls.get_rejected_requests(validated))
