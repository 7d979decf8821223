"""Parse, validate and score stored inference requests, and build their responses.

There are two APIs. The gateway dispatches on HTTP method and payload only. The typed API dispatches
on route, and distinguishes malformed requests from well-formed ones that the model cannot score.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from holdfast.functions.documents import (
    json_array_elements,
    json_numbers,
    json_object_as_map,
    parse_json,
)
from holdfast.functions.vectors import all_finite
from holdfast.operators.metrics import REPORT_METRICS
from holdfast.operators.scoring import Scorer, with_predictions
from holdfast.schema import FEATURES, PROBABILITY
from holdfast.session import allow_duplicate_json_keys

OK = 200
BAD_REQUEST = 400
NOT_FOUND = 404
WRONG_METHOD = 405
MALFORMED = 422
FAILED = 500

# Routes of the typed API, mapped to their allowed HTTP method.
ROUTES = {
    "/health": "GET",
    "/features": "GET",
    "/predict": "POST",
    "/predict/batch": "POST",
}

_TYPED_ERROR_MESSAGES = {
    BAD_REQUEST: "expected one or more vectors of the model's width",
    NOT_FOUND: "there is no such route",
    WRONG_METHOD: "the route does not take this method",
    MALFORMED: "the payload does not hold the numbers that the route asks for",
}

PREDICTION_COLUMNS = ("predicted_churn", PROBABILITY, "decision_label")
_OUTCOME_COLUMNS = ("log_date", "request_kind", "status_code", "error")


def dispatch_requests(
    requests_df: DataFrame, num_features: int = len(FEATURES)
) -> DataFrame:
    """Deduplicate gateway requests and add ``request_kind``, ``status_code``, ``error`` and ``vectors``.

    ``vectors`` is null except for valid prediction requests. ``log_date`` is the date the request
    was received, even for late-arriving records.
    """
    body = col("body")
    kind = col("request_kind")
    vectors = col("vectors")
    request_kind = (
        when(isnotnull("payload") & isnull("document"), "error")
        .when(col("http_method") == "GET", "health")
        .when(body.isNull(), "error")
        .when(body["action"].try_cast("string") == "health", "health")
        .when(map_contains_key(body, "features"), "single")
        .when(map_contains_key(body, "instances"), "batch")
        .otherwise("unknown")
    )
    parsed_df = _deduplicate_and_parse(requests_df).withColumn(
        "request_kind", request_kind
    )
    parsed_df = parsed_df.withColumn(
        "vectors", _parse_vectors(single=kind == "single", batch=kind == "batch")
    )

    is_valid = (size(vectors) > 0) & forall(
        vectors, lambda vector: all_finite(vector) & (size(vector) == num_features)
    )
    error = (
        when((kind == "health") | is_valid, None)
        .when(kind == "error", "the payload is not a JSON object")
        .when(kind == "unknown", "the payload has neither features nor instances")
        .otherwise(f"expected one or more vectors of {num_features} finite numbers")
    )
    succeeded = isnull("error")
    return parsed_df.withColumn("error", error).select(
        *requests_df.columns,
        col("received_at").cast("date").alias("log_date"),
        kind,
        when(succeeded, OK)
        .when(kind == "unknown", BAD_REQUEST)
        .otherwise(FAILED)
        .alias("status_code"),
        "error",
        when(succeeded, vectors).alias("vectors"),
    )


def validate_typed_requests(
    requests_df: DataFrame, num_features: int = len(FEATURES)
) -> DataFrame:
    """Deduplicate and validate typed API requests, adding ``status_code``.

    Well-formed prediction requests also get ``vectors``, ``vector_count`` and ``bad_vectors``.
    """
    route, vectors = col("route"), col("vectors")
    allowed_method = coalesce(
        *[when(route == path, method) for path, method in ROUTES.items()]
    )
    is_post = col("http_method") == "POST"
    parsed_vectors = _parse_vectors(
        single=is_post & (route == "/predict"),
        batch=is_post & (route == "/predict/batch"),
    )
    parsed_df = (
        _deduplicate_and_parse(requests_df)
        .withColumn("vectors", parsed_vectors)
        .withColumn("vectors", when(forall(vectors, isnotnull), vectors))
        .withColumn("vector_count", array_size(vectors))
        .withColumn(
            "bad_vectors",
            array_size(F.filter(vectors, lambda vector: size(vector) != num_features)),
        )
    )
    status = (
        when(allowed_method.isNull(), NOT_FOUND)
        .when(~allowed_method.eqNullSafe(col("http_method")), WRONG_METHOD)
        .when(~is_post, OK)
        .when(vectors.isNull(), MALFORMED)
        .when((col("vector_count") == 0) | (col("bad_vectors") > 0), BAD_REQUEST)
        .otherwise(OK)
    )
    return parsed_df.select(
        *requests_df.columns,
        status.alias("status_code"),
        "vector_count",
        "bad_vectors",
        vectors,
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return failed requests with their status code and payload, for quarantine."""
    return validated_df.filter(col("status_code") != OK).drop("vectors")


def explode_instances(dispatched_df: DataFrame) -> DataFrame:
    """Explode accepted requests into one row per feature vector, numbered from 1."""
    exploded_df = dispatched_df.select(
        "request_id", "log_date", posexplode("vectors").alias("index", "features")
    )
    return exploded_df.selectExpr(
        "request_id", "index + 1 as instance_no", "log_date", "features"
    )


def score_gateway_requests(dispatched_df: DataFrame, model: Scorer) -> DataFrame:
    """Return one scored row per vector. Requests without vectors get one row with ``instance_no`` 0."""
    exploded_df = dispatched_df.select(
        "request_id",
        *_OUTCOME_COLUMNS,
        posexplode_outer("vectors").alias("index", "vector"),
    )
    scored_df = with_predictions(exploded_df, model, col("vector"))
    return scored_df.selectExpr(
        "request_id",
        "coalesce(index + 1, 0) as instance_no",
        *_OUTCOME_COLUMNS,
        *PREDICTION_COLUMNS,
    )


def build_gateway_responses(scored_df: DataFrame, model: Scorer) -> DataFrame:
    """Build the response ``body`` for each gateway request. Fields that do not apply are null.

    Collecting a request's predictions into one row is safe because they came from a single input row.
    """
    prediction = expr(
        f"struct(predicted_churn as churn, {PROBABILITY}, decision_label as label)"
    )
    sorted_instances = sort_array(
        collect_list(struct("instance_no", prediction.alias("prediction")))
    )
    requests_df = scored_df.groupBy("request_id", *_OUTCOME_COLUMNS).agg(
        sorted_instances["prediction"].alias("predictions")
    )

    def build_fields(kind: str, **fields: Any) -> list[Column]:
        condition = (col("request_kind") == kind) & isnull("error")
        return [
            when(condition, lit(value)).alias(name) for name, value in fields.items()
        ]

    first = col("predictions")[0]
    body = struct(
        *build_fields(
            "health",
            status="ok",
            model_loaded=True,
            feature_names=list(model.feature_names),
        ),
        *build_fields(
            "single",
            churn=first.churn,
            churn_probability=first[PROBABILITY],
            label=first.label,
        ),
        *build_fields("batch", predictions=col("predictions")),
        "error",
    )
    return requests_df.select(
        "request_id", "log_date", "status_code", body.alias("body")
    )


def score_typed_requests(
    validated_df: DataFrame, model: Scorer, metrics: Mapping[str, float | None]
) -> DataFrame:
    """Score the output of ``validate_typed_requests``, returning one row per scored vector.

    Every other request gets one row with ``instance_no`` 0. ``/features`` rows include the feature names,
    and ``/health`` rows the model status and metrics. Fields that do not apply are null.
    """
    is_accepted = col("status_code") == OK
    exploded_df = validated_df.select(
        "request_id",
        col("received_at").cast("date").alias("log_date"),
        "route",
        "status_code",
        posexplode_outer(when(is_accepted, col("vectors"))).alias("index", "vector"),
    )

    def when_route(route: str, value: Any) -> Column:
        return when(is_accepted & (col("route") == route), lit(value))

    return with_predictions(exploded_df, model, col("vector")).select(
        "request_id",
        expr("coalesce(index + 1, 0) as instance_no"),
        "log_date",
        "route",
        "status_code",
        "predicted_churn",
        PROBABILITY,
        when_route("/predict", col("decision_label")).alias("decision_label"),
        when_route("/features", list(model.feature_names)).alias("feature_names"),
        when_route("/health", True).alias("model_loaded"),
        *[
            when_route("/health", metrics[name]).cast("double").alias(column)
            for name, column in REPORT_METRICS.items()
        ],
    )


def build_typed_responses(scored_df: DataFrame) -> DataFrame:
    """Build each response ``body`` from the output of ``score_typed_requests``, with predictions in input order."""
    prediction = expr(
        f"struct(predicted_churn as churn, {PROBABILITY}, decision_label as label)"
    )
    sorted_instances = sort_array(
        collect_list(struct("instance_no", prediction.alias("prediction")))
    )
    request_columns = [
        name
        for name in scored_df.columns
        if name not in ("instance_no", *PREDICTION_COLUMNS)
    ]
    requests_df = scored_df.groupBy(*request_columns).agg(
        sorted_instances["prediction"].alias("predictions")
    )
    status = col("status_code")
    route = col("route")
    is_healthy = col("model_loaded")
    single_prediction = when(route == "/predict", col("predictions")[0])
    metrics = struct(
        *[col(column).alias(name) for name, column in REPORT_METRICS.items()]
    )
    body = struct(
        when(is_healthy, "ok").alias("status"),
        is_healthy,
        when(is_healthy, metrics).alias("metrics"),
        "feature_names",
        *[
            single_prediction[name].alias(name)
            for name in ("churn", PROBABILITY, "label")
        ],
        when((status == OK) & (route == "/predict/batch"), col("predictions")).alias(
            "predictions"
        ),
        coalesce(
            *[
                when(status == code, message)
                for code, message in _TYPED_ERROR_MESSAGES.items()
            ]
        ).alias("error"),
    )
    return requests_df.select("request_id", "log_date", status, body.alias("body"))


def _deduplicate_and_parse(requests_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests and parse payloads into ``document`` (any JSON value) and ``body`` (objects only)."""
    allow_duplicate_json_keys(requests_df.sparkSession)
    document = parse_json(col("payload"))
    return (
        requests_df.distinct()
        .withColumn("document", document)
        .withColumn("body", json_object_as_map(col("document")))
    )


def _parse_vectors(single: Column, batch: Column) -> Column:
    """Parse the feature vectors in the request body. A vector is null unless it is an array of numbers."""
    body = col("body")
    raw_vectors = when(single, array(body["features"])).when(
        batch, json_array_elements(body["instances"])
    )
    return transform(raw_vectors, json_numbers)
