"""Model feature definitions and table schemas, which map column names to SQL types."""

import re
from collections.abc import Iterable, Mapping

TableSchema = Mapping[str, str]

LABEL = "churn"
PROBABILITY = "churn_probability"

# Default model features, in vector order. Jobs that read an export use the export's columns instead.
FEATURES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
)
CONTINUOUS_FEATURES = ("tenure", "monthly_charges", "total_charges")
NUMERIC_FEATURES = ("senior_citizen", *CONTINUOUS_FEATURES)
CATEGORICAL_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)
DISCRETE_FEATURES = tuple(name for name in FEATURES if name not in CONTINUOUS_FEATURES)
BINARY_FEATURES = (
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "phone_service",
    "paperless_billing",
)

SERIES_KEYS = ("metric_namespace", "metric_name", "dimension")

TABLES: dict[str, TableSchema] = {
    "subscribers": {
        "row_id": "bigint",
        "customer_id": "string",
        **dict.fromkeys(FEATURES, "string"),
        "senior_citizen": "int",
        "tenure": "int",
        "monthly_charges": "double",
        LABEL: "string",
    },
    "training_features": {
        "row_id": "bigint",
        **dict.fromkeys(FEATURES, "int"),
        "monthly_charges": "double",
        "total_charges": "double",
        LABEL: "int",
    },
    "cohort_rows": {
        "upload_id": "bigint",
        "row_no": "bigint",
        **dict.fromkeys(("customer_id", *FEATURES, LABEL, "agent_note"), "string"),
    },
    "vector_lines": {
        "submission_id": "bigint",
        "line_no": "bigint",
        "input_mode": "string",
        "line_text": "string",
    },
    "serving_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "http_method": "string",
        "route": "string",
        "payload": "string",
    },
    "prediction_log": {
        "prediction_id": "bigint",
        "log_date": "date",
        "scored_at": "timestamp_ntz",
        "customer_id": "string",
        "served_model": "string",
        **dict.fromkeys(FEATURES, "double"),
        PROBABILITY: "double",
    },
    "model_bundles": {
        "bundle_id": "bigint",
        "saved_at": "timestamp_ntz",
        "feature_names": "array<string>",
        "scaler_mean": "array<double>",
        "scaler_scale": "array<double>",
        "base_margin": "double",
        "nodes": (
            "array<struct<tree_no:int,node_no:int,feature_no:int,threshold:double,"
            "yes_node:int,no_node:int,leaf_value:double>>"
        ),
    },
    "holdout_scores": {
        "run_id": "string",
        "candidate_no": "int",
        "row_no": "bigint",
        LABEL: "int",
        PROBABILITY: "double",
    },
    "metric_points": {
        **dict.fromkeys(SERIES_KEYS, "string"),
        "measured_at": "timestamp_ntz",
        "ingested_at": "timestamp_ntz",
        "metric_value": "double",
    },
    "training_runs": {
        "run_id": "string",
        "experiment_name": "string",
        "run_name": "string",
        "start_ms": "bigint",
        "end_ms": "bigint",
        "run_status": "string",
        "lifecycle_stage": "string",
    },
    "run_files": {"run_id": "string", "file_path": "string", "file_text": "string"},
    "model_versions": {
        "model_name": "string",
        "version_no": "bigint",
        "run_id": "string",
        "created_ms": "bigint",
        "approval_status": "string",
    },
    "store_files": {"store_path": "string", "file_text": "string"},
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def get_feature_columns(columns: Iterable[str]) -> list[str]:
    """Return the feature columns of an export or processed table, preserving their order."""
    return [name for name in columns if name not in ("row_id", "customer_id", LABEL)]


def column_names(header: Iterable[str], schema_columns: Iterable[str]) -> list[str]:
    """Map header names to schema columns, ignoring case and separators, and sanitize unmatched names."""

    def normalize_name(name: str) -> str:
        return re.sub(r"[\W_]", "", name).lower()

    canonical_names = {normalize_name(name): name for name in schema_columns}
    return [
        canonical_names.get(normalize_name(name), re.sub(r"\W+", "_", name.strip()))
        for name in header
    ]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: TableSchema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in schema.items())


def require_columns(
    columns: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns that are missing from ``source``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")
