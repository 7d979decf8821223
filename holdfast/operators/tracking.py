"""Parse experiment tracking files: evaluation reports, stdout logs, metric histories and parameters."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bitwise_not,
    bool_or,
    col,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
    when,
)

from holdfast.functions.documents import (
    json_integer,
    json_number,
    json_value,
    json_object_as_map,
    parse_json,
)
from holdfast.functions.numbers import parse_number
from holdfast.functions.text import strip
from holdfast.operators.metrics import PROMOTION_GATE_THRESHOLD
from holdfast.operators.ordered import with_rank
from holdfast.session import allow_duplicate_json_keys

# Paths relative to a run's directory.
PARAMS = "params/"
METRICS = "metrics/"
ARTIFACTS = "artifacts/"
REPORT_FILE = "artifacts/evaluation.json"
FEATURES_FILE = "artifacts/feature_names.json"
MODEL_FILE = "artifacts/model.hex"
MODEL_LOCATION_FILE = "artifacts/model_location.json"
LOG_FILE = "logs/stdout.txt"

HEADLINE_PARAMS = ("n_estimators", "max_depth", "learning_rate", "subsample")
HEADLINE_METRICS = ("accuracy", "roc_auc", "f1_score")
STDOUT_METRICS = ("accuracy", "roc_auc")


def apply_promotion_gate(
    run_files_df: DataFrame, threshold: float = PROMOTION_GATE_THRESHOLD
) -> DataFrame:
    """Return each report's accuracy, dataset size and ``gate_result`` (promoted, rejected or unreadable)."""
    report = col("report")
    accuracy = col("accuracy")
    metrics_df = _parse_reports(run_files_df).select(
        "run_id",
        json_number(json_value(report, "$.metrics.accuracy.value")).alias("accuracy"),
        json_integer(json_value(report, "$.dataset_size")).alias("dataset_size"),
    )
    gate_result = (
        when(accuracy.isNull(), "unreadable")
        .when(accuracy >= threshold, "promoted")
        .otherwise("rejected")
    )
    return metrics_df.withColumn("gate_result", gate_result)


def extract_report_metrics(run_files_df: DataFrame) -> DataFrame:
    """Return one row per numeric metric in each evaluation report."""
    entries_df = _parse_reports(run_files_df).select(
        "run_id",
        explode(json_object_as_map(col("report"), "$.metrics")).alias(
            "metric_key", "entry"
        ),
    )
    metrics_df = entries_df.withColumn(
        "metric_value", json_number(json_value(col("entry"), "$.value"))
    )
    return metrics_df.filter(isnotnull("metric_value")).drop("entry")


def extract_stdout_metrics(
    run_files_df: DataFrame, metric_names: Sequence[str] = STDOUT_METRICS
) -> DataFrame:
    """Extract the first ``name: number`` match for each metric from each log line.

    ``at_line_start`` distinguishes the metric itself from a longer name with the same suffix.
    """
    line = col("line")
    match_structs = [
        struct(
            lit(name).alias("metric_key"),
            regexp_extract(line, f"{re.escape(name)}: ([0-9.]+)", 1).alias(
                "matched_text"
            ),
            line.rlike(rf"\A{re.escape(name)}: [0-9.]").alias("at_line_start"),
        )
        for name in metric_names
    ]
    lines_df = _explode_lines(run_files_df.filter(col("file_path") == LOG_FILE))
    matches_df = lines_df.select(
        "run_id", "line_no", inline(array(*match_structs))
    ).filter(col("matched_text") != "")
    value = parse_number(col("matched_text")).alias("metric_value")
    return matches_df.select(
        "run_id", "line_no", "metric_key", "matched_text", value, "at_line_start"
    )


def parse_metric_lines(run_files_df: DataFrame) -> DataFrame:
    """Parse each non-blank line of the metric files into a ``point``, which is null for malformed lines."""
    lines_df = _explode_lines(run_files_df.filter(col("file_path").startswith(METRICS)))
    lines_df = lines_df.filter(strip(col("line")) != "").withColumn(
        "fields", _fields(col("line"))
    )
    metric_key = substr("file_path", lit(len(METRICS) + 1)).alias("metric_key")
    return lines_df.select(
        "run_id",
        metric_key,
        "line_no",
        "line",
        _parse_metric_point(col("fields")).alias("point"),
    )


def metric_history(lines_df: DataFrame) -> DataFrame:
    """Deduplicate the points from ``parse_metric_lines`` and count how many times each was written."""
    points_df = lines_df.filter(isnotnull("point")).select(
        "run_id",
        "metric_key",
        "point.logged_ms",
        "point.metric_step",
        "point.metric_value",
    )
    return points_df.groupBy(*points_df.columns).agg(
        count("*").cast("int").alias("times_written")
    )


def summarise_runs(
    run_files_df: DataFrame,
    params: Sequence[str] = HEADLINE_PARAMS,
    metrics: Sequence[str] = HEADLINE_METRICS,
) -> DataFrame:
    """Return one row per run with its parameters, latest metric values and whether its model files exist."""
    path = col("file_path")
    param_paths = [PARAMS + name for name in params]
    metric_paths = [METRICS + name for name in metrics]
    points = transform(
        transform(split("file_text", "\n"), _fields), _parse_metric_point
    )
    model_paths = [MODEL_FILE, MODEL_LOCATION_FILE]
    values_df = run_files_df.filter(
        path.isin(*param_paths, *metric_paths, *model_paths, FEATURES_FILE)
    ).select(
        "run_id",
        path,
        when(path.startswith(PARAMS), col("file_text")).alias("setting"),
        when(path.startswith(METRICS), array_max(points)["metric_value"]).alias(
            "latest"
        ),
    )
    return values_df.groupBy("run_id").agg(
        *[
            F.max(when(path == PARAMS + name, col("setting"))).alias(name)
            for name in params
        ],
        *[
            F.max(when(path == METRICS + name, col("latest"))).alias(name)
            for name in metrics
        ],
        (bool_or(path.isin(model_paths)) & bool_or(path == FEATURES_FILE)).alias(
            "model_loaded"
        ),
    )


def compare_runs(runs_df: DataFrame, run_files_df: DataFrame) -> DataFrame:
    """Return active runs with their parameters and metrics, ranked newest first within each experiment."""
    ranked_df = with_rank(
        get_active_runs_with_age(runs_df),
        ["experiment_name"],
        ["age", "run_id"],
        "newer_runs",
    )
    return ranked_df.join(summarise_runs(run_files_df), "run_id", "left").selectExpr(
        "run_id",
        "experiment_name",
        "int(newer_runs + 1) as recency_no",
        "end_ms - start_ms as duration_ms",
        *HEADLINE_PARAMS,
        *HEADLINE_METRICS,
    )


def get_active_runs_with_age(runs_df: DataFrame) -> DataFrame:
    """Return non-deleted runs with an ``age`` sort key that puts the most recently started first."""
    return runs_df.filter(col("lifecycle_stage") == "active").withColumn(
        "age", bitwise_not("start_ms")
    )


def _parse_reports(run_files_df: DataFrame) -> DataFrame:
    allow_duplicate_json_keys(run_files_df.sparkSession)
    report = parse_json(col("file_text"))
    return run_files_df.filter(col("file_path") == REPORT_FILE).select(
        "run_id", report.alias("report")
    )


def _explode_lines(run_files_df: DataFrame) -> DataFrame:
    lines_df = run_files_df.select(
        "run_id",
        "file_path",
        posexplode(split("file_text", "\n")).alias("index", "line"),
    )
    return lines_df.withColumn("line_no", col("index") + 1)


def _fields(line: Column) -> Column:
    return split(strip(line), " ", 4)


def _parse_metric_point(fields: Column) -> Column:
    """Parse the timestamp, value and step fields into a struct that sorts by step, then timestamp, then value."""
    timestamp = get(fields, 0)
    value = parse_number(get(fields, 1))
    step = get(fields, 2)
    integer_pattern = r"\A[0-9]{1,18}\z"
    point = struct(
        step.try_cast("bigint").alias("metric_step"),
        timestamp.try_cast("bigint").alias("logged_ms"),
        value.alias("metric_value"),
    )
    return when(
        timestamp.rlike(integer_pattern)
        & step.rlike(integer_pattern)
        & value.isNotNull(),
        point,
    )
