"""Evaluation reports for a single saved model or for the stored scores of multiple runs."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, lit

from holdfast.operators.metrics import (
    REPORT_METRICS,
    TRAINING_GATE_THRESHOLD,
    build_evaluation_report,
    report_to_json,
    filter_valid_scores,
)
from holdfast.schema import LABEL
from holdfast.session import run_concurrently, materialize
from holdfast.sources import files
from holdfast.sources.models import load_scorer
from holdfast.sources.stores import RunStore, now_ms
from holdfast.sources.tables import read_input
from holdfast.sources.text_files import write_text_files

REPORT_NAME = "evaluation.json"


def evaluate_model(
    spark: SparkSession, model_path: str, test_path: str, output_path: str
) -> DataFrame:
    """Score labelled rows on the model's features, write the report for the promotion gate, and print its metrics."""
    model = load_scorer(spark, model_path)
    feature_types = dict.fromkeys(model.feature_names, "double")
    test_df = read_input(
        spark, test_path, {**feature_types, LABEL: "int"}, optional=feature_types
    )
    report = materialize(build_evaluation_report(model.score(test_df)))
    report_dict = json.loads(report.select(report_to_json()).first()[0])
    files.write_json(spark, f"{output_path}/{REPORT_NAME}", report_dict)
    for name in REPORT_METRICS:
        print(f"{name}: {report_dict['metrics'][name]['value']}")
    return report


def evaluate_runs(
    scores: DataFrame, runs: DataFrame, reports_path: str, run_store_path: str
) -> DataFrame:
    """Write a report for each run's test scores, log any new metrics, and apply the training gate."""
    spark = scores.sparkSession
    reports = materialize(
        build_evaluation_report(
            filter_valid_scores(scores.filter("candidate_no = 0")), ["run_id"]
        )
    )
    report_files = reports.select(
        concat("run_id", lit(f"/{REPORT_NAME}")).alias("target_path"),
        report_to_json().alias("file_text"),
    )
    run_concurrently(
        spark,
        lambda: write_text_files(report_files, reports_path),
        lambda: _log_new_metrics(reports, RunStore(spark, run_store_path)),
    )
    return reports.join(
        runs.select("run_id", "experiment_name"), "run_id", "left"
    ).select(
        "run_id",
        "experiment_name",
        "dataset_size",
        *REPORT_METRICS.values(),
        (col("accuracy") >= TRAINING_GATE_THRESHOLD).alias("gate_passed"),
    )


def _log_new_metrics(reports: DataFrame, store: RunStore) -> None:
    metric_columns = [
        col(column).alias(name) for name, column in REPORT_METRICS.items()
    ]
    metrics = reports.unpivot(
        "run_id", metric_columns, "metric_key", "metric_value"
    ).filter(isnotnull("metric_value"))
    history = store.metric_history
    if history.exists:
        metrics = metrics.join(history.read(), metrics.columns, "left_anti")
    points = metrics.withColumns(
        {"logged_ms": lit(now_ms()), "metric_step": lit(0).cast("bigint")}
    )
    history.upsert(points.select(*history.key))
