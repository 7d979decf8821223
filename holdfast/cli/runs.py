"""Commands for experiment tracking and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import evaluation, registration
from holdfast.operators import tracking
from holdfast.operators.metrics import PROMOTION_GATE_THRESHOLD
from holdfast.operators.registry import (
    DECISIONS_SCHEMA,
    audit_versions,
    get_model_health,
)
from holdfast.sources.stores import Registry, RunStore
from holdfast.sources.tables import read_declared_input, read_input
from holdfast.sources.text_files import read_text_files


def import_runs(
    spark: SparkSession, folders: str, run_store: str, from_table: bool = False
) -> DataFrame:
    """Import runs from a file store with one directory per experiment and run.

    With --from-table, --folders points to a table of file paths and contents instead.
    """
    return registration.import_runs(
        _read_store_files(spark, folders, from_table), run_store
    )


def import_registry(
    spark: SparkSession,
    folders: str,
    registry: str,
    output: str,
    from_table: bool = False,
) -> DataFrame:
    """Import model versions from a file store, preserving version numbers. Write rejected versions to --output."""
    return registration.import_versions(
        _read_store_files(spark, folders, from_table), Registry(spark, registry), output
    )


def compare_runs(spark: SparkSession, run_store: str) -> DataFrame:
    """Show the parameters and latest metrics of the most recent runs."""
    store = RunStore(spark, run_store)
    return tracking.compare_runs(store.runs.read(), store.files.read()).orderBy(
        "recency_no", "experiment_name"
    )


def evaluate_runs(
    spark: SparkSession, scores: str, run_store: str, reports: str
) -> DataFrame:
    """Write a report for each run in a table of test scores, log its metrics and apply the training gate."""
    runs_df = RunStore(spark, run_store).runs.read()
    return evaluation.evaluate_runs(
        read_declared_input(spark, scores, "holdout_scores"),
        runs_df,
        reports,
        run_store,
    )


def load_metric_history(spark: SparkSession, run_store: str) -> DataFrame:
    """Merge the runs' metric files into the history table."""
    return registration.load_metric_history(
        RunStore(spark, run_store).files.read(), run_store
    )


def publish(
    spark: SparkSession,
    run_store: str,
    releases: str,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Copy artifacts of runs that pass the promotion gate to versioned directories and update the latest pointers."""
    store = RunStore(spark, run_store)
    return registration.publish_artifacts(
        store.runs.read(), store.files.read(), releases, threshold
    )


def register_latest(spark: SparkSession, run_store: str, registry: str) -> DataFrame:
    """Register each experiment's latest run as the next model version."""
    runs_df = RunStore(spark, run_store).runs.read()
    return registration.register_latest(runs_df, Registry(spark, registry)).filter(
        "is_new"
    )


def register_promoted(
    spark: SparkSession,
    run_store: str,
    registry: str,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Register all unregistered runs that passed the promotion gate, pending manual approval."""
    store = RunStore(spark, run_store)
    return registration.register_promoted(
        store.runs.read(), store.files.read(), Registry(spark, registry), threshold
    )


def decide_versions(
    spark: SparkSession,
    run_store: str,
    registry: str,
    output: str,
    decisions: str | None = None,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Approve or reject pending model versions and show those that were decided or are due for deployment.

    --decisions is a table or CSV file with model_name, version_no and decision (approve or reject). These manual
    decisions take precedence over the audit; any that cannot be applied are written to --output.
    """
    store = RunStore(spark, run_store)
    model_registry = Registry(spark, registry)
    manual_decisions_df = (
        read_input(spark, decisions, DECISIONS_SCHEMA) if decisions else None
    )
    versions_df = registration.decide_pending(
        store.runs.read(),
        store.files.read(),
        model_registry,
        output,
        manual_decisions_df,
        threshold,
    )
    return versions_df.filter("decided or to_deploy")


def check_models(spark: SparkSession, run_store: str, registry: str) -> DataFrame:
    """Show each model's latest version, whether its artifacts exist, and its logged metrics."""
    return get_model_health(
        Registry(spark, registry).versions(), RunStore(spark, run_store).files.read()
    )


def audit_registry(
    spark: SparkSession,
    run_store: str,
    registry: str,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Show the model versions that were registered without passing the promotion gate."""
    store = RunStore(spark, run_store)
    versions_df = Registry(spark, registry).versions()
    return audit_versions(
        versions_df, store.runs.read(), store.files.read(), threshold
    ).filter("finding != 'ok'")


def _read_store_files(spark: SparkSession, path: str, from_table: bool) -> DataFrame:
    return (
        read_declared_input(spark, path, "store_files")
        if from_table
        else read_text_files(spark, path)
    )


COMMANDS = (
    import_runs,
    import_registry,
    compare_runs,
    evaluate_runs,
    load_metric_history,
    publish,
    register_latest,
    register_promoted,
    decide_versions,
    check_models,
    audit_registry,
)
