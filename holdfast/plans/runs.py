"""Queries for the run store and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import registration
from holdfast.operators import registry, tracking
from holdfast.session import new_scratch_path
from holdfast.sources.stores import Registry
from holdfast.sources.tables import read_table


def promotion_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each stored evaluation report against the model promotion gate."""
    return tracking.apply_promotion_gate(_read_run_files(spark, sf_dir))


def report_metric_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten all evaluation reports into rows of metric names and values."""
    return tracking.extract_report_metrics(_read_run_files(spark, sf_dir))


def metrics_from_job_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract accuracy and ROC-AUC values from job stdout logs."""
    return tracking.extract_stdout_metrics(_read_run_files(spark, sf_dir))


def load_run_metric_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the data points from all metric files, merge them into a history table and return them."""
    return registration.load_metric_history(
        _read_run_files(spark, sf_dir), new_scratch_path(spark, "runs")
    )


def run_comparison_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the parameters and latest metrics of all active runs, ranked newest first within each experiment."""
    return tracking.compare_runs(_runs(spark, sf_dir), _read_run_files(spark, sf_dir))


def publish_model_artifacts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the artifacts of all promoted runs and return each artifact's target path."""
    output_dir = new_scratch_path(spark, "published")
    return registration.publish_artifacts(
        _runs(spark, sf_dir), _read_run_files(spark, sf_dir), output_dir
    )


def latest_model_pointers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the promoted run that each experiment's latest pointer should reference, without publishing anything."""
    promoted_df = registry.get_promoted_runs(
        _runs(spark, sf_dir), _read_run_files(spark, sf_dir)
    )
    return registry.get_latest_releases(registry.with_release_paths(promoted_df))


def register_latest_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register each experiment's latest run as a model version and return the updated registry."""
    return registration.register_latest(
        _runs(spark, sf_dir), _create_scratch_registry(spark, sf_dir)
    )


def register_promoted_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register any unregistered runs that passed the promotion gate and return the new versions."""
    return registration.register_promoted(
        _runs(spark, sf_dir),
        _read_run_files(spark, sf_dir),
        _create_scratch_registry(spark, sf_dir),
    )


def decide_pending_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approve or reject pending versions based on the audit and return the registry, flagging versions to deploy."""
    model_registry = _create_scratch_registry(spark, sf_dir)
    output_dir = new_scratch_path(spark, "decisions")
    return registration.decide_pending(
        _runs(spark, sf_dir), _read_run_files(spark, sf_dir), model_registry, output_dir
    )


def import_run_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import runs from a file store and read them back from the target tables."""
    return registration.import_runs(
        read_table(spark, sf_dir, "store_files"),
        new_scratch_path(spark, "imported-runs"),
    )


def import_registry_folders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import model versions from a file store, linking each to its run and experiment."""
    output_dir = new_scratch_path(spark, "imported-registry")
    store_files_df = read_table(spark, sf_dir, "store_files")
    return registration.import_versions(
        store_files_df, Registry(spark, f"{output_dir}/registry"), output_dir
    )


def model_health_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's latest version, whether its artifacts exist, and its logged metrics."""
    return registry.get_model_health(
        read_table(spark, sf_dir, "model_versions"), _read_run_files(spark, sf_dir)
    )


def registry_gate_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each model version to its run and evaluation report to find those that bypassed the promotion gate."""
    versions_df = read_table(spark, sf_dir, "model_versions")
    return registry.audit_versions(
        versions_df, _runs(spark, sf_dir), _read_run_files(spark, sf_dir)
    )


def _runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "training_runs")


def _read_run_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "run_files")


def _create_scratch_registry(spark: SparkSession, sf_dir: str) -> Registry:
    return Registry(
        spark,
        new_scratch_path(spark, "registry"),
        initial=read_table(spark, sf_dir, "model_versions"),
    )
