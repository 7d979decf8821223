"""Run store maintenance: publishing artifacts, registering and approving model versions, and importing files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, octet_length

from holdfast.operators import file_store, registry, tracking
from holdfast.operators.joins import Lookup
from holdfast.operators.metrics import PROMOTION_GATE_THRESHOLD
from holdfast.session import run_concurrently, materialize, materialize_and_aggregate
from holdfast.sources.folders import create_empty_df
from holdfast.sources.stores import Registry, RunStore
from holdfast.sources.text_files import write_text_files
from holdfast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def latest_pointers(spark: SparkSession, publish_path: str) -> VersionedTable:
    """Return the table holding the ``path`` and ``timestamp`` of each experiment's latest release."""
    return VersionedTable(spark, f"{publish_path}/latest", ["experiment_name"])


def publish_artifacts(
    runs: DataFrame,
    run_files: DataFrame,
    publish_path: str,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Copy the artifacts of promoted runs to versioned directories before updating the latest-release pointers."""
    releases = materialize(
        registry.with_release_paths(
            registry.get_promoted_runs(runs, run_files, threshold)
        )
    )
    artifacts = materialize(registry.get_release_artifacts(releases, run_files))
    log.info("published %d new files", write_text_files(artifacts, publish_path))
    latest_pointers(runs.sparkSession, publish_path).upsert(
        registry.get_latest_releases(releases)
    )
    return artifacts.drop("file_text")


def register_latest(runs: DataFrame, store: Registry) -> DataFrame:
    """Register each experiment's latest run and return all versions with an ``is_new`` flag."""
    existing_versions = store.versions().withColumn("is_new", lit(False))
    new_versions = store.add(registry.get_latest_runs(runs)).withColumn(
        "is_new", lit(True)
    )
    columns = ("model_name", "version_no", "run_id", "is_new")
    return existing_versions.select(*columns).unionByName(new_versions.select(*columns))


def register_promoted(
    runs: DataFrame,
    run_files: DataFrame,
    store: Registry,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Register all runs that passed the promotion gate as pending approval, ordered by end time."""
    promoted_runs = registry.get_promoted_runs(runs, run_files, threshold)
    new_versions = store.add(
        promoted_runs,
        order=["end_ms", "run_id"],
        approval_status=registry.PENDING_APPROVAL,
    )
    return new_versions.select(
        "model_name", "version_no", "run_id", "accuracy", "approval_status"
    )


def decide_pending(
    runs: DataFrame,
    run_files: DataFrame,
    store: Registry,
    output_path: str,
    decisions: DataFrame | None = None,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Approve or reject pending versions, and return the registry with status changes and deployments flagged.

    Manual ``decisions`` (model, version, 'approve' or 'reject') take precedence over the audit, which approves
    versions that passed the gate and rejects those that failed it. Invalid decisions go to ``refused_decisions``.
    An approved or rejected version is no longer pending, so a rerun cannot change its status.
    """
    spark = runs.sparkSession
    versions = store.versions()
    decisions = (
        create_empty_df(spark, registry.DECISIONS_SCHEMA)
        if decisions is None
        else decisions
    )
    validated_decisions, invalid_count = materialize_and_aggregate(
        registry.validate_decisions(decisions, versions), count("reason")
    )
    VersionedTable(spark, f"{output_path}/refused_decisions").replace(
        validated_decisions.filter(isnotnull("reason"))
    )
    if invalid_count:
        log.warning(
            "refused the decisions on %d version(s); see %s/refused_decisions",
            invalid_count,
            output_path,
        )

    pending_versions = versions.filter(
        col("approval_status") == registry.PENDING_APPROVAL
    )
    audit_results = registry.audit_versions(
        pending_versions, runs, run_files, threshold
    )
    status_changed = ~col("approval_status").eqNullSafe(col("previous_status"))
    updated_versions = materialize(
        registry.apply_approval_decisions(
            versions, audit_results, validated_decisions
        ).withColumn("decided", status_changed)
    )
    store.record_decisions(updated_versions.filter("decided"))
    return registry.mark_deployments(updated_versions).drop("created_ms")


def import_runs(store_files: DataFrame, run_store_path: str) -> DataFrame:
    """Upsert runs from a file-based store into the run store, and return all runs with file and byte counts.

    Run directories without valid metadata are recorded in ``refused_runs`` and their files are skipped.
    """
    spark = store_files.sparkSession
    store = RunStore(spark, run_store_path)
    parsed_runs = materialize(file_store.parse_run_folders(store_files))
    invalid_runs = parsed_runs.filter(isnotnull("reason")).select("run_id", "reason")
    run_files = (
        Lookup(invalid_runs, ["run_id"])
        .attach(file_store.run_files(store_files))
        .filter(isnull("reason"))
    )
    run_concurrently(
        spark,
        lambda: store.files.upsert(run_files.drop("reason")),
        lambda: VersionedTable(spark, f"{run_store_path}/refused_runs").replace(
            invalid_runs
        ),
    )
    runs = store.runs.upsert(parsed_runs.filter(isnull("reason")).drop("reason")).read()
    aggregations = count("*").alias("file_count"), F.sum(
        octet_length("file_text")
    ).alias("byte_count")
    run_sizes = store.files.read().groupBy("run_id").agg(*aggregations)
    return runs.join(run_sizes, "run_id", "left").fillna(
        0, ["file_count", "byte_count"]
    )


def import_versions(
    store_files: DataFrame, store: Registry, output_path: str
) -> DataFrame:
    """Import model versions from a file-based store, preserving their numbers, and return them with their lineage.

    Versions without a creation timestamp are recorded in ``refused_versions``.
    """
    spark = store_files.sparkSession
    parsed_versions = materialize(file_store.versions(store_files))
    invalid_versions = parsed_versions.filter(isnotnull("reason")).select(
        *registry.VERSION_KEYS, "reason"
    )
    valid_versions = parsed_versions.filter(isnull("reason")).drop("reason")
    runs = (
        file_store.parse_run_folders(store_files)
        .filter(isnull("reason"))
        .select("run_id", "experiment_name")
    )
    run_concurrently(
        spark,
        lambda: store.take_over(
            valid_versions.withColumn("approval_status", lit(None).cast("string"))
        ),
        lambda: VersionedTable(spark, f"{output_path}/refused_versions").replace(
            invalid_versions
        ),
    )
    return (
        Lookup(runs, ["run_id"])
        .attach(valid_versions)
        .select(*valid_versions.columns, "experiment_name")
    )


def load_metric_history(run_files: DataFrame, run_store_path: str) -> DataFrame:
    """Insert new data points from the metric files into the history table, and quarantine malformed lines."""
    spark = run_files.sparkSession
    lines = materialize(tracking.parse_metric_lines(run_files))
    points = tracking.metric_history(lines)
    quarantine = VersionedTable(
        spark, f"{run_store_path}/bad_metric_lines", ["run_id", "metric_key", "line_no"]
    )
    run_concurrently(
        spark,
        lambda: RunStore(spark, run_store_path).metric_history.insert_new(
            points.drop("times_written")
        ),
        lambda: quarantine.upsert(lines.filter(isnull("point")).drop("point")),
    )
    return points
