"""Model registry operations: run promotion, versioning, releases, audits and approvals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    substr,
    translate,
    when,
)

from holdfast.functions.periods import from_epoch_seconds
from holdfast.functions.text import escape_path_traversal
from holdfast.operators.joins import Lookup
from holdfast.operators.metrics import PROMOTION_GATE_THRESHOLD
from holdfast.operators.ordered import with_running_aggregates
from holdfast.operators.tracking import (
    ARTIFACTS,
    HEADLINE_METRICS,
    get_active_runs_with_age,
    apply_promotion_gate,
    summarise_runs,
)

PENDING_APPROVAL = "PendingManualApproval"
APPROVED = "Approved"
REJECTED = "Rejected"
VERSION_KEYS = ["model_name", "version_no"]
DECISIONS_SCHEMA = {
    "model_name": "string",
    "version_no": "bigint",
    "decision": "string",
}


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently started active run per experiment, breaking ties by lowest ``run_id``."""
    latest_run_id = F.min(struct("age", "run_id"))["run_id"]
    return (
        get_active_runs_with_age(runs)
        .groupBy("experiment_name")
        .agg(latest_run_id.alias("run_id"))
    )


def get_promoted_runs(
    runs: DataFrame, run_files: DataFrame, threshold: float = PROMOTION_GATE_THRESHOLD
) -> DataFrame:
    """Return the finished, active runs that pass the promotion gate, with their reported accuracy."""
    finished_runs = runs.filter(
        "run_status = 'FINISHED' and lifecycle_stage = 'active' and end_ms is not null"
    )
    passing_reports = apply_promotion_gate(run_files, threshold).filter(
        col("accuracy") >= threshold
    )
    return finished_runs.join(passing_reports, "run_id").select(
        "run_id", "experiment_name", "end_ms", "accuracy"
    )


def assign_next_versions(
    runs: DataFrame, versions: DataFrame, order: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Assign the next version numbers, in ``order``, to runs not yet registered under their experiment's name."""
    model_runs = runs.withColumnRenamed("experiment_name", "model_name")
    unregistered = model_runs.join(
        versions.select("model_name", "run_id").distinct(),
        ["model_name", "run_id"],
        "left_anti",
    )
    # Seed the running sum with an extra row holding each model's highest version. Its null order columns sort first.
    max_versions = versions.groupBy("model_name").agg(
        F.max("version_no").alias("numbers")
    )
    increments = unregistered.withColumn("numbers", lit(1)).unionByName(
        max_versions, allowMissingColumns=True
    )
    numbered = with_running_aggregates(
        increments, ["model_name"], order, sums=["numbers"]
    ).filter(isnotnull("run_id"))
    return numbered.select(
        *model_runs.columns, (col("numbers_before") + 1).alias("version_no")
    )


def with_release_paths(promoted_runs: DataFrame) -> DataFrame:
    """Add each run's ``timestamp`` (end time as yyyyMMdd_HHmmss in UTC) and release ``path``."""
    end_time = from_epoch_seconds(floor(col("end_ms") / 1000))
    timestamped = promoted_runs.withColumn(
        "timestamp", translate(end_time.cast("string"), " -:", "_")
    )
    path = format_string("%s/models/%s_%s", "experiment_name", "timestamp", "run_id")
    return timestamped.withColumn("path", escape_path_traversal(path))


def get_latest_releases(releases: DataFrame) -> DataFrame:
    """Return the latest release per experiment by run end time, breaking ties by lowest ``run_id``."""
    latest_release = F.min(
        struct(bitwise_not("end_ms").alias("age"), "run_id", "path", "timestamp")
    )
    experiments = releases.groupBy("experiment_name").agg(
        latest_release.alias("newest")
    )
    return experiments.select("experiment_name", "newest.*").drop("age")


def get_release_artifacts(releases: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return each release's artifacts with their ``target_path``, size and ``is_latest`` release flag."""
    latest_releases = get_latest_releases(releases).select(
        "run_id", lit(True).alias("is_latest")
    )
    artifacts = run_files.filter(col("file_path").startswith(ARTIFACTS))
    target_path = concat_ws("/", "path", substr("file_path", lit(len(ARTIFACTS) + 1)))
    return (
        Lookup(releases.join(latest_releases, "run_id", "left"), ["run_id"])
        .attach(artifacts, "inner")
        .select(
            "run_id",
            "file_path",
            "experiment_name",
            escape_path_traversal(target_path).alias("target_path"),
            octet_length("file_text").cast("bigint").alias("byte_count"),
            isnotnull("is_latest").alias("is_latest"),
            "file_text",
        )
    )


def get_model_health(versions: DataFrame, run_files: DataFrame) -> DataFrame:
    """Return each model's latest version, whether its files exist, and its metrics (0 if not logged)."""
    latest_version_expr = F.max(
        struct("version_no", "run_id", "approval_status")
    ).alias("newest")
    latest_versions = (
        versions.groupBy("model_name")
        .agg(latest_version_expr)
        .select("model_name", "newest.*")
    )
    joined = Lookup(summarise_runs(run_files, params=()), ["run_id"]).attach(
        latest_versions
    )
    health = joined.select(*latest_versions.columns, "model_loaded", *HEADLINE_METRICS)
    return health.fillna(
        {"model_loaded": False, **dict.fromkeys(HEADLINE_METRICS, 0.0)}
    )


def audit_versions(
    versions: DataFrame,
    runs: DataFrame,
    run_files: DataFrame,
    threshold: float = PROMOTION_GATE_THRESHOLD,
) -> DataFrame:
    """Return each version with its reported accuracy and a ``finding``: the first failed audit check, or 'ok'."""
    reports = apply_promotion_gate(run_files).select("run_id", "accuracy")
    run_lookup = Lookup(
        runs.select("run_id", "run_status").join(reports, "run_id", "full"), ["run_id"]
    )
    finding = (
        when(isnull("run_status"), "no_run")
        .when(col("run_status") != "FINISHED", "not_finished")
        .when(isnull("accuracy"), "no_report")
        .when(col("accuracy") < threshold, "below_gate")
        .otherwise("ok")
    )
    return run_lookup.attach(versions).select(
        "model_name", "version_no", "run_id", "accuracy", finding.alias("finding")
    )


def validate_decisions(decisions: DataFrame, versions: DataFrame) -> DataFrame:
    """Validate manual decisions, returning one row per referenced version with its ``decision`` and a ``reason`` if invalid."""
    is_known = col("decision").isin("approve", "reject").eqNullSafe(True)
    version_decisions = decisions.groupBy(*VERSION_KEYS).agg(
        F.min("decision").alias("decision"),
        F.max("decision").alias("other"),
        bool_and(is_known).alias("is_known"),
    )
    reason = (
        when(isnull("is_pending"), "unknown_version")
        .when(~col("is_pending"), "not_pending")
        .when(~col("is_known"), "unknown_decision")
        .when(col("decision") != col("other"), "conflicting_decisions")
    )
    pending_flags = versions.select(
        *VERSION_KEYS,
        col("approval_status").eqNullSafe(PENDING_APPROVAL).alias("is_pending")
    )
    return version_decisions.join(pending_flags, VERSION_KEYS, "left").select(
        *VERSION_KEYS, "decision", reason.alias("reason")
    )


def apply_approval_decisions(
    versions: DataFrame, findings: DataFrame, validated_decisions: DataFrame
) -> DataFrame:
    """Return all versions with their ``previous_status`` and new status. Manual decisions override audit findings.

    Only pending versions are updated. A version with invalid manual decisions stays pending in this run.
    """
    manual_status = when(isnotnull("reason"), PENDING_APPROVAL).when(
        col("decision") == "approve", APPROVED
    )
    manual_status = manual_status.when(col("decision") == "reject", REJECTED)
    audit_status = when(col("finding") == "ok", APPROVED).when(
        col("finding") == "below_gate", REJECTED
    )
    previous_status = col("approval_status")
    new_status = coalesce(
        when(
            previous_status == PENDING_APPROVAL, coalesce(manual_status, audit_status)
        ),
        previous_status,
    )
    joined = versions.join(
        findings.select(*VERSION_KEYS, "finding"), VERSION_KEYS, "left"
    ).join(validated_decisions, VERSION_KEYS, "left")
    status_columns = previous_status.alias("previous_status"), new_status.alias(
        "approval_status"
    )
    return joined.select(*VERSION_KEYS, "run_id", "created_ms", *status_columns)


def mark_deployments(versions: DataFrame) -> DataFrame:
    """Add ``to_deploy``, which is true for each model's highest approved version."""
    approved = versions.filter(col("approval_status") == APPROVED)
    max_version_lookup = Lookup(
        approved.groupBy("model_name").agg(F.max("version_no").alias("highest")),
        ["model_name"],
    )
    marked = max_version_lookup.attach(versions).withColumn(
        "to_deploy", col("version_no").eqNullSafe(col("highest"))
    )
    return marked.drop("highest")
