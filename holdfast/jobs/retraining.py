"""End-to-end retraining pipelines, from raw data to a registered model version.

A pipeline run is identified by its working directory. Each completed step writes a checkpoint there, so
rerunning with the same directory resumes where it stopped, and a new directory starts a new run.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from holdfast.functions.numbers import reported_metric
from holdfast.jobs.evaluation import REPORT_NAME, evaluate_model
from holdfast.jobs.preparation import preprocess
from holdfast.jobs.registration import latest_pointers
from holdfast.jobs.training import train
from holdfast.operators.bundles import Bundle
from holdfast.operators.distributions import build_drift_report
from holdfast.operators.learners import BOOSTED, Settings
from holdfast.operators.metrics import (
    CONFUSION_COLUMNS,
    PROMOTION_GATE_THRESHOLD,
    compute_confusion_metrics,
)
from holdfast.operators.registry import (
    PENDING_APPROVAL,
    get_latest_releases,
    with_release_paths,
)
from holdfast.operators.splitting import TEST, in_split, split_train_validation_test
from holdfast.operators.tracking import REPORT_FILE
from holdfast.operators.traffic import build_label_lookup, build_training_rows
from holdfast.sources import files
from holdfast.sources.models import load_model_as_bundle, resolve_model_dir
from holdfast.sources.stores import DEFAULT_MODEL_NAME, Registry, RunStore, now_ms
from holdfast.sources.tables import create_literal_df
from holdfast.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

SUCCEEDED = "Succeeded"
FAILED = "Failed"
SKIPPED = "Skipped"
RECENT_DAYS = 7

_PROMOTION_SUMMARY = {
    **dict.fromkeys(("dataset_size", "positives", *CONFUSION_COLUMNS), "bigint"),
    **dict.fromkeys(("accuracy", "test_accuracy", "roc_auc"), "double"),
    "promoted": "boolean",
    "version_no": "bigint",
}
_APPROVAL_STEPS = ("preprocess", "train", "evaluate", "check", "register")
_STEP_SUMMARY = {
    "step_no": "int",
    "step_name": "string",
    "step_status": "string",
    "row_count": "bigint",
    "accuracy": "double",
    "version_no": "bigint",
    "approval_status": "string",
}
_DRIFT_SUMMARY = {
    "first_day": "date",
    "last_day": "date",
    "drifting_days": "int",
    "outcome": "string",
    "labelled_customers": "bigint",
    "served_accuracy": "double",
    "new_accuracy": "double",
    "served_bundle_id": "bigint",
    "version_no": "bigint",
}


@dataclass(frozen=True)
class RetrainingPipeline:
    """A resumable retraining run. Each step reads the previous step's output and runs only once."""

    spark: SparkSession
    work_path: str
    run_store_path: str
    registry: Registry
    settings: Settings = Settings()
    threshold: float = PROMOTION_GATE_THRESHOLD
    model_name: str = DEFAULT_MODEL_NAME
    single_line: bool = False

    @property
    def processed_path(self) -> str:
        """Path to the processed table used for training."""
        return f"{self.work_path}/processed"

    @property
    def preparation_path(self) -> str:
        """Path to the fitted category codes and median, present only if a raw export was preprocessed."""
        return f"{self.work_path}/preparation"

    @property
    def model_path(self) -> str:
        """Path to the saved model."""
        return f"{self.work_path}/model"

    @property
    def report_path(self) -> str:
        """Path to the model's evaluation report."""
        return f"{self.work_path}/{REPORT_NAME}"

    @property
    def run_id(self) -> str:
        """The run ID, which is stable across restarts."""
        return self.step("start", lambda: uuid.uuid4().hex)

    def step(self, name: str, step_fn: Callable[[], Any]) -> Any:
        """Return a step's checkpointed result, running the step first if it has no checkpoint."""
        checkpoint_path = f"{self.work_path}/steps/{name}.json"
        if not files.exists(self.spark, checkpoint_path):
            log.info("starting step %s", name)
            files.write_json(self.spark, checkpoint_path, step_fn())
        return files.read_json(self.spark, checkpoint_path)

    def preprocess(self, export_path: str) -> dict[str, int]:
        """Write the processed table and return its ``dataset_size`` and ``positives``."""

        def run_preprocess() -> dict[str, int]:
            paths = export_path, self.processed_path, self.preparation_path
            result = preprocess(self.spark, *paths, single_line=self.single_line)
            return {"dataset_size": result.row_count, "positives": result.churners}

        return self.step("preprocess", run_preprocess)

    def train(self) -> dict[str, Any]:
        """Train and save the model. Returns the test ``row_count`` and ``accuracy``, and whether it ``passed``."""

        def run_train() -> dict[str, Any]:
            paths = self.processed_path, self.model_path, self.run_store_path
            preparation_path = (
                self.preparation_path
                if files.exists(self.spark, self.preparation_path)
                else None
            )
            run = train(
                self.spark,
                *paths,
                self.settings,
                self.model_name,
                self.run_id,
                preparation_path,
            )
            return {
                "row_count": run.test_rows,
                "accuracy": run.metrics["accuracy"],
                "passed": run.passed,
            }

        return self.step("train", run_train)

    def evaluate(self) -> dict[str, Any]:
        """Evaluate the saved model on all processed rows and return the saved report."""

        def run_evaluate() -> int:
            evaluate_model(
                self.spark, self.model_path, self.processed_path, self.work_path
            )
            report = files.read_json(self.spark, self.report_path)
            RunStore(self.spark, self.run_store_path).log(
                self.run_id, documents={REPORT_FILE: report}
            )
            return now_ms()

        self.step("evaluate", run_evaluate)
        return files.read_json(self.spark, self.report_path)

    def publish(self, publish_path: str) -> str:
        """Copy the model and report to a timestamped directory, then update the model's latest-release pointer."""

        def run_publish() -> str:
            run = {
                "experiment_name": self.model_name,
                "run_id": self.run_id,
                "end_ms": self.step("stamp", now_ms),
            }
            schema = {
                "experiment_name": "string",
                "run_id": "string",
                "end_ms": "bigint",
            }
            release = with_release_paths(create_literal_df(self.spark, [run], schema))
            release_dir = f"{publish_path}/{release.first().path}"
            files.copy(
                self.spark, resolve_model_dir(self.spark, self.model_path), release_dir
            )
            files.copy(self.spark, self.report_path, f"{release_dir}/{REPORT_NAME}")
            latest_pointers(self.spark, publish_path).upsert(
                get_latest_releases(release)
            )
            return release_dir

        return self.step("publish", run_publish)

    def register(self, approval_status: str | None = None) -> int:
        """Register the run and return its version number."""
        return self.step(
            "register",
            lambda: self.registry.version_for(
                self.run_id, self.model_name, approval_status
            ),
        )


def retrain_and_promote(
    pipeline: RetrainingPipeline,
    export_path: str,
    publish_path: str,
    *,
    skip_publish: bool = False,
    skip_register: bool = False,
) -> DataFrame:
    """Run the daily retraining pipeline. Returns one summary row, with ``promoted`` false if the model failed a gate.

    A model that passes is already saved in the working directory, so publishing and
    registration errors are logged and do not fail the pipeline.
    """
    summary = {**pipeline.preprocess(export_path), "promoted": False}
    train_result = pipeline.train()
    summary["test_accuracy"] = train_result["accuracy"]
    if train_result["passed"]:
        metrics = pipeline.evaluate()["metrics"]
        summary |= metrics["confusion_matrix"] | {
            name: metrics[name]["value"] for name in ("accuracy", "roc_auc")
        }
        summary["promoted"] = summary["accuracy"] >= pipeline.threshold
    if not summary["promoted"]:
        log.error(
            "the refresh failed at the %s gate: %s",
            "promotion" if train_result["passed"] else "training",
            summary,
        )
    else:
        if not skip_publish:
            _try_or_log("publishing", lambda: pipeline.publish(publish_path))
        if not skip_register:
            summary["version_no"] = _try_or_log("registering", pipeline.register)
    return create_literal_df(pipeline.spark, [summary], _PROMOTION_SUMMARY)


def retrain_for_approval(pipeline: RetrainingPipeline, export_path: str) -> DataFrame:
    """Retrain the model and register it for manual approval. Returns one row per step.

    Registration is skipped for a model below the threshold; only the training gate marks a step as failed.
    """
    step_results = {
        "preprocess": {"row_count": pipeline.preprocess(export_path)["dataset_size"]},
        "train": pipeline.train(),
    }
    if step_results["train"]["passed"]:
        report = pipeline.evaluate()
        accuracy = report["metrics"]["accuracy"]["value"]
        step_results["evaluate"] = {
            "row_count": report["dataset_size"],
            "accuracy": accuracy,
        }
        step_results["check"] = {"accuracy": accuracy}
        if accuracy >= pipeline.threshold:
            step_results["register"] = {
                "version_no": pipeline.register(PENDING_APPROVAL),
                "approval_status": PENDING_APPROVAL,
            }
    else:
        step_results["train"]["step_status"] = FAILED
    step_rows = [
        {"step_no": step_no, "step_name": name, "step_status": SUCCEEDED}
        | step_results.get(name, {"step_status": SKIPPED})
        for step_no, name in enumerate(_APPROVAL_STEPS, start=1)
    ]
    return create_literal_df(pipeline.spark, step_rows, _STEP_SUMMARY)


def retrain_on_drift(
    pipeline: RetrainingPipeline,
    traffic: DataFrame,
    export: DataFrame,
    baseline: VersionedTable,
    served_bundles: VersionedTable,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Retrain on recent traffic if it has drifted, and deploy the new model if it is at least as accurate.

    Returns one row whose ``outcome`` is no_drift, no_labels, rejected or replaced. The new model must meet
    the threshold in both its evaluation report and the test split, and match or beat the served (champion)
    model on that split. It is then added to ``served_bundles`` as the latest bundle, its training data replaces
    ``baseline`` so that the same drift does not trigger retraining again, and finally it is registered.
    """
    if pipeline.settings.learner != BOOSTED:
        raise ValueError("only boosted trees can be served as a bundle")
    spark = pipeline.spark
    champion_id = pipeline.step(
        "incumbent", lambda: Bundle.newest(served_bundles.read()).bundle_id
    )
    summary = pipeline.step(
        "drift",
        lambda: _summarize_recent_drift(traffic, baseline.read(), lookback_days),
    )

    def build_result(outcome: str, **fields: Any) -> DataFrame:
        row = {"served_bundle_id": champion_id, **summary, **fields, "outcome": outcome}
        return create_literal_df(spark, [row], _DRIFT_SUMMARY)

    def label_traffic() -> int:
        recent_traffic = traffic.filter(
            col("log_date").between(summary["first_day"], summary["last_day"])
        )
        training_df = build_training_rows(recent_traffic, build_label_lookup(export))
        return (
            VersionedTable(spark, pipeline.processed_path)
            .replace(training_df)
            .read()
            .count()
        )

    def evaluate_champion() -> float | None:
        test_df = split_train_validation_test(
            VersionedTable(spark, pipeline.processed_path).read()
        ).filter(in_split(TEST))
        champion = Bundle.newest(
            served_bundles.read().filter(col("bundle_id") == champion_id)
        )
        return (
            compute_confusion_metrics(champion.score(test_df))
            .select(reported_metric(col("accuracy")))
            .first()[0]
        )

    def deploy_model() -> int:
        served_bundles.insert_new(
            load_model_as_bundle(spark, pipeline.model_path, champion_id + 1)
        )
        baseline.replace(VersionedTable(spark, pipeline.processed_path).read())
        return champion_id + 1

    if not summary["drifting_days"]:
        return build_result("no_drift")
    summary["labelled_customers"] = pipeline.step("label", label_traffic)
    if not summary["labelled_customers"]:
        return build_result("no_labels")
    train_result = pipeline.train()
    summary |= {
        "new_accuracy": train_result["accuracy"],
        "served_accuracy": pipeline.step("compare", evaluate_champion),
    }
    if not train_result["passed"] or train_result["accuracy"] < max(
        pipeline.threshold, summary["served_accuracy"]
    ):
        return build_result("rejected")
    if pipeline.evaluate()["metrics"]["accuracy"]["value"] < pipeline.threshold:
        return build_result("rejected")
    deployed_id = pipeline.step("serve", deploy_model)
    return build_result(
        "replaced", served_bundle_id=deployed_id, version_no=pipeline.register()
    )


def _summarize_recent_drift(
    traffic: DataFrame, baseline: DataFrame, lookback_days: int
) -> dict[str, Any]:
    last_day: date | None = traffic.agg(F.max("log_date")).first()[0]
    if last_day is None:
        return {"drifting_days": 0}
    first_day = last_day - timedelta(days=lookback_days - 1)
    alerts = build_drift_report(
        baseline, traffic.filter(col("log_date") >= first_day)
    ).filter("alert")
    drifting_days = alerts.select("log_date").distinct().count()
    return {
        "first_day": first_day.isoformat(),
        "last_day": last_day.isoformat(),
        "drifting_days": drifting_days,
    }


def _try_or_log(action_name: str, action: Callable[[], Any]) -> Any:
    try:
        return action()
    except Exception:
        log.exception("%s the model failed; it remains in the work folder", action_name)
        return None
