"""Stores shared across jobs: run tracking, the model registry and monitoring."""

import json
import time
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from holdfast.functions.periods import utc_now
from holdfast.operators.registry import assign_next_versions
from holdfast.operators.tracking import METRICS, PARAMS
from holdfast.schema import SERIES_KEYS, TABLES
from holdfast.session import materialize
from holdfast.sources.folders import create_empty_df
from holdfast.sources.tables import create_literal_df
from holdfast.sources.versioned import VersionedTable

DEFAULT_MODEL_NAME = "churn-main"
METRIC_NAMESPACE = "Retention/Live"


def now_ms() -> int:
    """Return the current time in epoch milliseconds."""
    return time.time_ns() // 1_000_000


class RunStore:
    """Store for training runs, using the ``training_runs`` and ``run_files`` table schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.runs = VersionedTable(spark, f"{path}/training_runs", ["run_id"])
        self.files = VersionedTable(spark, f"{path}/run_files", ["run_id", "file_path"])
        self.metric_history = VersionedTable(
            spark,
            f"{path}/metric_history",
            ["run_id", "metric_key", "logged_ms", "metric_step", "metric_value"],
        )

    def set_status(
        self, run_id: str, experiment_name: str, start_ms: int, status: str
    ) -> None:
        """Upsert a run's status. Any status other than RUNNING also sets the end time to now."""
        run = {
            "run_id": run_id,
            "experiment_name": experiment_name,
            "start_ms": start_ms,
            "end_ms": None if status == "RUNNING" else now_ms(),
            "run_status": status,
            "lifecycle_stage": "active",
        }
        self.runs.upsert(create_literal_df(self._spark, [run], TABLES["training_runs"]))

    def log(
        self,
        run_id: str,
        params: Mapping[str, Any] | None = None,
        metrics: Mapping[str, float | None] | None = None,
        documents: Mapping[str, Any] | None = None,
    ) -> None:
        """Log parameters, metrics and JSON documents (keyed by path) as run files."""
        non_null_metrics = {
            name: value for name, value in (metrics or {}).items() if value is not None
        }
        text_by_path = {
            **{PARAMS + name: str(value) for name, value in (params or {}).items()},
            **{
                METRICS + name: f"{now_ms()} {value} 0\n"
                for name, value in non_null_metrics.items()
            },
            **{
                path: json.dumps(document)
                for path, document in (documents or {}).items()
            },
        }
        rows = [
            {"run_id": run_id, "file_path": path, "file_text": text}
            for path, text in text_by_path.items()
        ]
        self.files.upsert(create_literal_df(self._spark, rows, TABLES["run_files"]))


class Registry:
    """Model registry using the ``model_versions`` schema. Versions are immutable except for a pending status."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ):
        """Open the registry, seeding it with the ``initial`` versions if it does not exist yet."""
        self._spark = spark
        self._table = VersionedTable(spark, path, ["model_name", "version_no"])
        if initial is not None and not self._table.exists:
            self._table.replace(initial)

    def versions(self) -> DataFrame:
        """Return all registered versions."""
        return (
            self._table.read()
            if self._table.exists
            else create_empty_df(self._spark, TABLES["model_versions"])
        )

    def add(
        self,
        runs_df: DataFrame,
        order: Sequence[str] = ("run_id",),
        approval_status: str | None = None,
    ) -> DataFrame:
        """Atomically register runs that have no version yet and return them with their version numbers."""
        versioned_df = assign_next_versions(runs_df, self.versions(), order)
        added_df = materialize(
            versioned_df.withColumn(
                "approval_status", lit(approval_status).cast("string")
            )
        )
        self._table.upsert(
            added_df.withColumn("created_ms", lit(now_ms())).select(
                *TABLES["model_versions"]
            )
        )
        return added_df

    def take_over(self, versions_df: DataFrame) -> None:
        """Import versions with their existing version numbers, skipping any whose number is already in use."""
        self._table.insert_new(versions_df.select(*TABLES["model_versions"]))

    def record_decisions(self, decisions_df: DataFrame) -> None:
        """Atomically update the approval status of the given versions."""
        self._table.upsert(decisions_df.select(*TABLES["model_versions"]))

    def version_for(
        self, run_id: str, model_name: str, approval_status: str | None = None
    ) -> int:
        """Return a run's version number, registering the run first if needed."""
        run = {"run_id": run_id, "experiment_name": model_name}
        self.add(
            create_literal_df(self._spark, [run], dict.fromkeys(run, "string")),
            approval_status=approval_status,
        )
        run_versions_df = self.versions().filter(
            (col("model_name") == model_name) & (col("run_id") == run_id)
        )
        return run_versions_df.agg(F.max("version_no")).first()[0]


class MonitoringStore:
    """Store for the metric points, alerts and alarm states produced by the monitoring jobs."""

    def __init__(
        self, spark: SparkSession, path: str, model_name: str = DEFAULT_MODEL_NAME
    ):
        self.path = path
        self._spark = spark
        self._model_name = model_name

    def table(self, name: str, *key_columns: str) -> VersionedTable:
        """Open the named table in this store."""
        return VersionedTable(self._spark, f"{self.path}/{name}", key_columns)

    def notify(self, transitions_df: DataFrame) -> DataFrame:
        """Insert a notification for each new alarm state transition and return all notifications."""
        return (
            self.table("notifications", *SERIES_KEYS, "period_start")
            .insert_new(transitions_df)
            .read()
        )

    def publish(
        self,
        df: DataFrame,
        metric_name: str,
        at: str,
        value: str,
        model: Column | None = None,
    ) -> DataFrame:
        """Upsert each row as a metric point, keyed by series and timestamp.

        Returns the input rows with the metric point columns added.
        """
        points_df = df.select(
            "*",
            lit(METRIC_NAMESPACE).alias("metric_namespace"),
            lit(metric_name).alias("metric_name"),
            concat(
                lit("Model="), lit(self._model_name) if model is None else model
            ).alias("dimension"),
            col(at).cast("timestamp_ntz").alias("measured_at"),
            utc_now().alias("ingested_at"),
            col(value).alias("metric_value"),
        )
        self.table("metric_points", *SERIES_KEYS, "measured_at").upsert(
            points_df.select(*TABLES["metric_points"])
        )
        return points_df
