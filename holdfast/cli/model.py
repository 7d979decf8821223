"""Commands to preprocess the raw export and to train, evaluate and register models."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import evaluation, preparation, retraining, training
from holdfast.jobs.retraining import FAILED, RECENT_DAYS, RetrainingPipeline
from holdfast.operators.learners import Settings
from holdfast.operators.metrics import (
    PROMOTION_GATE_THRESHOLD,
    build_classification_report,
    compute_confusion_metrics,
)
from holdfast.operators.splitting import TEST, in_split
from holdfast.sources.stores import DEFAULT_MODEL_NAME, Registry
from holdfast.sources.tables import read_declared_input, read_export, read_processed
from holdfast.sources.versioned import VersionedTable


class GateError(RuntimeError):
    """Raised when a model fails a quality gate."""


def load_export(
    spark: SparkSession, export: str, output: str, single_line: bool = False
) -> DataFrame:
    """Load the raw CSV export into a typed table and show its size and data quality summary.

    Use --single-line if no value contains a line break, so Spark can split large files across tasks.
    """
    return preparation.load_export(spark, export, output, single_line=single_line)


def preprocess(
    spark: SparkSession,
    export: str,
    output: str,
    codes: str | None = None,
    single_line: bool = False,
) -> None:
    """Clean and encode the features present in the raw export and write the processed table.

    With --codes, save the category encodings and the median to that path for the train command.
    """
    preparation.preprocess(spark, export, output, codes, single_line=single_line)


def split(spark: SparkSession, processed: str, output: str) -> DataFrame:
    """Save standardised train, validation and test matrices with their scaler."""
    return (
        preparation.save_matrices(read_processed(spark, processed), output)
        .groupBy("split_name")
        .count()
    )


def train(
    spark: SparkSession,
    processed: str,
    model: str,
    run_store: str,
    settings: Settings,
    experiment: str = DEFAULT_MODEL_NAME,
    codes: str | None = None,
) -> DataFrame:
    """Fit three candidate models, then test, save and log the best. Fail if it does not pass the training gate.

    Pass --codes from the preprocess command so the saved model can score raw uploads with its training encodings.
    """
    run = training.train(
        spark, processed, model, run_store, settings, experiment, preparation_path=codes
    )
    if not run.passed:
        raise GateError(
            f"run {run.run_id} missed the training gate with accuracy {run.metrics['accuracy']}"
        )
    return build_classification_report(
        compute_confusion_metrics(run.scored.filter(in_split(TEST)))
    )


def train_on_export(
    spark: SparkSession,
    export: str,
    work: str,
    settings: Settings,
    experiment: str = DEFAULT_MODEL_NAME,
    single_line: bool = False,
) -> DataFrame:
    """Preprocess, train and evaluate on an export that may have missing, extra or reordered features."""
    return training.train_on_export(
        read_export(spark, export, single_line=single_line), work, settings, experiment
    )


def evaluate(spark: SparkSession, model: str, test: str, output: str) -> DataFrame:
    """Evaluate a saved model on labelled data and write the report."""
    return build_classification_report(
        evaluation.evaluate_model(spark, model, test, output)
    )


def retrain(
    spark: SparkSession,
    export: str,
    work: str,
    run_store: str,
    registry: str,
    releases: str,
    settings: Settings,
    threshold: float = PROMOTION_GATE_THRESHOLD,
    model_name: str = DEFAULT_MODEL_NAME,
    skip_publish: bool = False,
    skip_register: bool = False,
    single_line: bool = False,
) -> DataFrame:
    """Run daily retraining: preprocess, train, evaluate, gate, publish and register. Fail if a quality gate fails.

    Rerunning with the same --work directory resumes after the last completed step.
    """
    pipeline = RetrainingPipeline(
        spark,
        work,
        run_store,
        Registry(spark, registry),
        settings,
        threshold,
        model_name,
        single_line,
    )
    summary_df = retraining.retrain_and_promote(
        pipeline,
        export,
        releases,
        skip_publish=skip_publish,
        skip_register=skip_register,
    )
    if not summary_df.first().promoted:
        raise GateError("the new model was not promoted")
    return summary_df


def retrain_for_approval(
    spark: SparkSession,
    export: str,
    work: str,
    run_store: str,
    registry: str,
    settings: Settings,
    threshold: float = PROMOTION_GATE_THRESHOLD,
    model_name: str = DEFAULT_MODEL_NAME,
    single_line: bool = False,
) -> DataFrame:
    """Retrain the model and register it for manual approval if it passes the quality gates.

    The command fails if the model fails the training gate, but not if it only falls below --threshold.
    """
    pipeline = RetrainingPipeline(
        spark,
        work,
        run_store,
        Registry(spark, registry),
        settings,
        threshold,
        model_name,
        single_line,
    )
    steps_df = retraining.retrain_for_approval(pipeline, export)
    if not steps_df.filter(steps_df.step_status == FAILED).isEmpty():
        raise GateError("the new model missed the training gate")
    return steps_df


def retrain_on_drift(
    spark: SparkSession,
    log: str,
    export: str,
    baseline: str,
    bundles: str,
    work: str,
    run_store: str,
    registry: str,
    settings: Settings,
    threshold: float = PROMOTION_GATE_THRESHOLD,
    recent_days: int = RECENT_DAYS,
    first_bundles: str | None = None,
    first_baseline: str | None = None,
) -> DataFrame:
    """Retrain on recent traffic if it has drifted, and add the new model to --bundles if it performs better.

    The promoted model's training data replaces --baseline. Missing tables are initialised from
    --first-bundles and --first-baseline.
    """
    bundles_table = VersionedTable(spark, bundles, ["bundle_id"])
    baseline_table = VersionedTable(spark, baseline)
    if first_baseline and not baseline_table.exists:
        baseline_table.replace(read_processed(spark, first_baseline))
    if first_bundles and not bundles_table.exists:
        bundles_table.replace(
            read_declared_input(spark, first_bundles, "model_bundles")
        )
    return retraining.retrain_on_drift(
        RetrainingPipeline(
            spark, work, run_store, Registry(spark, registry), settings, threshold
        ),
        read_declared_input(spark, log, "prediction_log"),
        read_declared_input(spark, export, "subscribers"),
        baseline_table,
        bundles_table,
        recent_days,
    )


COMMANDS = (
    load_export,
    preprocess,
    split,
    train,
    train_on_export,
    evaluate,
    retrain,
    retrain_for_approval,
    retrain_on_drift,
)
