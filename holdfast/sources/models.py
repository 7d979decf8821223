"""Save and load fitted models. Each save includes all scoring artifacts and atomically replaces the previous one."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    reflect,
    sort_array,
    struct,
    when,
)

from holdfast.functions.periods import utc_now
from holdfast.operators.bundles import Bundle
from holdfast.operators.cleaning import Preparation
from holdfast.operators.learners import BOOSTED, FOREST, Model, Settings
from holdfast.operators.scaling import Scaler
from holdfast.operators.scoring import Scorer
from holdfast.schema import CATEGORICAL_FEATURES
from holdfast.session import run_concurrently
from holdfast.sources import files
from holdfast.sources.tables import read_declared_input, read_table
from holdfast.sources.versioned import ManifestLog

CLASSIFIER_DIR = "classifier"
SETTINGS_FILE = "settings.json"
SCALER_FILE = "scaler.json"
FEATURE_NAMES_FILE = "feature_names.json"
METRICS_FILE = "metrics.json"
DICTIONARY_DIR = "dictionary"
PREPARATION_FILE = "preparation.json"

_CLASSIFIERS = {
    BOOSTED: GBTClassificationModel,
    FOREST: RandomForestClassificationModel,
}


def save_model(
    spark: SparkSession,
    path: str,
    model: Model,
    metrics: Mapping[str, float],
    preparation: Preparation | None = None,
) -> str:
    """Save the classifier, scaler, feature order, metrics and any preprocessing state, and return their directory."""
    manifest_log = ManifestLog(spark, path)
    model_dir = manifest_log.new_folder()
    save_tasks = [
        partial(clf.save, f"{model_dir}/{CLASSIFIER_DIR}/{i:02d}")
        for i, clf in enumerate(model.classifiers)
    ]
    run_concurrently(spark, *save_tasks)
    files.write_json(spark, f"{model_dir}/{SETTINGS_FILE}", asdict(model.settings))
    files.write_json(
        spark,
        f"{model_dir}/{SCALER_FILE}",
        {"mean": model.scaler.mean, "scale": model.scaler.scale},
    )
    files.write_json(spark, f"{model_dir}/{FEATURE_NAMES_FILE}", model.feature_names)
    files.write_json(spark, f"{model_dir}/{METRICS_FILE}", dict(metrics))
    if preparation:
        _write_preparation(spark, model_dir, preparation)
    manifest_log.commit([model_dir])
    return model_dir


def save_preparation(spark: SparkSession, path: str, preparation: Preparation) -> None:
    """Save only the category encodings and imputation value, for a model that has not been trained yet."""
    manifest_log = ManifestLog(spark, path)
    model_dir = manifest_log.new_folder()
    _write_preparation(spark, model_dir, preparation)
    manifest_log.commit([model_dir])


def resolve_model_dir(spark: SparkSession, path: str) -> str:
    """Return the artifact directory: the latest version under ``path``, or ``path`` itself for a published copy."""
    version_dirs = ManifestLog(spark, path).folders
    return version_dirs[-1] if version_dirs else path


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model saved at ``path``. Raises ``FileNotFoundError`` listing any missing artifacts."""
    model_dir = _require_model_artifacts(
        spark,
        path,
        CLASSIFIER_DIR,
        SETTINGS_FILE,
        SCALER_FILE,
        FEATURE_NAMES_FILE,
        METRICS_FILE,
    )
    settings = Settings(**files.read_json(spark, f"{model_dir}/{SETTINGS_FILE}"))
    feature_names = files.read_json(spark, f"{model_dir}/{FEATURE_NAMES_FILE}")
    scaler = Scaler(
        feature_names, **files.read_json(spark, f"{model_dir}/{SCALER_FILE}")
    )
    clf_dirs = [
        f"{model_dir}/{CLASSIFIER_DIR}/{name}"
        for name in files.children(spark, f"{model_dir}/{CLASSIFIER_DIR}")
    ]
    classifiers = run_concurrently(
        spark,
        *[
            partial(_CLASSIFIERS[settings.learner].load, clf_dir)
            for clf_dir in clf_dirs
        ],
    )
    if sum(classifier.getNumTrees for classifier in classifiers) != settings.trees:
        raise FileNotFoundError(
            f"the model at {path} lacks some of its {settings.trees} trees"
        )
    return Model(classifiers, scaler, settings)


def load_metrics(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Load the metrics saved with the model at ``path``."""
    return files.read_json(
        spark, f"{_require_model_artifacts(spark, path, METRICS_FILE)}/{METRICS_FILE}"
    )


def load_preparation(spark: SparkSession, path: str) -> Preparation:
    """Load the category encodings and imputation value saved at ``path``, with or without a model."""
    model_dir = _require_model_artifacts(spark, path, DICTIONARY_DIR, PREPARATION_FILE)
    metadata = files.read_json(spark, f"{model_dir}/{PREPARATION_FILE}")
    return Preparation(
        dictionary=spark.read.parquet(f"{model_dir}/{DICTIONARY_DIR}"), **metadata
    )


def load_categorical_features(spark: SparkSession, path: str) -> Sequence[str]:
    """Return the categorical features the model at ``path`` was trained with, or the defaults if not recorded."""
    metadata_path = f"{resolve_model_dir(spark, path)}/{PREPARATION_FILE}"
    return (
        files.read_json(spark, metadata_path)["categories"]
        if files.exists(spark, metadata_path)
        else CATEGORICAL_FEATURES
    )


def load_scorer(spark: SparkSession, path: str) -> Scorer:
    """Load the saved model at ``path``, or the latest bundle if ``path`` is a bundle table."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is no model at {path}")
    if {CLASSIFIER_DIR, SETTINGS_FILE} & set(
        files.children(spark, resolve_model_dir(spark, path))
    ):
        return load_model(spark, path)
    return Bundle.newest(read_declared_input(spark, path, "model_bundles"))


def load_latest_bundle(spark: SparkSession, tables_dir: str) -> Bundle:
    """Load the latest bundle from the ``model_bundles`` table in ``tables_dir``."""
    return Bundle.newest(read_table(spark, tables_dir, "model_bundles"))


def load_model_as_bundle(spark: SparkSession, path: str, bundle_id: int) -> DataFrame:
    """Load a saved gradient-boosted model as one row of the bundle table, the format used for serving."""
    model = load_model(spark, path)
    if model.settings.learner != BOOSTED:
        raise ValueError("only boosted trees can be stored as a bundle")
    is_split = col("nodeData.leftChild") >= 0
    # Spark ML branches left on value <= threshold but a bundle on value < threshold, hence nextUp.
    # Spark ML's margin is half the log-odds, so leaf values are doubled.
    spark_threshold = get("nodeData.split.leftCategoriesOrThreshold", 0)
    threshold = reflect(lit("java.lang.Math"), lit("nextUp"), spark_threshold).cast(
        "double"
    )
    tree_weight = lit(list(model.classifiers[0].treeWeights))[col("treeID")]
    node = struct(
        col("treeID").alias("tree_no"),
        col("nodeData.id").alias("node_no"),
        when(is_split, col("nodeData.split.featureIndex")).alias("feature_no"),
        when(is_split, threshold).alias("threshold"),
        when(is_split, col("nodeData.leftChild")).alias("yes_node"),
        when(is_split, col("nodeData.rightChild")).alias("no_node"),
        when(~is_split, 2 * tree_weight * col("nodeData.prediction")).alias(
            "leaf_value"
        ),
    )
    nodes_df = spark.read.parquet(
        f"{resolve_model_dir(spark, path)}/{CLASSIFIER_DIR}/00/data"
    ).select(node.alias("node"))
    return nodes_df.agg(sort_array(collect_list("node")).alias("nodes")).select(
        lit(bundle_id).cast("bigint").alias("bundle_id"),
        utc_now().alias("saved_at"),
        lit(model.feature_names).alias("feature_names"),
        lit([mean or 0.0 for mean in model.scaler.mean]).alias("scaler_mean"),
        lit(model.scaler.scale).alias("scaler_scale"),
        lit(0.0).alias("base_margin"),
        "nodes",
    )


def _write_preparation(
    spark: SparkSession, model_dir: str, preparation: Preparation
) -> None:
    preparation.dictionary.write.parquet(f"{model_dir}/{DICTIONARY_DIR}")
    metadata = {
        "categories": preparation.categories,
        "median_charges": preparation.median_charges,
    }
    files.write_json(spark, f"{model_dir}/{PREPARATION_FILE}", metadata)


def _require_model_artifacts(spark: SparkSession, path: str, *artifacts: str) -> str:
    model_dir = resolve_model_dir(spark, path)
    existing = files.children(spark, model_dir)
    if missing := [artifact for artifact in artifacts if artifact not in existing]:
        raise FileNotFoundError(f"the model at {path} lacks {', '.join(missing)}")
    return model_dir
