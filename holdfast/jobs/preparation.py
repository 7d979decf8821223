"""Jobs that transform the raw customer export into input tables for training and drift monitoring."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from holdfast.functions.vectors import align_features
from holdfast.operators.cleaning import Preparation, profile_export
from holdfast.operators.encoding import fit_dictionary
from holdfast.operators.scaling import Scaler, compute_scaler_statistics
from holdfast.operators.splitting import TRAIN, in_split, split_train_validation_test
from holdfast.schema import LABEL, TABLES, column_names, get_feature_columns
from holdfast.sources import files
from holdfast.sources.models import save_preparation
from holdfast.sources.tables import read_input_types, read_export, read_input
from holdfast.sources.versioned import VersionedTable, ManifestLog

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PreprocessingResult:
    """The stored processed table and its summary statistics."""

    table: DataFrame
    row_count: int
    churners: int

    @property
    def churn_rate(self) -> float | None:
        """Fraction of customers who churned, or None if the table is empty."""
        return self.churners / self.row_count if self.row_count else None


def load_export(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    *,
    single_line: bool = False,
) -> DataFrame:
    """Load the standard CSV export into a typed table, keeping total charges as a string, and return its profile.

    Fails unless the header has exactly the columns in the schema; ``row_id`` is optional.
    """
    schema = TABLES["subscribers"]
    if extra_columns := [
        name
        for name in column_names(read_input_types(spark, export_path), schema)
        if name not in schema
    ]:
        raise ValueError(
            f"{export_path} has the undeclared column(s) {', '.join(extra_columns)}"
        )
    typed_df = read_input(
        spark, export_path, schema, optional=["row_id"], single_line=single_line
    )
    return profile_export(VersionedTable(spark, output_path).replace(typed_df).read())


def preprocess(
    spark: SparkSession,
    export_path: str,
    output_path: str,
    preparation_path: str | None = None,
    *,
    single_line: bool = False,
) -> PreprocessingResult:
    """Read an export with any set of feature columns and run ``preprocess_rows`` on it."""
    return preprocess_rows(
        read_export(spark, export_path, single_line=single_line),
        output_path,
        preparation_path,
    )


def preprocess_rows(
    export: DataFrame, output_path: str, preparation_path: str | None = None
) -> PreprocessingResult:
    """Clean and encode the raw export, and overwrite the processed table with the result.

    The category codes and median are written to ``preparation_path``, if given, so training can save them with the model.
    """
    spark = export.sparkSession
    preparation = Preparation.fit(export)
    observation = Observation()
    processed = preparation.for_training(export).observe(
        observation,
        count("*").alias("row_count"),
        count_if(col(LABEL) == 1).alias("churners"),
    )
    table = VersionedTable(spark, output_path).replace(processed).read()
    if preparation_path:
        save_preparation(spark, preparation_path, preparation)
    result = PreprocessingResult(table, **observation.get)
    log.info(
        "processed %d rows, %d columns, churn rate %s",
        result.row_count,
        len(table.columns),
        result.churn_rate,
    )
    return result


def save_dictionary(export: DataFrame, output_path: str) -> DataFrame:
    """Fit category codes on the export and save them for scoring."""
    return (
        VersionedTable(export.sparkSession, output_path)
        .replace(fit_dictionary(export))
        .read()
    )


def save_scaler(processed: DataFrame, output_path: str) -> DataFrame:
    """Fit the standard scaler and save its statistics, one row per feature with its position."""
    return (
        VersionedTable(processed.sparkSession, output_path)
        .replace(compute_scaler_statistics(processed))
        .read()
    )


def save_matrices(processed: DataFrame, output_path: str) -> DataFrame:
    """Write train, validation and test vectors partitioned by split, along with the scaler fitted on the train split."""
    spark = processed.sparkSession
    split_df = split_train_validation_test(processed)
    features = get_feature_columns(processed.columns)
    scaler = Scaler.fit(split_df.filter(in_split(TRAIN)), features)
    scaled_vector = scaler.standardise(align_features(features, features))
    scaled_df = split_df.select(
        "row_id", LABEL, "split_name", scaled_vector.alias("features")
    )

    manifest_log = ManifestLog(spark, output_path)
    version_dir = manifest_log.new_folder()
    scaled_df.write.parquet(f"{version_dir}/matrices", partitionBy="split_name")
    files.write_json(spark, f"{version_dir}/scaler.json", asdict(scaler))
    manifest_log.commit([version_dir])
    return (
        spark.read.schema(scaled_df.schema)
        .parquet(f"{version_dir}/matrices")
        .select(*scaled_df.columns)
    )
