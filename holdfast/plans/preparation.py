"""Data preparation queries for cleaning, encoding, scaling and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.vectors import align_features
from holdfast.jobs import preparation
from holdfast.operators import cleaning, encoding, splitting
from holdfast.operators.bundles import Bundle
from holdfast.schema import CATEGORICAL_FEATURES, LABEL
from holdfast.session import run_concurrently, new_scratch_path
from holdfast.sources.tables import read_table


def clean_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the export for analysis: drop the customer ID, parse and impute total charges, encode the label as 0/1."""
    subscribers_df = read_table(spark, sf_dir, "subscribers")
    return cleaning.clean_export(
        subscribers_df, cleaning.median_charges(subscribers_df)
    )


def approx_median_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing total charges with an approximate median, which avoids sorting a very large export."""
    subscribers_df = read_table(spark, sf_dir, "subscribers").select(
        "row_id", cleaning.TOTAL_CHARGES
    )
    return cleaning.impute_total_charges(
        subscribers_df, cleaning.median_charges(subscribers_df, approximate=True)
    )


def category_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save the export's category dictionary so that scoring uses the same encoding as training."""
    return preparation.save_dictionary(
        read_table(spark, sf_dir, "subscribers"), new_scratch_path(spark, "dictionary")
    )


def encode_cohorts_frozen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode uploaded rows with the training dictionary and count the unseen categories in each row."""
    encoder = encoding.CategoryEncoder(
        encoding.fit_dictionary(read_table(spark, sf_dir, "subscribers"))
    )
    encoded_df = encoder.encode(
        read_table(spark, sf_dir, "cohort_rows").select(
            "upload_id", "row_no", *CATEGORICAL_FEATURES
        )
    )
    return encoded_df.withColumn(
        "unseen_count",
        sum(
            (col(name) == encoding.UNSEEN_CODE).cast("int")
            for name in CATEGORICAL_FEATURES
        ),
    )


def encoding_skew_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows per upload and feature whose encoding would differ from training if refitted on the upload."""
    dictionaries = run_concurrently(
        spark,
        lambda: encoding.fit_dictionary(
            read_table(spark, sf_dir, "cohort_rows"), scope=["upload_id"]
        ),
        lambda: encoding.fit_dictionary(read_table(spark, sf_dir, "subscribers")),
    )
    return encoding.compute_encoding_skew(*dictionaries)


def align_cohort_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assemble uploaded rows into vectors for the oldest bundle, whose features differ from the upload schema."""
    feature_names = Bundle.oldest(
        read_table(spark, sf_dir, "model_bundles")
    ).feature_names
    preprocessed_df = cleaning.preprocess_per_upload(
        read_table(spark, sf_dir, "cohort_rows")
    )
    return preprocessed_df.select(
        "upload_id", "row_no", align_features(feature_names).alias("features")
    )


def preview_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first eight rows and the total row count of each upload."""
    preview_columns = (
        "customer_id",
        "tenure",
        "contract",
        "monthly_charges",
        "total_charges",
    )
    preview_df = cleaning.preview(read_table(spark, sf_dir, "cohort_rows"))
    return preview_df.select(
        "upload_id", "row_no", "preview_no", "rows_detected", *preview_columns
    )


def fit_feature_scaler(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a standard scaler on the processed feature table and save it."""
    return preparation.save_scaler(
        read_table(spark, sf_dir, "training_features"),
        new_scratch_path(spark, "scaler"),
    )


def split_and_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the 64/16/20 train/validation/test matrices, standardised using only the training split's statistics."""
    return preparation.save_matrices(
        read_table(spark, sf_dir, "training_features"),
        new_scratch_path(spark, "matrices"),
    )


def stratified_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out exactly 20% of each class, using a deterministic hash so that an auditor can reproduce the split."""
    return splitting.exact_holdout(
        read_table(spark, sf_dir, "training_features").select("row_id", LABEL)
    )


def unstratified_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out exactly 20% of all rows, without stratifying by class."""
    labels_df = read_table(spark, sf_dir, "training_features").select("row_id", LABEL)
    return splitting.exact_holdout(labels_df, stratify=False)


def random_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out about 20% of the rows, keeping each row's split assignment stable as the table grows."""
    return splitting.stable_holdout(
        read_table(spark, sf_dir, "training_features").select("row_id", LABEL)
    )
