"""Drift queries that compare the prediction log and raw uploads against the training data."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs import drift as jobs
from holdfast.operators import distributions, mean_shift, traffic
from holdfast.operators.distributions import SAMPLE_SIZE_COLUMNS, Histograms
from holdfast.schema import CONTINUOUS_FEATURES, DISCRETE_FEATURES, BINARY_FEATURES
from holdfast.session import new_scratch_path
from holdfast.sources.stores import MonitoringStore
from holdfast.sources.tables import read_table, table_path


def daily_drift_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the appropriate drift test per day and feature, adding each day's drift status and alert decision."""
    paths = table_path(sf_dir, "training_features"), table_path(
        sf_dir, "prediction_log"
    )
    return jobs.report_drift(spark, *paths, _create_scratch_store(spark))


def drift_mean_shift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean shift per day and feature, in baseline standard deviations."""
    shifts_df = mean_shift.compute_mean_shifts(*_read_baseline_and_log(spark, sf_dir))
    return shifts_df.select(
        *SAMPLE_SIZE_COLUMNS,
        "baseline_mean",
        "baseline_std",
        "current_mean",
        "mean_shift",
        "drifted"
    )


def drift_wasserstein(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact Wasserstein-1 distance per day and continuous feature."""
    return distributions.wasserstein(
        Histograms.of(*_read_baseline_and_log(spark, sf_dir), CONTINUOUS_FEATURES)
    )


def drift_ks_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test per day and continuous feature."""
    return distributions.kolmogorov_smirnov(
        Histograms.of(*_read_baseline_and_log(spark, sf_dir), CONTINUOUS_FEATURES)
    )


def drift_jensen_shannon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance per day and discrete feature."""
    return distributions.jensen_shannon(
        Histograms.of(*_read_baseline_and_log(spark, sf_dir), DISCRETE_FEATURES)
    )


def drift_chi_square(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the chi-square test per day and discrete feature."""
    return distributions.chi_square(
        Histograms.of(*_read_baseline_and_log(spark, sf_dir), DISCRETE_FEATURES)
    )


def drift_proportion_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the two-proportion z-test per day and binary feature."""
    return distributions.run_proportion_test(
        *_read_baseline_and_log(spark, sf_dir), BINARY_FEATURES
    )


def approx_drift_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distribution distances per day and continuous feature from quantile summaries."""
    return jobs.estimate_drift(
        *_read_baseline_and_log(spark, sf_dir),
        new_scratch_path(spark, "baseline-summary")
    )


def drift_alert_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store and return an alert for each day on which more than 20% of the features drifted."""
    return jobs.record_alerts(
        *_read_baseline_and_log(spark, sf_dir), _create_scratch_store(spark)
    )


def drift_to_alarm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the drift alarm episodes triggered by the prediction log."""
    return jobs.trace_alarm_episodes(
        *_read_baseline_and_log(spark, sf_dir), _create_scratch_store(spark)
    )


def drift_and_accuracy_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join daily drifted feature counts with observed accuracy to show whether drift degrades the model."""
    baseline_df, log_df = _read_baseline_and_log(spark, sf_dir)
    labelled_df = traffic.label_predictions(
        log_df, traffic.build_label_lookup(read_table(spark, sf_dir, "subscribers"))
    )
    daily_drift_df = mean_shift.summarise_shifts(
        mean_shift.compute_mean_shifts(baseline_df, log_df)
    )
    joined_df = daily_drift_df.join(
        traffic.compute_accuracy_by(labelled_df, ["log_date"]), "log_date", "left"
    )
    return joined_df.select(
        "log_date", "drifted_columns", "labelled_rows", "accuracy"
    ).fillna({"labelled_rows": 0})


def drift_fallback_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the fallback sample used when a day has no production data."""
    return jobs.generate_fallback_traffic(
        read_table(spark, sf_dir, "training_features")
    )


def cohort_drift_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check raw uploads against the raw export for numeric drift, such as values in the wrong units."""
    export_df = read_table(spark, sf_dir, "subscribers")
    uploads_df = read_table(spark, sf_dir, "cohort_rows")
    drift_df = mean_shift.detect_upload_drift(export_df, uploads_df)
    return drift_df.select(
        "upload_id", "row_count", "drifted_columns", "drift_share", "drift_detected"
    )


def _read_baseline_and_log(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "training_features"), read_table(
        spark, sf_dir, "prediction_log"
    )


def _create_scratch_store(spark: SparkSession) -> MonitoringStore:
    return MonitoringStore(spark, new_scratch_path(spark, "drift"))
