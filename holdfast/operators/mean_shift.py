"""Lightweight drift detection: flags features whose mean shifts by more than two baseline standard deviations."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    format_string,
    isnull,
    lit,
    nanvl,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from holdfast.functions.numbers import parse_number, round_for_report
from holdfast.operators.features import (
    COUNT,
    MEAN,
    ROW_COUNT,
    SAMPLE_STD,
    feature_moments,
    feature_statistics,
)
from holdfast.operators.splitting import seeded_sample
from holdfast.schema import FEATURES, NUMERIC_FEATURES, require_columns

# Drift thresholds: the mean shift of a feature (in standard deviations) and the share of drifted features in a day.
MAX_MEAN_SHIFT = 2.0
DRIFT_SHARE_THRESHOLD = 0.20

# Synthetic data for days without a log: the baseline sample size and the scale factor applied to tenure.
SYNTHETIC_DRIFT_ROWS = 500
SYNTHETIC_TENURE_FACTOR = 1.5


def compute_baseline_moments(
    baseline: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each numeric feature in the baseline."""
    numeric_features = _get_numeric_features(baseline, features, "the baseline")
    moments = feature_moments(
        baseline,
        numeric_features,
        baseline_count=COUNT,
        baseline_mean=MEAN,
        baseline_std=SAMPLE_STD,
    )
    return moments.drop("feature_no")


def compute_current_means(
    current: DataFrame, by: str = "log_date", features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the count and mean per group and numeric feature. Supports streaming DataFrames."""
    statistics = {"row_count": ROW_COUNT, "current_count": COUNT, "current_mean": MEAN}
    return feature_statistics(
        current,
        _get_numeric_features(current, features, "the data to check"),
        [by],
        **statistics
    )


def compare_means(moments: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``mean_shift`` and ``drifted`` to the output of ``compute_current_means``. Undefined shifts count as no drift."""
    shift = try_divide(
        F.abs(col("current_mean") - col("baseline_mean")), col("baseline_std")
    )
    drifted = coalesce(nanvl(shift, lit(0.0)) > MAX_MEAN_SHIFT, lit(False))
    return means.join(broadcast(moments), "feature_name").withColumns(
        {"mean_shift": shift, "drifted": drifted}
    )


def compute_mean_shifts(
    baseline: DataFrame,
    current: DataFrame,
    by: str = "log_date",
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the mean shift of each numeric feature per group of ``current``, scanning each input once."""
    return compare_means(
        compute_baseline_moments(baseline, features),
        compute_current_means(current, by, features),
    )


def drifted_features() -> Column:
    """Aggregate per-feature rows into a sorted array of drifted feature names."""
    return sort_array(collect_list(when(col("drifted"), col("feature_name")))).alias(
        "drifted_features"
    )


def summarise_shifts(
    shifts: DataFrame,
    by: str = "log_date",
    threshold: float = DRIFT_SHARE_THRESHOLD,
    total_columns: int = len(FEATURES),
) -> DataFrame:
    """Return each group's drifted features and their share of all features, including non-numeric ones."""
    drift_share = size("drifted_features") / total_columns
    return (
        shifts.groupBy(by, "row_count")
        .agg(drifted_features())
        .withColumns(
            {
                "drifted_columns": size("drifted_features"),
                "total_columns": lit(total_columns),
                "drift_share": round_for_report(drift_share),
                "drift_detected": drift_share > threshold,
            }
        )
    )


def detect_upload_drift(export: DataFrame, uploads: DataFrame) -> DataFrame:
    """Summarise the drift of each raw upload against the raw export. Invalid values are ignored, not imputed."""
    shifts = compute_mean_shifts(
        _with_parsed_numbers(export), _with_parsed_numbers(uploads), "upload_id"
    )
    return summarise_shifts(shifts, "upload_id")


def fill_missing_days(
    daily_summaries: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Return a summary for every calendar day in the range, with ``day_status`` set to 'ok' or 'no_data'."""
    date_range = daily_summaries.agg(
        coalesce(lit(start_date), F.min("log_date"), lit(end_date)).alias("first"),
        coalesce(lit(end_date), F.max("log_date"), lit(start_date)).alias("last"),
    )
    calendar = date_range.filter("first <= last").select(
        explode(sequence("first", "last")).alias("log_date")
    )
    return calendar.join(daily_summaries, "log_date", "left").select(
        "log_date",
        when(isnull("row_count"), "no_data").otherwise("ok").alias("day_status"),
        coalesce("row_count", lit(0)).alias("row_count"),
        "drifted_columns",
        "total_columns",
        "drift_share",
        "drift_detected",
    )


def build_alert_messages(
    daily_summaries: DataFrame, report_path: Column | None = None
) -> DataFrame:
    """Build an alert message for each daily summary, including the path of the full report if available."""
    percent = F.round(100 * col("drifted_columns") / col("total_columns"), 1)
    lines = daily_summaries.select(
        "log_date",
        array_join("drifted_features", ",").alias("drifted_features"),
        format_string("Drift Share: %.1f%%", percent).alias("share_line"),
        format_string(
            "Drifted Columns: %d / %d", "drifted_columns", "total_columns"
        ).alias("columns_line"),
    )
    message = concat_ws(
        "\n",
        concat(
            lit("The churn model's inputs drifted on "), col("log_date").cast("string")
        ),
        "share_line",
        "columns_line",
        concat(lit("Features: "), "drifted_features"),
        concat(lit("Full report: "), lit(report_path)),
        lit("Please review the data and consider retraining."),
    )
    return lines.withColumn("message_text", message)


def generate_synthetic_drift(baseline: DataFrame) -> DataFrame:
    """Return a baseline sample with injected drift, to exercise monitoring on days without a log."""
    sample = seeded_sample(baseline, SYNTHETIC_DRIFT_ROWS)
    scaled_columns = (
        {"tenure": col("tenure") * SYNTHETIC_TENURE_FACTOR}
        if "tenure" in baseline.columns
        else {}
    )
    return sample.withColumns(scaled_columns)


def _get_numeric_features(
    df: DataFrame, features: Sequence[str], source: str
) -> list[str]:
    require_columns(df.columns, features, source)
    return [
        name for name in features if isinstance(df.schema[name].dataType, NumericType)
    ]


def _with_parsed_numbers(df: DataFrame) -> DataFrame:
    string_columns = [
        name
        for name, sql_type in df.dtypes
        if name in NUMERIC_FEATURES and sql_type == "string"
    ]
    return df.withColumns({name: parse_number(col(name)) for name in string_columns})
