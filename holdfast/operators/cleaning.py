"""Clean, impute and encode raw customer records into numeric model features."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    nullif,
    percentile_approx,
    row_number,
)

from holdfast.functions.numbers import parse_number
from holdfast.functions.text import strict_label
from holdfast.operators.encoding import CategoryEncoder, fit_dictionary
from holdfast.operators.ordered import describe
from holdfast.schema import (
    CATEGORICAL_FEATURES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    require_columns,
)
from holdfast.session import run_concurrently

TOTAL_CHARGES = "total_charges"
PREVIEW_ROWS = 8

_REQUIRED_COLUMNS = ("customer_id", TOTAL_CHARGES, LABEL)
_NON_CATEGORICAL_COLUMNS = ("customer_id", *NUMERIC_FEATURES, LABEL)

# The approximate median's rank error is at most the row count divided by this value.
_MEDIAN_ACCURACY = 10_000


def median_charges(export: DataFrame, *, approximate: bool = False) -> float | None:
    """Return the median of the valid total charges. Approximate mode takes a single pass and avoids a sort."""
    charges = parse_number(col(TOTAL_CHARGES))
    if approximate:
        return export.agg(percentile_approx(charges, 0.5, _MEDIAN_ACCURACY)).first()[0]
    return describe(export, [], charges, 0.5).select("quantile").first()[0]


def impute_total_charges(export: DataFrame, fill_value: float | None) -> DataFrame:
    """Parse total charges, imputing missing or invalid values with ``fill_value`` and flagging them in ``charges_filled``."""
    parsed = export.withColumn(TOTAL_CHARGES, parse_number(col(TOTAL_CHARGES)))
    return parsed.withColumns(
        {
            "charges_filled": isnull(TOTAL_CHARGES),
            TOTAL_CHARGES: coalesce(TOTAL_CHARGES, lit(fill_value)),
        }
    )


def clean_export(export: DataFrame, fill_value: float | None) -> DataFrame:
    """Drop the customer id, parse and impute total charges, and encode the label as 0/1."""
    require_columns(export.columns, _REQUIRED_COLUMNS, "the export")
    cleaned = impute_total_charges(export, fill_value).drop("customer_id")
    non_label_cols = [name for name in cleaned.columns if name != LABEL]
    return cleaned.select(*non_label_cols, strict_label(col(LABEL)).alias(LABEL))


def profile_export(export: DataFrame) -> DataFrame:
    """Return a single row of size, data quality and churn metrics for a raw export."""
    churned = strict_label(col(LABEL))
    return export.agg(
        count("*").alias("row_count"),
        count_distinct(nullif("customer_id", lit(""))).alias("customer_count"),
        count_if(parse_number(col(TOTAL_CHARGES)).isNull()).alias("unusable_charges"),
        count_if(churned == 1).alias("churned"),
        avg(churned).alias("churn_rate"),
    )


@dataclass(frozen=True)
class Preparation:
    """Immutable preprocessing state, fitted on the training export and reused for scoring."""

    categories: list[str]
    dictionary: DataFrame
    median_charges: float | None

    @classmethod
    def fit(cls, export: DataFrame) -> "Preparation":
        """Compute the median total charges and fit the encoding dictionary for categorical string columns."""
        require_columns(export.columns, _REQUIRED_COLUMNS, "the export")
        categorical_cols = [
            name
            for name, sql_type in export.dtypes
            if sql_type == "string" and name not in _NON_CATEGORICAL_COLUMNS
        ]
        fit_tasks = partial(fit_dictionary, export, categorical_cols), partial(
            median_charges, export
        )
        return cls(categorical_cols, *run_concurrently(export.sparkSession, *fit_tasks))

    @cached_property
    def _encoder(self) -> CategoryEncoder:
        return CategoryEncoder(self.dictionary, self.categories)

    def for_training(self, export: DataFrame) -> DataFrame:
        """Return the training table with ``row_id``, numeric features and the label."""
        return self._encoder.encode(
            clean_export(export, self.median_charges).drop("charges_filled")
        )

    def for_scoring(
        self,
        uploads: DataFrame,
        fill_value: float | None = 0.0,
        features: Sequence[str] = FEATURES,
    ) -> DataFrame:
        """Convert uploaded rows to numeric features, processing each row independently.

        Missing or invalid numbers become ``fill_value``, except total charges, which use the fitted median if available.
        """
        encoded = self._encoder.encode(
            _add_missing_columns(uploads, [*features, *self.categories])
        )
        return encoded.withColumns(
            _parse_numeric_features(
                features, self.categories, lit(self.median_charges), fill_value
            )
        )


def preprocess_per_upload(
    uploads: DataFrame,
    features: Sequence[str] = FEATURES,
    categorical_cols: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Convert uploaded rows to numeric features, fitting the category codes and median separately per upload."""
    uploads = _add_missing_columns(
        uploads, [*features, *categorical_cols, TOTAL_CHARGES]
    )
    group_keys = ["upload_id"]
    dictionary, charge_stats = run_concurrently(
        uploads.sparkSession,
        lambda: fit_dictionary(uploads, categorical_cols, group_keys),
        lambda: describe(uploads, group_keys, parse_number(col(TOTAL_CHARGES)), 0.5),
    )
    medians = charge_stats.select(*group_keys, col("quantile").alias("_median"))
    encoded = CategoryEncoder(
        dictionary, categorical_cols, group_keys, per_scope=medians
    ).encode(uploads)
    return encoded.withColumns(
        _parse_numeric_features(features, categorical_cols, col("_median"), 0.0)
    ).drop("_median")


def preview(uploads: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return each upload's first ``limit`` rows, numbered in ``preview_no``, with its row count in ``rows_detected``.

    Spark also applies the limit before the shuffle, so no single task receives all rows of a large upload.
    """
    numbered = uploads.withColumn(
        "preview_no",
        row_number().over(Window.partitionBy("upload_id").orderBy("row_no")),
    )
    row_counts = uploads.groupBy("upload_id").agg(count("*").alias("rows_detected"))
    return numbered.filter(col("preview_no") <= limit).join(row_counts, "upload_id")


def _add_missing_columns(uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    return uploads.withColumns(
        {
            name: lit(None).cast("string")
            for name in columns
            if name not in uploads.columns
        }
    )


def _parse_numeric_features(
    features: Sequence[str],
    categorical_cols: Sequence[str],
    median: Column,
    fill_value: float | None,
) -> dict[str, Column]:
    def parse_and_impute(name: str) -> Column:
        fallbacks = (
            [median, lit(fill_value)] if name == TOTAL_CHARGES else [lit(fill_value)]
        )
        return coalesce(parse_number(col(name)), *fallbacks)

    return {
        name: parse_and_impute(name)
        for name in features
        if name not in categorical_cols
    }
