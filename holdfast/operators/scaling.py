"""Standard (z-score) feature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, transform, when

from holdfast.functions.numbers import finite_or_null
from holdfast.operators.features import (
    COUNT,
    MEAN,
    POPULATION_STD,
    ROW_COUNT,
    feature_moments,
)
from holdfast.schema import FEATURES


def compute_scaler_statistics(
    df: DataFrame, features: Sequence[str] = FEATURES, **extra_statistics: str
) -> DataFrame:
    """Compute each feature's mean and population standard deviation. Constant or empty features get a scale of 1."""
    statistics = {
        "value_count": COUNT,
        "mean_value": MEAN,
        "std_value": POPULATION_STD,
        **extra_statistics,
    }
    moments_df = feature_moments(df, features, **statistics)
    return moments_df.withColumn(
        "scale_value", when(col("std_value") > 0, col("std_value")).otherwise(1.0)
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted standard scaler and its expected feature order."""

    feature_names: list[str]
    mean: list[float | None]
    scale: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        """Fit the scaler on the finite values of ``df``."""
        return cls.fit_and_count(df, features)[0]

    @classmethod
    def fit_and_count(
        cls, df: DataFrame, features: Sequence[str] = FEATURES
    ) -> tuple["Scaler", int]:
        """Fit the scaler and count the rows in a single pass."""
        stats = sorted(
            compute_scaler_statistics(df, features, row_count=ROW_COUNT).collect(),
            key=lambda row: row.feature_no,
        )
        columns = (
            [row[column] for row in stats]
            for column in ("feature_name", "mean_value", "scale_value")
        )
        return cls(*columns), stats[0].row_count if stats else 0

    def standardise(self, vector: Column, upper_bound: float | None = None) -> Column:
        """Scale the vector. Elements are null where the input is missing or the feature had no values to fit.

        If ``upper_bound`` is set, it replaces those nulls and caps all other elements. Uses ``transform``
        because one expression per feature would generate a method too large for the JVM to compile.
        """
        mean = lit(self.mean)
        scale = lit(self.scale)
        max_value = lit(upper_bound)
        return transform(
            vector,
            lambda value, index: least(
                (finite_or_null(value) - mean[index]) / scale[index], max_value
            ),
        )
