"""Statistics for multiple numeric features, computed in a single pass with one small shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, get, lit, posexplode

from holdfast.functions.numbers import finite_or_null
from holdfast.functions.vectors import align_features
from holdfast.schema import quoted

# SQL aggregate templates. Merging partial aggregates can give a constant column a tiny nonzero standard
# deviation that is unsafe to divide by, so constant columns are detected with min = max.
ROW_COUNT = "count(*)"
COUNT = "count({value})"
MEAN = "avg({value})"
POPULATION_STD = "if(min({value}) = max({value}), 0D, stddev_pop({value}))"
SAMPLE_STD = (
    "if(min({value}) = max({value}) and count({value}) > 1, 0D, stddev_samp({value}))"
)


def feature_statistics(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = (), **statistics: str
) -> DataFrame:
    """Return one row per group and feature, with ``feature_name``, ``feature_no`` and the named statistics.

    Each statistic is a SQL aggregate over ``{value}``, which is null for non-finite values. Each group is
    aggregated into one wide row before unpivoting. Empty input yields no rows. Supports streaming DataFrames.
    """
    value_columns = {
        f"_value_{index}": finite_or_null(col(quoted(name)).cast("double"))
        for index, name in enumerate(features)
    }

    def build_struct_sql(value: str) -> str:
        return f"struct({', '.join(f'{sql.format(value=value)} as {name}' for name, sql in statistics.items())})"

    # With no features, a null placeholder gives the empty array its element type.
    structs_sql = ", ".join(map(build_struct_sql, value_columns or ["double(null)"]))
    summaries = expr(
        f"slice(array({structs_sql}), 1, if(count(*) > 0, {len(features)}, 0))"
    ).alias("_summaries")
    wide = rows.withColumns(value_columns).groupBy(*by).agg(summaries)
    unpivoted = wide.select(
        *by, posexplode("_summaries").alias("feature_no", "_summary")
    )
    return unpivoted.select(*by, feature_name(features), "feature_no", "_summary.*")


def feature_moments(
    rows: DataFrame, features: Sequence[str], **statistics: str
) -> DataFrame:
    """Compute per-feature statistics over all rows, for statistics that include a standard deviation.

    These need more aggregation buffer fields than whole-stage codegen supports, so unpivoting first is faster.
    """
    aggregates = [
        expr(sql.format(value="value")).alias(name) for name, sql in statistics.items()
    ]
    summaries = _unpivot_features(rows, features).groupBy("feature_no").agg(*aggregates)
    return summaries.select(feature_name(features), "feature_no", *statistics)


def value_counts(
    rows: DataFrame, features: Sequence[str], count_column: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per group, ``feature_name`` and ``value``. Non-finite values are treated as null."""
    grouped = _unpivot_features(rows, features, by).groupBy(*by, "value", "feature_no")
    return grouped.agg(count("*").alias(count_column)).select(
        *by, "value", feature_name(features), count_column
    )


def feature_name(features: Sequence[str]) -> Column:
    """Map ``feature_no`` to its feature name. Grouping by index is cheaper than grouping by name."""
    return get(lit(list(features)), col("feature_no")).alias("feature_name")


def _unpivot_features(
    rows: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    unpivoted = rows.select(
        *by, posexplode(align_features(features, features)).alias("feature_no", "value")
    )
    return unpivoted.withColumn("value", finite_or_null(col("value")))
