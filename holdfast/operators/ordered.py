"""Running totals, ranks and exact quantiles for groups of any size.

A plain window processes each group in a single task, which fails when one run, upload or feature
dominates the table. Oversized groups are therefore range-partitioned into slices of roughly equal
size. Window functions run within each slice, and the results are adjusted by offsets from the other
slices. Boundaries and offsets have one entry per slice, so their size is bounded by ``MAX_SLICES``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from holdfast.session import materialize_and_aggregate

# Target rows per slice. Slices grow beyond this if their number would otherwise exceed MAX_SLICES.
SLICE_ROWS = 250_000
MAX_SLICES = 65_536

_SAMPLES_PER_SLICE = 32


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    peaks: Sequence[str] = (),
    largest_group: float = math.inf,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, in ascending ``order``.

    Each column in ``sums`` gets ``<name>_before``, its sum over the preceding rows, and
    ``<name>_total``, its sum over the group. Each column in ``peaks`` gets ``<name>_before``, its
    maximum over the preceding rows or null. Rows must be unique on ``keys`` and ``order`` combined.

    The input is materialized and sampled to detect oversized groups, unless ``largest_group`` rules them out.
    """
    rows, boundaries, max_boundaries = df, None, None
    if largest_group > SLICE_ROWS:
        rows, row_count = materialize_and_aggregate(df, count("*"))
        if row_count > SLICE_ROWS:
            boundaries, max_boundaries = _sample_slice_boundaries(
                rows, keys, order, max(SLICE_ROWS, math.ceil(row_count / MAX_SLICES))
            )
    if not max_boundaries:
        return _accumulate_within(rows, keys or [_group(keys)], order, sums, peaks)

    sliced = _with_slice(
        rows.withColumn("_group", _group(keys)), boundaries, order, max_boundaries
    )
    offsets = _compute_slice_offsets(sliced.filter(isnotnull("_cuts")), sums, peaks)
    local_aggregates = _accumulate_within(
        sliced.drop("_group", "_cuts"), [*keys, "_slice"], order, sums, peaks
    )

    adjusted_columns = {
        f"{name}_before": greatest(f"{name}_before", f"_carried.{name}_before")
        for name in peaks
    }
    for column in (
        f"{name}_{suffix}" for name in sums for suffix in ("before", "total")
    ):
        adjusted_columns[column] = col(column) + coalesce(f"_carried.{column}", lit(0))
    joined = local_aggregates.withColumn("_group", _group(keys)).join(
        broadcast(offsets), ["_group", "_slice"], "left"
    )
    return joined.withColumns(adjusted_columns).drop("_group", "_slice", "_carried")


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row number within each group, in ascending ``order``."""
    numbered = with_running_aggregates(
        df.withColumn("_row", lit(1)), keys, order, sums=["_row"]
    )
    return numbered.withColumnRenamed("_row_before", name).drop("_row", "_row_total")


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    probability: float,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the ``count``, ``min``, ``max``, ``sum`` and exact ``quantile`` of the non-null values per group.

    The quantile is interpolated linearly at position ``probability * (count - 1)`` of the sorted values.
    Each row counts as ``weight`` observations.
    """
    values = df.select(*keys, value.alias("value"), lit(weight).alias("rows")).filter(
        isnotnull("value")
    )
    counts = values.groupBy(*keys, "value").agg(F.sum("rows").alias("rows"))
    position = (col("rows_total") - 1) * probability
    group_stats = (
        with_running_aggregates(counts, keys, ["value"], sums=["rows"])
        .groupBy(*keys)
        .agg(
            F.sum("rows").alias("count"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.sum(col("value") * col("rows")).alias("sum"),
            F.max(when(col("rows_before") <= floor(position), col("value"))).alias(
                "lower"
            ),
            F.max(when(col("rows_before") <= ceil(position), col("value"))).alias(
                "upper"
            ),
        )
    )
    lower = col("lower")
    upper = col("upper")
    weight = (col("count") - 1) * probability % 1
    quantile = when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )
    return group_stats.withColumn("quantile", quantile).drop("lower", "upper")


def _group(keys: Sequence[str]) -> Column:
    """Combine ``keys`` into a struct that serves as a null-safe join key, even if ``keys`` is empty."""
    return struct(lit(0).alias("_all"), *keys)


def _accumulate_within(
    rows: DataFrame,
    partition: Sequence[Column | str],
    order: Sequence[str],
    sums: Sequence[str],
    peaks: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition).orderBy(*order)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *[
            coalesce(F.sum(name).over(preceding_frame), lit(0)).alias(f"{name}_before")
            for name in sums
        ],
        *[F.sum(name).over(full_frame).alias(f"{name}_total") for name in sums],
        *[F.max(name).over(preceding_frame).alias(f"{name}_before") for name in peaks],
    )


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], rows_per_slice: int
) -> tuple[DataFrame, int | None]:
    """Return the sorted boundaries (``_cuts``) of each oversized group, and the maximum boundary count of any group.

    Boundaries are chosen by sampling, which affects slice balance but never the result.
    """
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    sample = rows.sample(samples_per_slice / rows_per_slice, seed=0)
    sort_keys = sample.select(
        _group(keys).alias("_group"), struct(*order).alias("position")
    )
    boundaries = (
        sort_keys.withColumn(
            "number",
            row_number().over(Window.partitionBy("_group").orderBy("position")),
        )
        .filter(col("number") % samples_per_slice == 0)
        .groupBy("_group")
        .agg(sort_array(collect_list("position")).alias("_cuts"))
    )
    return materialize_and_aggregate(boundaries, F.max(size("_cuts")))


def _with_slice(
    rows: DataFrame, boundaries: DataFrame, order: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add the ``_slice`` index: the number of the group's boundaries that sort before the row.

    The binary search is unrolled because Spark has no codegen support for lambda functions.
    """
    slice_index = col("_slice")
    sliced = rows.join(broadcast(boundaries), "_group", "left").withColumn(
        "_slice", lit(0)
    )
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        exceeds_boundary = get("_cuts", slice_index + (step - 1)) < struct(*order)
        sliced = sliced.withColumn(
            "_slice", slice_index + when(exceeds_boundary, step).otherwise(0)
        )
    return sliced


def _compute_slice_offsets(
    sliced: DataFrame, sums: Sequence[str], peaks: Sequence[str]
) -> DataFrame:
    """Return one row per slice with the offsets that the group's other slices contribute to each running aggregate."""
    slice_aggregates = sliced.groupBy("_group", "_slice").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in peaks],
    )
    offsets = struct(
        *[f"{name}_before" for name in (*sums, *peaks)],
        *[(col(f"{name}_total") - col(name)).alias(f"{name}_total") for name in sums],
    )
    cumulative = _accumulate_within(
        slice_aggregates, ["_group"], ["_slice"], sums, peaks
    )
    return cumulative.select("_group", "_slice", offsets.alias("_carried"))
