"""Deterministic dataset splits and samples.

Rows are assigned by a hash of their id and the seed, never by their position in a partition, so
results are reproducible across task retries, clusters and any tool that can compute MD5.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    conv,
    floor,
    lit,
    md5,
    posexplode,
    row_number,
    struct,
    substring,
    when,
)

from holdfast.schema import LABEL

SEED = 42
HOLDOUT_FRACTION = 0.2
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

_BUCKET_DIGITS = 4


def exact_split(
    df: DataFrame,
    fractions: Mapping[str, float],
    *,
    stratify: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split_name``, with split sizes exact to the nearest row (per churn class, if stratified).

    In hash order, each split takes its fraction of the rows not assigned to earlier splits; the
    remainder is the training set. Only the boundary row of each split is computed, and rows are
    assigned by comparing against it, so the full table is neither sorted nor shuffled.
    """
    stratum = col(LABEL).eqNullSafe(1) if stratify else lit(True)
    hashed_df = df.withColumns({"_stratum": stratum, "_digest": _row_hash(seed)})
    sort_key = struct("_digest", "row_id")
    split_name = lit(TRAIN)
    for boundary in sorted(
        _find_split_boundaries(hashed_df, list(fractions.values())),
        key=lambda row: -row.set_no,
    ):
        boundary_key = struct(
            lit(boundary["_digest"]).alias("_digest"),
            lit(boundary.row_id).alias("row_id"),
        )
        is_within_boundary = (col("_stratum") == boundary["_stratum"]) & (
            sort_key <= boundary_key
        )
        split_name = when(
            is_within_boundary, list(fractions)[boundary.set_no]
        ).otherwise(split_name)
    return hashed_df.withColumn("split_name", split_name).drop("_stratum", "_digest")


def split_train_validation_test(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Apply the stratified 64/16/20 train/validation/test split used for training."""
    return exact_split(
        df, {TEST: HOLDOUT_FRACTION, VALIDATION: HOLDOUT_FRACTION}, seed=seed
    )


def exact_holdout(
    df: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    *,
    stratify: bool = True,
    seed: int = SEED,
) -> DataFrame:
    """Add ``is_test``, true for exactly ``fraction`` of each class or, if not stratified, of all rows."""
    split_df = exact_split(df, {TEST: fraction}, stratify=stratify, seed=seed)
    return split_df.withColumn("is_test", in_split(TEST)).drop("split_name")


def stable_holdout(
    df: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true with probability ``fraction``. Assignments stay the same as the table grows."""
    uniform = conv(substring(_row_hash(seed), 1, 12), 16, 10).cast("bigint") / 16**12
    return df.withColumn("is_test", uniform < fraction)


def seeded_sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement."""
    return df.orderBy(_row_hash(seed), "row_id").limit(size)


def in_split(name: str) -> Column:
    """Return whether a row belongs to the named split."""
    return col("split_name") == name


def _row_hash(seed: int) -> Column:
    return md5(concat(col("row_id").cast("string"), lit(f"|{seed}")))


def _find_split_boundaries(hashed_df: DataFrame, fractions: list[float]) -> list[Row]:
    """Return the last row of each split in each stratum, in hash order.

    Hashes are uniformly distributed, so bucketing by hash prefix gives evenly sized buckets. The
    cumulative counts locate the bucket where each split ends, and only those buckets are ranked.
    """
    bucket = substring("_digest", 1, _BUCKET_DIGITS).alias("bucket")
    keys_df = hashed_df.select("_stratum", "_digest", "row_id", bucket)
    stratum_window = Window.partitionBy("_stratum")
    histogram_df = keys_df.groupBy("_stratum", "bucket").count()
    histogram_df = histogram_df.withColumns(
        {
            "before": F.sum("count").over(stratum_window.orderBy("bucket"))
            - col("count"),
            "total": F.sum("count").over(stratum_window),
        }
    )
    end_offsets = [lit(0)]
    for fraction in fractions:
        end_offsets.append(
            end_offsets[-1] + floor((col("total") - end_offsets[-1]) * fraction + 0.5)
        )
    boundary_buckets_df = (
        histogram_df.select(
            "*", posexplode(array(*end_offsets[1:])).alias("set_no", "end")
        )
        .withColumn("place", col("end") - col("before"))
        .filter(col("place").between(1, col("count")))
        .select("_stratum", "bucket", "set_no", "place")
    )
    rank = row_number().over(
        Window.partitionBy("_stratum", "set_no").orderBy("_digest", "row_id")
    )
    ranked_df = keys_df.join(
        broadcast(boundary_buckets_df), ["_stratum", "bucket"]
    ).withColumn("rank", rank)
    return ranked_df.filter("rank = place").collect()
