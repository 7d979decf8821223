"""Helpers for reading corpus tables and preparing them as operator input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, xxhash64

from holdfast.sources.tables import ensure_min_parallelism, table_path

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    At Spark's default of 64 MB, both the JVM and Python buffer more than a small executor can spare. This modifies the
    session config, so it should be called by jobs, never by operators.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, "4m")


def read_corpus(
    spark: SparkSession, tables_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(table_path(tables_dir, table))


def read_repartitioned(
    spark: SparkSession, tables_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table, repartitioning it if it has too few files to use all cores."""
    return ensure_min_parallelism(read_corpus(spark, tables_dir, table))


def id_and_text() -> list[Column]:
    """Return ``doc_id`` and ``text``, cast to the types operators expect. Operators ignore all other columns."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    ]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", rank_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``rank_by`` values for each id.

    The id column is checked for duplicates first, to avoid shuffling the text when ids are already unique.
    """
    df = df.filter(col(key).isNotNull())
    if not df.groupBy(key).count().filter(col("count") > 1).count():
        return df
    row_struct = struct(*df.columns)
    top_row = max_by(row_struct, struct(*rank_by, xxhash64(row_struct.cast("string"))))
    return df.groupBy(key).agg(top_row.alias("greatest")).select("greatest.*")


def sum_column(df: DataFrame, column: Column | str) -> int:
    """Return the sum of a column, or zero for an empty DataFrame."""
    return df.agg(F.sum(column)).first()[0] or 0
