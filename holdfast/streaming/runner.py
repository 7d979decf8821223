"""Helpers for reading file streams and running ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdfast.schema import TABLES, to_ddl
from holdfast.sources import files
from holdfast.sources.folders import create_empty_df


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the table's declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLES[table_name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The streaming file source rejects a single file path, so use a glob that matches only that file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return reader.parquet(path)


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    every: str | None,
    output_mode: str = "append",
) -> None:
    """Process the available data and return, or keep running if ``every`` gives a trigger interval such as '1 minute'.

    The checkpoint is stored under ``output_path``. An uncommitted batch is replayed on restart, so
    ``process_batch`` must be idempotent. If no data has ever arrived, it is called with an empty
    batch and batch ID -1 so that its output tables are still created.
    """
    spark = stream_df.sparkSession
    checkpoint_path = f"{output_path}/progress"
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.children(spark, f"{checkpoint_path}/commits"):
        process_batch(create_empty_df(spark, dict(stream_df.dtypes)), -1)
