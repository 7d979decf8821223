"""Readers and writers for tables partitioned by date, upload or run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from holdfast.schema import TableSchema, to_ddl
from holdfast.sources import files


def repartition_for_write(
    df: DataFrame, partition_columns: Sequence[str], sort_column: str | None = None
) -> DataFrame:
    """Rebalance ``df`` so each small partition is written as one file and large ones are split across tasks."""
    rebalanced_df = df.hint("rebalance", *partition_columns)
    return (
        rebalanced_df.sortWithinPartitions(*partition_columns, sort_column)
        if sort_column
        else rebalanced_df
    )


def partition_overwrite_writer(
    df: DataFrame, *partition_columns: str
) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in ``df``."""
    return (
        df.write.partitionBy(*partition_columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def create_empty_df(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(sql_type).alias(name) for name, sql_type in schema.items()]
    )


class DatePartitionedTable:
    """A Parquet table partitioned by date into ``<day_column>=yyyy-MM-dd`` directories."""

    def __init__(self, spark: SparkSession, path: str, day_column: str = "log_date"):
        self.spark = spark
        self.path = path
        self.day_column = day_column

    def folder(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def days(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> list[date]:
        """List existing partition dates from ``start_date`` to ``end_date``, inclusive."""
        prefix = f"{self.day_column}="
        partition_names = [
            name
            for name in files.children(self.spark, self.path)
            if name.startswith(prefix)
        ]
        existing_days = [
            date.fromisoformat(name.removeprefix(prefix)) for name in partition_names
        ]
        return [
            day
            for day in existing_days
            if (start_date or date.min) <= day <= (end_date or date.max)
        ]

    def read(
        self, schema: TableSchema, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read only the partitions for ``days``, or all partitions by default. Missing partitions are skipped."""
        existing_days = set(self.days())
        selected_days = (
            existing_days if days is None else existing_days.intersection(days)
        )
        if not selected_days:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.path)
        return reader.parquet(*map(self.folder, sorted(selected_days))).select(*schema)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``."""
        partition_overwrite_writer(
            repartition_for_write(df, [self.day_column]), self.day_column
        ).parquet(self.path)


class BatchPartitionedTable:
    """An append-only Parquet table for streaming output, with one partition per micro-batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A replayed batch overwrites its own partition, avoiding duplicates."""
        partition_overwrite_writer(
            df.withColumn("batch_id", lit(batch_id)), "batch_id"
        ).parquet(self.path)

    def read(self, schema: TableSchema) -> DataFrame:
        """Read all batch partitions."""
        if not files.children(self.spark, self.path):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path).select(*schema)
