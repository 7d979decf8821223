"""Read the declared tables from a tables directory or a job's input path."""

import json
import re
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
)

from holdfast.functions.numbers import parse_number
from holdfast.functions.periods import in_date_range
from holdfast.operators.joins import Lookup
from holdfast.operators.ordered import with_running_aggregates
from holdfast.schema import (
    FEATURES,
    LABEL,
    TABLES,
    TableSchema,
    column_names,
    to_ddl,
    get_feature_columns,
    quoted,
    require_columns,
)
from holdfast.session import run_concurrently, new_scratch_path
from holdfast.sources import files
from holdfast.sources.csv_files import read_csv, sample_header
from holdfast.sources.folders import DatePartitionedTable, create_empty_df
from holdfast.sources.versioned import VersionedTable, is_versioned

_DAY_NAME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def table_path(tables_dir: str, table: str) -> str:
    """Return the path of a table in ``tables_dir``."""
    return f"{tables_dir}/{table}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read a table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[table])).parquet(
        table_path(tables_dir, table)
    )


def read_input_types(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Map the source column names of a job's input to their types, or to ``None`` for CSV."""
    if _is_csv_input(spark, path):
        return dict.fromkeys(sample_header(spark, path))
    return dict(_read_parquet_table(spark, path).dtypes)


def read_input(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    optional: Collection[str] = (),
    *,
    single_line: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` from CSV, Parquet or a versioned table written by another job.

    Fails if ``path`` has no data files or a column not listed in ``optional`` is missing.
    """
    if _is_csv_input(spark, path):
        return read_csv(spark, path, schema, optional, single_line=single_line)
    df = _read_parquet_table(spark, path)
    source_names = dict(zip(column_names(df.columns, schema), df.columns))
    require_columns(
        source_names, [name for name in schema if name not in optional], path
    )
    present = [name for name in schema if name in source_names]
    return df.selectExpr(
        *[
            f"cast({quoted(source_names[name])} as {schema[name]}) as {quoted(name)}"
            for name in present
        ]
    )


def read_with_row_ids(
    spark: SparkSession, path: str, schema: TableSchema, *, single_line: bool = False
) -> DataFrame:
    """Read a raw export or processed table with row IDs, for use in multiple passes.

    CSV is staged as Parquet so it is parsed only once. If ``row_id`` is missing, rows are numbered from 0
    by file name and position, regardless of how the files are split across tasks.
    """
    df = read_input(spark, path, schema, optional=["row_id"], single_line=single_line)
    if "row_id" not in df.columns:
        indexed_df = add_file_order_index(
            stage_as_parquet(df.select("*", *file_position_columns())), "row_id"
        )
        return indexed_df.select("row_id", *map(quoted, df.columns))
    return stage_as_parquet(df) if _is_csv_input(spark, path) else df


def read_declared_input(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an input using the declared schema of ``table``."""
    schema = TABLES[table]
    return (
        read_with_row_ids(spark, path, schema)
        if "row_id" in schema
        else read_input(spark, path, schema)
    )


def read_export(
    spark: SparkSession, path: str, *, single_line: bool = False
) -> DataFrame:
    """Read a raw export with all of its feature columns, preserving column order.

    Standard columns use their declared types. An extra column is read as a double if its source type is
    numeric or, for CSV, it contains only numbers and empty values. Otherwise it is read as a string.
    """
    declared_types = TABLES["subscribers"]
    source_types = read_input_types(spark, path)
    dtypes = dict(
        zip(column_names(source_types, declared_types), source_types.values())
    )
    schema = {
        name: declared_types.get(name, "double" if _is_numeric(dtype) else "string")
        for name, dtype in dtypes.items()
    }
    df = read_with_row_ids(spark, path, schema, single_line=single_line)
    untyped = {
        name: F.col(quoted(name))
        for name, dtype in dtypes.items()
        if dtype is None and name not in declared_types
    }
    if not untyped:
        return df
    non_numeric_counts = df.agg(
        *[
            count_if((col != "") & parse_number(col).isNull())
            for col in untyped.values()
        ]
    ).first()
    return df.withColumns(
        {
            name: parse_number(untyped[name])
            for name, count in zip(untyped, non_numeric_counts)
            if not count
        }
    )


def infer_processed_schema(spark: SparkSession, path: str) -> TableSchema:
    """Infer a processed table's schema: ``row_id``, its feature columns as doubles, and the label."""
    names = column_names(read_input_types(spark, path), TABLES["subscribers"])
    return {
        "row_id": "bigint",
        **dict.fromkeys(get_feature_columns(names), "double"),
        LABEL: "int",
    }


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """Read a processed table with all of its feature columns, for use in multiple passes."""
    return read_with_row_ids(spark, path, infer_processed_schema(spark, path))


def read_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read only the feature columns of a processed table, for use in a single pass."""
    return read_input(
        spark,
        path,
        dict.fromkeys(
            get_feature_columns(infer_processed_schema(spark, path)), "double"
        ),
    )


def file_position_columns() -> list[Column]:
    """Return each row's source file, split and position. Materialize these before calling ``add_file_order_index``."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_position"),
    ]


def add_file_order_index(
    df: DataFrame, index_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based index in file order within each ``partition_by`` group, sorting only one row per file split.

    Also adds ``_first``, the position of the first row in the same split.
    """
    split_key = ["_file", "_split"]
    splits_df = df.groupBy(*partition_by, *split_key).agg(
        F.count("*").alias("_rows"), F.min("_position").alias("_first")
    )
    offsets_df = with_running_aggregates(
        splits_df, partition_by, split_key, sums=["_rows"]
    ).select(*split_key, "_first", "_rows_before")
    row_index = F.col("_rows_before") + F.col("_position") - F.col("_first")
    return (
        Lookup(offsets_df, split_key)
        .attach(df, "inner")
        .withColumn(index_column, row_index)
        .drop("_rows_before")
    )


def stage_as_parquet(df: DataFrame, folder_per: str | None = None) -> DataFrame:
    """Stage ``df`` as temporary Parquet so later passes over wide rows can use column and partition pruning."""
    staging_dir = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(staging_dir, partitionBy=folder_per)
    return df.sparkSession.read.schema(df.schema).parquet(staging_dir)


def read_logged_features(
    spark: SparkSession,
    path: str,
    start_date: date | None,
    end_date: date | None,
    names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Read ``log_date`` and the feature columns from the production log for a date range.

    The log is either a table with a ``log_date`` column or partitioned by day: ``log_date=yyyy-MM-dd``
    for Parquet, or ``yyyy-MM-dd`` for CSV. Only partitions in the range are read, and each must
    contain every feature.
    """
    feature_schema = dict.fromkeys(names, "double")
    schema = {"log_date": "date", **feature_schema}

    def read_csv_partition(day: date) -> DataFrame:
        return read_csv(spark, f"{path}/{day}", feature_schema).select(
            lit(day).alias("log_date"), "*"
        )

    if csv_days := [
        date.fromisoformat(name)
        for name in files.children(spark, path)
        if _DAY_NAME.fullmatch(name)
    ]:
        selected_days = [
            day for day in csv_days if (start_date or day) <= day <= (end_date or day)
        ]
        read_tasks = [
            partial(read_csv_partition, day)
            for day in selected_days
            if files.find_first_file(spark, f"{path}/{day}", (".csv",))
        ]
        return reduce(
            DataFrame.unionByName,
            run_concurrently(spark, *read_tasks),
            create_empty_df(spark, schema),
        )
    log_table = DatePartitionedTable(spark, path)
    if (
        log_table.days()
        or files.find_first_file(spark, path, (".csv", ".parquet")) is None
    ):
        days = log_table.days(start_date, end_date)
        run_concurrently(
            spark,
            *[
                partial(_require_features, spark, log_table.folder(day), names)
                for day in days
            ],
        )
        return log_table.read(schema, days)
    return read_input(spark, path, schema).filter(
        in_date_range(F.col("log_date"), start_date, end_date)
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: TableSchema
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, to avoid starting Python workers."""
    rows_json = lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        inline(from_json(rows_json, f"array<struct<{to_ddl(schema)}>>"))
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan has too few partitions to use every core."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _read_parquet_table(spark: SparkSession, path: str) -> DataFrame:
    return (
        VersionedTable(spark, path).read()
        if is_versioned(spark, path)
        else spark.read.parquet(path)
    )


def _is_numeric(sql_type: str | None) -> bool:
    return (sql_type or "").partition("(")[0] in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
        "decimal",
    )


def _is_csv_input(spark: SparkSession, path: str) -> bool:
    sample_file = files.find_first_file(spark, path, (".csv", ".parquet"))
    if sample_file is None:
        raise FileNotFoundError(f"no CSV or Parquet files in {path}")
    return sample_file.endswith(".csv")


def _require_features(spark: SparkSession, folder: str, names: Sequence[str]) -> None:
    if sample_file := files.find_first_file(spark, folder, (".parquet",)):
        require_columns(spark.read.parquet(sample_file).columns, names, folder)
