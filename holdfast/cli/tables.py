"""Commands for inspecting data: run predefined queries and export stored tables."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans import (
    drift,
    evaluation,
    monitoring,
    preparation,
    runs,
    scoring,
    streams,
    training,
)
from holdfast.sources.csv_files import write_csv
from holdfast.sources.versioned import VersionedTable

QUERIES = {
    name: query_fn
    for module in (
        preparation,
        training,
        evaluation,
        scoring,
        drift,
        monitoring,
        runs,
        streams,
    )
    for name, query_fn in inspect.getmembers(module, inspect.isfunction)
    if query_fn.__module__ == module.__name__ and not name.startswith("_")
}


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query on a directory of tables and optionally write the result to a new directory."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, tables)
    if not output:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def export_table(
    spark: SparkSession, table: str, output: str, csv: bool = False
) -> None:
    """Export the current snapshot of a versioned table to a new directory as plain Parquet or CSV."""
    df = VersionedTable(spark, table).read()
    if csv:
        write_csv(df, output)
    else:
        df.write.parquet(output)


COMMANDS = (query, export_table)
