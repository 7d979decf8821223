"""Helpers for building small tables and comparing results."""

import math
import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.schema import FEATURES, TABLES, to_ddl

NAN, INF = math.nan, math.inf


def sample_tables_dir(scale: str) -> str:
    """Return the sample tables directory for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table_name])))
    )


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and positional rows."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, sql_type: str, values: Iterable
) -> list:
    """Evaluate the expression for each value of column ``x``, preserving input order."""
    result_df = make_df(spark, f"x {sql_type}", [(value,) for value in values]).select(
        expression
    )
    return result_df.toArrow().column(0).to_pylist()


def write_parquet(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to a single Parquet file with the named table's schema and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def write_text(path: Path, text: str) -> None:
    """Write a text file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")


def make_tenure_bundle(bundle_id: int = 1, tenure_threshold: float = 12.0) -> dict:
    """Build a decision stump bundle: margin 2 (probability 0.8808) below the threshold, else -2 (0.1192)."""
    root = {
        "feature_no": FEATURES.index("tenure"),
        "threshold": tenure_threshold,
        "yes_node": 1,
        "no_node": 2,
    }
    nodes = [root, {"leaf_value": 2.0}, {"leaf_value": -2.0}]
    return {
        "bundle_id": bundle_id,
        "saved_at": datetime(2025, 1, 1),
        "feature_names": list(FEATURES),
        "scaler_mean": [0.0] * len(FEATURES),
        "scaler_scale": [1.0] * len(FEATURES),
        "base_margin": 0.0,
        "nodes": [
            {"tree_no": 0, "node_no": node_no, **node}
            for node_no, node in enumerate(nodes)
        ],
    }


def make_customers(noise: float = 0.05, count: int = 400) -> list[dict]:
    """Generate synthetic processed customer rows with many missing values, where low tenure predicts churn."""
    rng = random.Random(8)
    rows = []
    for row_id in range(count):
        tenure = rng.randrange(72)
        churn = rng.randrange(2) if rng.random() < noise else int(tenure < 24)
        charges = rng.choice([None, NAN, rng.uniform(20, 120)])
        rows.append(
            {
                "row_id": row_id,
                "tenure": tenure,
                "monthly_charges": charges,
                "churn": churn,
            }
        )
    return rows


def to_raw_export(rows: list[dict]) -> list[dict]:
    """Convert processed customer rows to the raw export format."""
    raw_fields = {"contract": "One year", "total_charges": "10"}
    return [
        row
        | raw_fields
        | {"customer_id": f"C{row['row_id']}", "churn": ("No", "Yes")[row["churn"]]}
        for row in rows
    ]


def collect_by_key(df: DataFrame, key: str | Sequence[str], *columns: str) -> dict:
    """Collect a dict mapping each unique key to the given columns. A single key or column is not wrapped in a tuple."""

    def get_values(row: dict, names: Sequence[str]):
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    rows = df.toArrow().to_pylist()
    values_by_key = {
        get_values(row, [key] if isinstance(key, str) else key): get_values(
            row, columns
        )
        for row in rows
    }
    assert len(values_by_key) == len(rows), "a key is repeated"
    return values_by_key


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries in a deterministic order."""
    return sorted(df.toArrow().to_pylist(), key=_sort_key)


def accuracy(rows: list[dict], column: str = "churn_probability") -> float:
    """Return the fraction of rows classified correctly at a 0.5 threshold."""
    return float(np.mean([(row[column] > 0.5) == row["churn"] for row in rows]))


def roc_auc(rows: list[dict]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    negatives, positives = (
        [row["churn_probability"] for row in rows if row["churn"] == label]
        for label in (0, 1)
    )
    return float(np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(tables_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(tables_dir, sql)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_records(result_df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys() and all(
            _values_match(actual_row[name], expected_row[name]) for name in expected_row
        ), f"found {actual_row}, expected {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_key(row: dict) -> list[str]:
    """Build a sort key with exact values first, so floating-point noise can only affect tie-breaking."""
    values = [value for _, value in sorted(row.items())]
    return [
        repr(value)
        for value in sorted(values, key=lambda value: isinstance(value, float | list))
    ]
