"""Generate a fuzzed copy of the sample tables with edge-case values in about 4% of cells.

The values are deliberately corrupted for the tests. Key columns are unchanged, duplicate rows stay
identical, and non-nullable columns stay non-null.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from holdfast.schema import CATEGORICAL_FEATURES, SERIES_KEYS, TABLES
from holdfast.sources.tables import table_path
from tests.support import INF, NAN, write_parquet

EDGE_CASE_VALUES = {
    "string": [
        *[
            None,
            "",
            " ",
            "nan",
            "null",
            "ALL",
            "unknown",
            "Yes",
            "😀",
            "Ａ",
            "z" * 20_000,
        ],
        *[
            "a,b",
            '"',
            '""',
            "x\ny",
            "x\r\ny",
            "\r",
            "#c",
            "a\\",
            '\\"',
            "\ufeffa",
            "a\0b",
            "\1",
            "\u2028",
        ],
        *["1e400", "-0", "1e-400", " 5 ", "\u00a05", "5\n"],
    ],
    "double": [
        None,
        NAN,
        INF,
        -INF,
        -0.0,
        0.0,
        0.2,
        0.35,
        0.5,
        0.7,
        0.8,
        1.0,
        2_000.0,
        -3.5,
        1e9,
        5e-324,
    ],
    "int": [None, -1, 0, 2, 2**31 - 1, -(2**31)],
    "bigint": [None, 0, -1_500],
}
EDGE_CASE_PARTITION_VALUES = ["", " ", "..", "a/b", "%41", "😀", "x\ny"]

KEYS = {
    "subscribers": ["row_id"],
    "training_features": ["row_id", "churn"],
    "cohort_rows": ["upload_id", "row_no"],
    "vector_lines": ["submission_id", "line_no"],
    "serving_requests": ["request_id"],
    "prediction_log": ["prediction_id"],
    "model_bundles": list(TABLES["model_bundles"]),
    "holdout_scores": ["run_id", "candidate_no", "row_no"],
    "training_runs": ["run_id"],
    "run_files": ["run_id", "file_path"],
    "model_versions": ["model_name", "version_no"],
    "store_files": ["store_path"],
}
NON_NULL_COLUMNS = {
    "training_features": CATEGORICAL_FEATURES,
    "vector_lines": ["input_mode"],
    "metric_points": SERIES_KEYS,
    "training_runs": ["lifecycle_stage", "run_status", "start_ms"],
    "run_files": ["file_text"],
    "model_versions": ["created_ms"],
    "store_files": ["file_text"],
}


def write_fuzzed_tables(tables_dir: str, output_dir: Path) -> str:
    """Write a fuzzed copy of each table with its rows shuffled, and return the output directory."""
    for table in TABLES:
        rows = [
            _fuzz_row(table, row)
            for row in pq.read_table(table_path(tables_dir, table)).to_pylist()
        ]
        random.Random(0).shuffle(rows)
        write_parquet(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def _fuzz_row(table: str, row: dict) -> dict:
    """Fuzz a row in place, seeding the RNG from its content so that duplicate rows stay identical."""
    rng = random.Random(repr(row))
    for column_name, sql_type in TABLES[table].items():
        if column_name in KEYS.get(table, ()) or rng.random() > 0.04:
            continue
        if sql_type in EDGE_CASE_VALUES:
            value = rng.choice(
                EDGE_CASE_PARTITION_VALUES
                if column_name == "experiment_name"
                else EDGE_CASE_VALUES[sql_type]
            )
        else:
            value = row[column_name] + timedelta(days=rng.choice([-9, 3, 21]))
        if value is not None or column_name not in NON_NULL_COLUMNS.get(table, ()):
            row[column_name] = value
    return row
