"""Helpers for building small test corpora. All text is generated from random syllables."""

import random
from collections.abc import Mapping, Sequence
from itertools import product

import duckdb
from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import table_path
from tests.support import assert_same_rows, collect_records, make_df

VOCABULARY = [
    "".join(syllables)
    for syllables in product("ka re mi to su né la vo pi zu ge ha".split(), repeat=3)
]

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    "bucket component_id count end host label lot matches metadata n_items n_tokens n_words node predicted row score "
    "seed seeds shard shards signature size spans start text_hash"
).split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` random words. Sequences from different seeds share no long passages."""
    return random.Random(seed).choices(VOCABULARY, k=count)


def text(seed: int, count: int) -> str:
    """Return the output of ``random_words`` joined with spaces."""
    return " ".join(random_words(seed, count))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Sequence[tuple]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(2)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal names, and one whose name needs quoting."""
    return df.selectExpr(
        "*", *[f"'extra' as `{name}`" for name in [*CONFLICTING_COLUMNS, "a.b c"]]
    )


def assert_matches_corpus_sql(result_df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that ``result_df`` matches the DuckDB query's columns and rows, ignoring extra trailing columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(tables_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert result_df.columns[: expected.num_columns] == expected.column_names
    assert_same_rows(
        collect_records(result_df.select(*expected.column_names)), expected.to_pylist()
    )
