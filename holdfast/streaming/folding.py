"""Incremental per-period aggregates, stored in a table that merges each micro-batch exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.functions.periods import epoch_seconds
from holdfast.session import materialize_and_aggregate
from holdfast.sources.versioned import VersionedTable

# Period start in epoch seconds. Unlike timestamp_ntz, this supports Parquet predicate pushdown.
START_COLUMN = "start_second"


class PeriodAggregateTable:
    """A table of aggregates keyed by ``period_column`` and ``key``.

    ``merge_exprs`` maps each stored column to its merge aggregate; ``derived_columns`` are computed from the results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_column: str,
        key: Sequence[str],
        merge_exprs: Mapping[str, Column],
        derived_columns: dict[str, Column] | None = None,
    ):
        self._table = VersionedTable(spark, path, [START_COLUMN, period_column, *key])
        self._time = period_column
        self._merge = merge_exprs
        self._derived = derived_columns or {}

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the aggregates. An optional ``predicate`` on the key or ``START_COLUMN`` is pushed down to the scan."""
        df = self._table.read()
        return (df if predicate is None else df.filter(predicate)).drop(START_COLUMN)

    def fold(
        self, batch_df: DataFrame, batch_id: int, touched: Column | None = None
    ) -> None:
        """Merge a batch's partial aggregates into the table, skipping batches that are already committed.

        Reads only stored periods matching ``touched`` or, by default, those from the batch's earliest period onward.
        """
        if self._table.has_batch(batch_id):
            return
        batch_df = batch_df.withColumn(START_COLUMN, epoch_seconds(col(self._time)))
        key = self._table.key
        if self._table.exists:
            batch_df, min_start = materialize_and_aggregate(
                batch_df, F.min(START_COLUMN)
            )
            existing_df = self._table.read().filter(
                col(START_COLUMN) >= lit(min_start) if touched is None else touched
            )
            combined_df = batch_df.unionByName(
                existing_df.drop(*self._derived).join(batch_df, key, "left_semi")
            )
            merged_df = combined_df.groupBy(*key).agg(
                *[expr.alias(name) for name, expr in self._merge.items()]
            )
            batch_df = merged_df.select(*batch_df.columns)
        self._table.upsert(batch_df.withColumns(self._derived), batch_id=batch_id)
