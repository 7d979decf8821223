"""Many-to-one lookup joins that handle any table size and key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from holdfast.schema import quoted
from holdfast.session import materialize_and_aggregate

BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 200
SALTS = 512

_FIELD_BYTES = 16
_VARIABLE_WIDTH_TYPES = ("string", "binary", "variant", "array", "map", "struct")
# Hot keys are detected by sampling, which affects partition balance but never the join result.
_SAMPLE_FRACTION = 0.01


class Lookup:
    """A lookup table with one row per key, materialized and sized once for reuse across joins."""

    def __init__(self, table: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self._table, size_bytes = materialize_and_aggregate(
            table, F.sum(_estimate_row_bytes(table))
        )
        self._fits_in_memory = (size_bytes or 0) <= BROADCAST_BYTES

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Filter a large lookup to the keys in ``rows`` if they can be broadcast. The table is scanned but not shuffled."""
        if self._fits_in_memory:
            return self
        key_lookup = Lookup(rows.select(*self._key).distinct(), self._key)
        return (
            Lookup(key_lookup.attach(self._table, "inner"), self._key)
            if key_lookup._fits_in_memory
            else self
        )

    def attach(
        self, rows: DataFrame, how: str = "left", keys: DataFrame | None = None
    ) -> DataFrame:
        """Add the lookup table's columns to ``rows`` with a left or inner join.

        A small table is broadcast. Otherwise a sort-merge join is used, with hot keys salted to
        spread their rows across tasks and their lookup rows replicated for each salt.
        Pass ``keys`` for hot key detection if it has the same join keys as ``rows`` and is cheaper to compute.
        """
        if self._fits_in_memory:
            return rows.join(broadcast(self._table), self._key, how)
        key_hash = xxhash64(*self._key)
        sample = (rows if keys is None else keys).sample(_SAMPLE_FRACTION, seed=0)
        key_counts = (
            sample.groupBy(key_hash.alias("fingerprint")).count().orderBy(desc("count"))
        )
        is_hot = key_hash.isin([row.fingerprint for row in key_counts.take(HOT_KEYS)])
        # Salting by row hash keeps partitioning deterministic across task retries.
        # Exact duplicates get the same salt, so callers deduplicate first.
        row_hash = xxhash64(*[quoted(name) for name in rows.columns])
        salted = rows.withColumn(
            "_salt", when(is_hot, pmod(row_hash, lit(SALTS))).otherwise(0).cast("int")
        )
        salts = sequence(lit(0), when(is_hot, SALTS - 1).otherwise(0))
        replicated = self._table.withColumn("_salt", explode(salts))
        return salted.join(replicated.hint("merge"), [*self._key, "_salt"], how).drop(
            "_salt"
        )


def _estimate_row_bytes(table: DataFrame) -> Column:
    size_bytes = lit(_FIELD_BYTES * len(table.columns)).cast("bigint")
    for name, sql_type in table.dtypes:
        if sql_type.startswith(_VARIABLE_WIDTH_TYPES):
            size_bytes += coalesce(
                octet_length(col(quoted(name)).cast("string")), lit(0)
            )
    return size_bytes
