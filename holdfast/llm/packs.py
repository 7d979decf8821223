"""Pack many small records into a few binary rows to reduce shuffle overhead.

A corpus has hundreds of shingles per document. Shuffling them as individual Spark rows would cost several times
their size, so each task sends its records for a bucket as a single row of packed columns.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

from holdfast.llm.arrays import to_binary_array, get_byte_buffers, runs

BUCKET_BYTES = 16 * 2**20


class RecordLayout:
    """A fixed-width record layout. Group the packed rows by ``bucket`` to co-locate records with the same hash."""

    def __init__(self, **fields: DTypeLike):
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self._record_bytes = sum(dtype.itemsize for dtype in self._fields.values())
        self.schema = ", ".join(["bucket long", *[f"{name} binary" for name in fields]])

    def bucket_count(self, spark: SparkSession, records: int) -> int:
        """Return the number of buckets needed to use every shuffle partition and keep each near ``BUCKET_BYTES``."""
        return max(
            shuffle_partitions(spark), records * self._record_bytes // BUCKET_BYTES + 1
        )

    def pack(
        self, hashes: np.ndarray, bucket_count: int, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Hash-partition the records and pack each non-empty bucket into one row."""
        buckets = (hashes % np.uint64(bucket_count)).astype(
            np.min_scalar_type(bucket_count)
        )
        order = np.argsort(buckets, kind="stable")
        offsets = runs(buckets[order])
        packed = {"bucket": buckets[order[offsets[:-1]]].astype(np.int64)}
        for (name, dtype), column in zip(self._fields.items(), columns, strict=True):
            packed[name] = to_binary_array(
                column[order].astype(dtype.base, copy=False), offsets * dtype.itemsize
            )
        return pa.record_batch(packed)

    def unpack(self, rows: pa.Table) -> list[np.ndarray]:
        """Unpack binary rows into one array per field."""
        return [
            np.frombuffer(get_byte_buffers(rows[name].combine_chunks())[0], dtype)
            for name, dtype in self._fields.items()
        ]

    def gathered(
        self, batches: Iterable[Sequence[np.ndarray]]
    ) -> Iterator[list[np.ndarray]]:
        """Coalesce small column batches to about ``BUCKET_BYTES`` each for better packing and pre-aggregation."""
        buffer, record_count = [], 0
        for batch in batches:
            buffer.append(batch)
            record_count += len(batch[0])
            if record_count * self._record_bytes >= BUCKET_BYTES:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, record_count = [], 0
        if record_count:
            yield [np.concatenate(column) for column in zip(*buffer)]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
