"""Shared text classifier utilities: holdout split, bounded training sample, optimiser and model persistence."""

import io
from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from holdfast.llm.corpus import id_and_text

FOLDS = 5


@dataclass(frozen=True)
class SampleBound:
    """Maximum row count and total text bytes of a training sample. Texts are never truncated."""

    rows: int = 10_000
    text_bytes: int = 32 * 2**20


class Storable:
    """Save and load a dataclass of arrays and plain values, so a fitted model can be reused."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single Parquet row, without pickling. Fails if ``path`` already exists."""
        archive = io.BytesIO()
        np.savez_compressed(archive, **vars(self))
        row = pa.table({"kind": [type(self).__name__], "archive": [archive.getvalue()]})
        spark.createDataFrame(row).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. Raises ``ValueError`` if it was saved by a different class."""
        row = spark.read.parquet(path).first()
        if row.kind != cls.__name__:
            raise ValueError(f"{path} holds a {row.kind}, not a {cls.__name__}")
        with np.load(io.BytesIO(row.archive)) as archive:
            stored_fields = [(field.type, archive[field.name]) for field in fields(cls)]
        return cls(
            *[
                value if field_type is np.ndarray else field_type(value.tolist())
                for field_type, value in stored_fields
            ]
        )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` hashes to the 20% holdout fold used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: Column,
    limits: SampleBound,
    extra_columns: Sequence[Column] = (),
) -> pa.RecordBatch:
    """Collect ``text``, ``label`` and ``extra_columns`` for a deterministic random sample of labelled documents.

    Rows are sampled by text hash, so duplicates count once and IDs do not affect the selection. Null labels are
    skipped. Selection shuffles IDs and hashes rather than the texts.
    """
    rows = docs.select(*id_and_text(), *extra_columns).withColumn(
        "lot", xxhash64("text")
    )
    doc_sizes = rows.select(
        "doc_id", "lot", coalesce(octet_length("text"), lit(0)).alias("size")
    )
    valid_labels = labels.select("doc_id", label.alias("label")).filter(
        col("label").isNotNull()
    )
    distinct = (
        doc_sizes.join(valid_labels, "doc_id")
        .groupBy("lot", "label", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    candidates = (
        distinct.filter(col("size") <= limits.text_bytes)
        .orderBy("lot", "label")
        .limit(limits.rows)
    )
    running_totals = candidates.withColumn(
        "size", F.sum("size").over(Window.orderBy("lot", "label"))
    )
    selected = broadcast(
        running_totals.filter(col("size") <= limits.text_bytes).drop("size")
    )
    sample = (
        rows.join(selected, ["doc_id", "lot"])
        .dropDuplicates(["lot", "label"])
        .toArrow()
    )
    sample = sample.sort_by(
        [("lot", "ascending"), ("doc_id", "ascending")]
    ).drop_columns(["doc_id", "lot"])
    return pa.record_batch(
        [column.combine_chunks() for column in sample.columns],
        names=sample.column_names,
    )


class AdaGrad:
    """Gradient descent with a per-weight learning rate. Applies sparse row updates to the weight array in place."""

    def __init__(self, weights: np.ndarray, learning_rate: float, decay: float = 0.0):
        self._weights = weights
        self._rate = learning_rate
        self._decay = decay
        self._squares = np.full_like(weights, 0.01)

    def step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply one update to the given rows, summing the gradients of duplicate row indices."""
        rows, inverse = np.unique(rows, return_inverse=True)
        row_gradients = self._decay * self._weights[rows]
        for column in np.ndindex(row_gradients.shape[1:]):
            row_gradients[:, *column] += np.bincount(
                inverse, gradients[:, *column], len(rows)
            )
        self._squares[rows] += row_gradients**2
        self._weights[rows] -= self._rate * row_gradients / np.sqrt(self._squares[rows])
