"""A factorisation machine that classifies documents as usable prose or low-quality text.

Its features are a document's hashed words, structural statistics and selected metadata. Each feature has a weight
and a latent vector, and each pair of features contributes the dot product of their vectors. This term is computed in
linear time as (square of the sum - sum of the squares) / 2. See Rendle, "Factorization Machines" (2010).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, lit, log1p, rint, xxhash64
from pyspark.sql.types import NumericType

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    counts_to_offsets,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    runs,
)
from holdfast.llm.learning import AdaGrad, SampleBound, Storable, labelled_sample
from holdfast.llm.words import Words

QUALITY_THRESHOLD = 0.3

HASH_BITS = 17
RANK = 8
TRAINING_STEPS = 300
DOCUMENTS_PER_STEP = 64
# Fraction of each mini-batch trained on structural features only, so the model generalises to unseen vocabulary.
WORD_FEATURE_DROPOUT = 0.25

# Byte classes whose frequencies are features: uppercase, digits, punctuation, other symbols, newlines, non-ASCII.
_BYTE_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(members))
        for members in (
            range(65, 91),
            b"0123456789",
            b".,;:?",
            b'!"#$%&*+/<=>@[\\]^_`{|}~',
            b"\n",
            range(128, 256),
        )
    ],
    np.int64,
)
# Lags at which words are compared to detect repetition.
_REPEAT_DISTANCES = (1, 2)
# Feature index layout: the bias, the structural statistics, then hashed words and metadata from this offset on.
_HASHED_FEATURE_OFFSET = 32
_STATISTIC_SCALE = 4.0


class Inputs(NamedTuple):
    """A CSR matrix with one row per document: row ``offsets``, feature indices (``numbers``) and ``values``."""

    offsets: np.ndarray
    numbers: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Inputs":
        """Return the features of the documents at the given row indices."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        positions = concat_ranges(self.offsets[rows], counts)
        return Inputs(
            counts_to_offsets(counts), self.numbers[positions], self.values[positions]
        )


@dataclass(frozen=True)
class QualityModel(Storable):
    """A fitted factorisation machine. Its size is fixed by ``HASH_BITS`` and ``RANK``, regardless of the corpus."""

    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[str] = (),
        limits: SampleBound = SampleBound(),
        seed: int = 42,
    ) -> "QualityModel":
        """Train on a sample capped by ``limits``, using ``labels`` with ``doc_id`` and ``quality`` (1 good, 0 bad).

        ``metadata`` names extra feature columns of ``docs``: numeric ones are binned by order of magnitude, others
        are categorical. Null labels and labels of missing documents are skipped. If none remain, every score is 0.5.
        """
        sample = labelled_sample(
            docs, labels, col("quality") == 1, limits, [_hash_metadata(docs, metadata)]
        )
        feature_count = _HASHED_FEATURE_OFFSET + 2**HASH_BITS
        rng = np.random.default_rng(seed)
        model = cls(
            np.zeros(feature_count, np.float32),
            np.zeros((feature_count, RANK), np.float32),
            tuple(metadata),
        )
        if len(sample):
            batches = [
                extract_inputs(batch["text"], batch["metadata"])
                for batch in split_batches_by_bytes([sample])
            ]
            offsets = counts_to_offsets(
                np.concatenate([np.diff(batch.offsets) for batch in batches])
            )
            features = Inputs(
                offsets,
                *map(
                    np.concatenate,
                    zip(*[(batch.numbers, batch.values) for batch in batches]),
                )
            )
            model._train(features, sample["label"].to_numpy(zero_copy_only=False), rng)
        return model

    def score(self, docs: DataFrame, keep_from: float = QUALITY_THRESHOLD) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= keep_from``) for each row.

        Null text is scored as empty, and null metadata as its own category. Rows are scored independently, so null
        and duplicate ids pass through unchanged. Other columns are ignored; empty input gives empty output.
        """
        scored_df = docs.select("doc_id", self._score(docs).alias("score"))
        return scored_df.withColumn(
            "predicted", (col("score") >= keep_from).cast("int")
        )

    def keep_good(
        self, docs: DataFrame, keep_from: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``keep_from``, preserving all columns."""
        return docs.filter(self._score(docs) >= keep_from)

    def margins(self, features: Inputs) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's log-odds and the weighted sum of its latent vectors."""
        vectors = self.factors.take(features.numbers, axis=0) * features.values[:, None]
        sums = row_sums(vectors, features.offsets)
        feature_terms = self.weights[
            features.numbers
        ] * features.values - 0.5 * np.einsum("ij,ij->i", vectors, vectors)
        return (
            row_sums(feature_terms.astype(np.float64), features.offsets)
            + 0.5 * (sums**2).sum(axis=1),
            sums,
        )

    def _train(
        self, features: Inputs, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        seen_indices = np.flatnonzero(np.bincount(features.numbers))
        self.factors[seen_indices] = rng.normal(0, 0.01, (len(seen_indices), RANK))
        weight_optimiser = AdaGrad(self.weights, 0.2, decay=0.01)
        factor_optimiser = AdaGrad(self.factors, 0.05, decay=0.01)
        for _ in range(TRAINING_STEPS):
            sampled_rows = rng.integers(len(labels), size=DOCUMENTS_PER_STEP)
            offsets, indices, values = batch = features.take(sampled_rows)
            rows = offsets_to_row_indices(offsets)
            values[
                (rows < WORD_FEATURE_DROPOUT * DOCUMENTS_PER_STEP)
                & (indices >= _HASHED_FEATURE_OFFSET)
            ] = 0
            margins, sums = self.margins(batch)
            gradients = (_sigmoid(margins) - labels[sampled_rows])[rows] * values
            factor_optimiser.step(
                indices,
                gradients[:, None]
                * (sums[rows] - self.factors[indices] * values[:, None]),
            )
            weight_optimiser.step(indices, gradients)

    def _score(self, docs: DataFrame) -> Column:
        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes(
                [pa.record_batch({"text": texts, "metadata": metadata})]
            )
            margins = [
                self.margins(extract_inputs(batch["text"], batch["metadata"]))[0]
                for batch in batches
            ]
            return pa.array(_sigmoid(np.concatenate([[], *margins])))

        return predict_quality(
            col("text").cast("string"), _hash_metadata(docs, self.metadata)
        )


def extract_inputs(texts: pa.Array, metadata: pa.ListArray) -> Inputs:
    """Extract sparse features. Word values are square roots of relative frequencies, so they are length-invariant."""
    words = Words.between_spaces(texts)
    doc_rows = np.arange(len(texts))
    keys = np.sort(
        words.rows << HASH_BITS | (words.hashes >> (64 - HASH_BITS)).view(np.int64)
    )
    offsets = runs(keys)
    word_rows = keys[offsets[:-1]] >> HASH_BITS
    word_buckets = keys[offsets[:-1]] & (2**HASH_BITS - 1)
    statistics = np.column_stack(
        [np.ones(len(texts)), _STATISTIC_SCALE * _structural_features(words, word_rows)]
    )
    metadata_buckets = metadata.flatten().to_numpy() % 2**HASH_BITS
    feature_groups = [
        (
            doc_rows.repeat(statistics.shape[1]),
            np.tile(np.arange(statistics.shape[1]), len(texts)),
            statistics.ravel(),
        ),
        (
            word_rows,
            _HASHED_FEATURE_OFFSET + word_buckets,
            np.sqrt(np.diff(offsets) / words.counts[word_rows]),
        ),
        (
            doc_rows.repeat(metadata.value_lengths().to_numpy()),
            _HASHED_FEATURE_OFFSET + metadata_buckets,
            np.ones(len(metadata_buckets)),
        ),
    ]
    rows, indices, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows, kind="stable")
    return Inputs(
        counts_to_offsets(np.bincount(rows)),
        indices[order],
        values[order].astype(np.float32),
    )


def _structural_features(words: Words, distinct_word_rows: np.ndarray) -> np.ndarray:
    """Compute per-text fractions of each byte class and of duplicate, one-byte, long and locally repeated words."""
    byte_counts = [
        np.bincount(words.data[start:stop], minlength=256)
        for start, stop in pairwise(words.bounds)
    ]
    byte_fractions = (
        np.array(byte_counts) @ _BYTE_CLASSES.T / np.diff(words.bounds)[:, None]
    )
    counts = [
        words.counts - np.bincount(distinct_word_rows, minlength=len(words.counts))
    ]
    counts += [
        row_sums(words.lengths == 1, words.offsets),
        row_sums(words.lengths > 20, words.offsets),
    ]
    for lag in _REPEAT_DISTANCES:
        is_repeat = (words.hashes[lag:] == words.hashes[:-lag]) & (
            words.rows[lag:] == words.rows[:-lag]
        )
        counts.append(
            np.bincount(words.rows[lag:][is_repeat], minlength=len(words.counts))
        )
    return np.column_stack(
        [byte_fractions, np.column_stack(counts) / np.maximum(words.counts, 1)[:, None]]
    )


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return rint(log1p(F.abs(docs[name].cast("double"))))
        return docs[name].cast("string")

    return (
        array(*[xxhash64(lit(name), to_category(name)) for name in columns])
        .cast("array<long>")
        .alias("metadata")
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
