"""Encode texts as distinct SentencePiece segmentations, sampled without replacement, and decode them."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from holdfast.llm.corpus import id_and_text
from holdfast.llm.gumbel_search import PathSearch
from holdfast.llm.piece_lattice import SPACE_SYMBOL, Lattice, Vocabulary
from holdfast.llm.vocabularies import read_vocabulary

MODEL = "piece_bpe_32k.model"
SAMPLES = 3
ALPHA = 1.0

# A lattice uses about 100 times as much memory as its text.
_LATTICE_BYTES = 2**20
_RESULT_SCHEMA = (
    "doc_id long, sample_no long, ids array<int>, n_tokens long, "
    "log_probability double, log_inclusion double, round_trip boolean"
)


def encode_samples(
    docs: DataFrame,
    model: str = MODEL,
    samples: int = SAMPLES,
    alpha: float = ALPHA,
    seed: int = 42,
) -> DataFrame:
    """Return ``samples`` distinct segmentations of each row's full text, or all of them if fewer exist.

    Each output row has ``doc_id``, a 1-based ``sample_no``, the piece ``ids``, ``n_tokens``, ``log_probability`` over
    all segmentations, and ``log_inclusion``, the log probability of being sampled. Weighting samples by
    ``exp(log_probability - log_inclusion)`` gives unbiased estimates. ``round_trip`` is true if the ids decode to the
    exact text, which holds unless the model normalises it or lacks a character. A lower ``alpha`` gives more diverse
    samples.

    Sampling is deterministic given ``seed``, ``doc_id`` and the text, so duplicate rows and task retries produce the
    same samples. A null id is treated like any other key, and null or empty text yields one empty sample. Other
    columns are ignored, and empty input produces an empty result.
    """
    if samples < 1 or alpha < 0:
        raise ValueError(
            "there must be at least one sample, and alpha must not be negative"
        )
    content = read_vocabulary(model)
    vocabulary = Vocabulary(SentencePieceProcessor(model_proto=content))
    seeded_docs = docs.select(*id_and_text()).withColumn(
        "seed", xxhash64(lit(seed), "doc_id")
    )
    return seeded_docs.mapInArrow(
        partial(_encode_batches, content, vocabulary, samples, alpha), _RESULT_SCHEMA
    )


def decode(ids: Column, model: str = MODEL) -> Column:
    """Decode an array of piece ids to text, returning null for null input.

    Control pieces are dropped, null or out-of-range ids decode as the unknown piece, and invalid UTF-8 bytes
    become the replacement character.
    """
    vocabulary = Vocabulary(SentencePieceProcessor(model_proto=read_vocabulary(model)))

    @arrow_udf("string")
    def decode_pieces(batch: pa.Array) -> pa.Array:
        texts = [
            value.decode(errors="replace")
            for value in _decode_to_bytes(vocabulary, batch).to_pylist()
        ]
        return pc.if_else(batch.is_valid(), pa.array(texts, pa.string()), None)

    return decode_pieces(ids)


def _decode_to_bytes(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    decoded = vocabulary.spell(ids)
    if not vocabulary.adds_space:
        return decoded
    return pc.if_else(
        pc.starts_with(decoded, " "),
        pc.binary_replace_slice(decoded, 0, 1, ""),
        decoded,
    )


def _encode_batches(
    content: bytes,
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    processor = SentencePieceProcessor(model_proto=content)
    for batch in split_batches_by_bytes(batches, _LATTICE_BYTES):
        yield _encode_batch(processor, vocabulary, samples, alpha, batch)


def _encode_batch(
    processor: SentencePieceProcessor,
    vocabulary: Vocabulary,
    samples: int,
    alpha: float,
    batch: pa.RecordBatch,
) -> pa.RecordBatch:
    texts = batch["text"].fill_null("")
    seeds = batch["seed"].to_numpy()
    normalised = [
        processor.normalize(text).replace(SPACE_SYMBOL, " ")
        for text in texts.to_pylist()
    ]
    lattice = Lattice(vocabulary, pa.array(normalised, pa.string()), alpha)
    draws = [
        lattice.draw(mix64(seeds + sample_index)) for sample_index in range(samples)
    ]
    samples_by_row = [
        PathSearch(lattice, row, seed).best(draws)
        for row, seed in enumerate(seeds.tolist())
    ]

    sample_counts = np.array([len(row_samples) for row_samples in samples_by_row])
    rows = np.repeat(np.arange(len(batch)), sample_counts)
    paths, log_probabilities, log_inclusions = zip(
        *[sample for row_samples in samples_by_row for sample in row_samples]
    )
    token_counts = np.array([len(edges) for edges in paths])
    ids = to_list_array(
        counts_to_offsets(token_counts), lattice.piece.take(np.concatenate(paths))
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "sample_no": concat_ranges(np.ones_like(sample_counts), sample_counts),
            "ids": ids,
            "n_tokens": token_counts,
            "log_probability": np.array(log_probabilities),
            "log_inclusion": np.array(log_inclusions),
            "round_trip": pc.equal(
                _decode_to_bytes(vocabulary, ids), texts.take(rows).cast(pa.binary())
            ),
        }
    )
