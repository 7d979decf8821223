"""Compute exact token counts with Arrow functions that return only lengths, never the tokens.

Texts are split into short pieces at *safe boundaries*, which no token can span: before a space (or a line feed, if
the tokenizer allows it) that follows a non-whitespace character. The pieces in a batch are deduplicated and encoded
once, in tokenizer calls of equal byte size, and their token counts are summed per text.
"""

import base64
import os
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import PurePath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    to_binary_array,
    byte_lengths,
    get_byte_buffers,
    row_sums,
    slice_by_weight,
)
from holdfast.llm.corpus import id_and_text
from holdfast.llm.vocabularies import read_vocabulary

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

# Bytes of text per piece deduplication batch and per tokenizer call, respectively.
SHARING_BYTES = 16 * 2**20
CALL_BYTES = 32 * 2**10

# Pre-tokenization regex for byte-level BPE vocabularies that provide only merge ranks.
_RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Non-ASCII Unicode whitespace, plus the SentencePiece space symbol.
_UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    0x180E,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:]) for code in _UNICODE_SPACES
]
# Candidate sets of bytes to split before. The first that preserves the probe text's token count is used.
_SEPARATORS = (b" \n", b" ")
_PROBE_TEXT = " It's one  of the 12 345 tests , \n\n of a  naïve\ncut.\nThat;\n\nis\t (in the end)\n東京 ! "

_TokenCountFn = Callable[[list[str]], list[int]]


def count_tokens(
    docs: DataFrame, tokenizer: str = TOKENIZER, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row.

    ``tokenizer`` is a ``.json``, ``.model`` or ``.tiktoken`` file. Counts match its library's output for the full
    text, without added special tokens, truncation or padding. Raises ``ValueError`` if it merges across spaces.

    Null text is treated as empty. Rows are processed independently, so null and duplicate ids are preserved.
    Other columns are ignored, and empty input produces an empty result.
    """
    kind = PurePath(tokenizer).suffix
    content = read_vocabulary(tokenizer)
    counter = _TokenCounter(kind, content)
    probe = pa.array([_PROBE_TEXT])
    safe_separators = [
        candidate
        for candidate in _SEPARATORS
        if counter.count(probe, candidate).tolist() == counter.lengths([_PROBE_TEXT])
    ]
    if not safe_separators:
        raise ValueError(
            f"the tokens of {tokenizer} span spaces, so texts cannot be cut safely"
        )
    counts = docs.select(*id_and_text()).mapInArrow(
        partial(_count_batch_tokens, kind, content, safe_separators[0]),
        "doc_id long, n_bytes long, n_tokens long",
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def _count_batch_tokens(
    kind: str, content: bytes, separators: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = None
    for batch in split_batches_by_bytes(batches, SHARING_BYTES):
        counter = counter or _TokenCounter(kind, content)
        n_bytes = byte_lengths(batch["text"]).astype(np.int64)
        n_tokens = counter.count(batch["text"], separators)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
        )


class _TokenCounter:
    def __init__(self, kind: str, content: bytes):
        loaders = {
            ".json": _load_huggingface_counter,
            ".model": _load_sentencepiece_counter,
            ".tiktoken": _load_tiktoken_counter,
        }
        if kind not in loaders:
            raise ValueError(
                f"a tokenizer file must end in one of {', '.join(loaders)}"
            )
        self.lengths = loaders[kind](content)
        self._adds_space = kind == ".model"

    def count(self, texts: pa.Array, separators: bytes) -> np.ndarray:
        """Return the number of tokens in each text."""
        texts = texts.cast(pa.string()).fill_null("")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        data, text_offsets = get_byte_buffers(texts)
        boundaries = _find_safe_boundaries(data, text_offsets, separators)
        pieces = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        lengths = np.zeros(len(pieces.dictionary), np.int32)
        for batch_slice in slice_by_weight(byte_lengths(pieces.dictionary), CALL_BYTES):
            lengths[batch_slice] = self._piece_lengths(
                pieces.dictionary[batch_slice].to_pylist()
            )
        return row_sums(
            lengths[pieces.indices.to_numpy()],
            np.searchsorted(boundaries, text_offsets),
        )

    def _piece_lengths(self, pieces: list[str]) -> np.ndarray:
        if not self._adds_space:
            return np.array(self.lengths(pieces))
        # SentencePiece prepends a space to every input. Add a dummy word to absorb it, then subtract its token count.
        return np.array(self.lengths(["a" + piece for piece in pieces])) - self.lengths(
            ["a"]
        )


def _find_safe_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return the byte offsets of all safe boundaries, including those between texts."""
    is_boundary = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_boundary[1:-1] |= (data[1:] == separator) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _load_huggingface_counter(content: bytes) -> _TokenCountFn:
    # Spark already runs one task per core, so a thread pool in each task would oversubscribe the CPUs.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def _load_sentencepiece_counter(content: bytes) -> _TokenCountFn:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))


def _load_tiktoken_counter(content: bytes) -> _TokenCountFn:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_RANKS_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda texts: [len(encoding.encode_ordinary(text)) for text in texts]
