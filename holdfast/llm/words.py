"""Vectorised tokenisation of text batches into byte offsets and 64-bit hashes, with no per-word Python objects."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from holdfast.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix64,
    counts_to_offsets,
    concat_ranges,
    get_byte_buffers,
    row_sums,
    offsets_to_row_indices,
)

_LOW_BYTES = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 32
_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 2**64)


class Words:
    """A tokenised batch of texts. Text ``i`` spans word indices ``offsets[i]`` to ``offsets[i + 1]`` (exclusive)."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray):
        self.data, self.bounds = data, bounds
        edges = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.lengths = self.ends - self.starts
        self.offsets = np.searchsorted(edges, bounds) // 2
        self.counts = np.diff(self.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenise on ASCII whitespace. Null texts produce no words."""
        data, bounds = _space_terminated_bytes(texts)
        return cls(data, bounds, (data != 0x20) & (data - 0x09 > 0x04))

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Lowercase and tokenise on whitespace and punctuation. Null texts produce no words."""
        data, bounds = _space_terminated_bytes(pc.utf8_lower(texts))
        word_mask = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
        # In UTF-8, Latin-1 symbols start with C2; general and CJK punctuation start with E2 80 and E3 80.
        symbols = np.flatnonzero(data == 0xC2)
        punctuation = np.flatnonzero(data - 0xE2 < 2)
        punctuation = punctuation[data[punctuation + 1] == 0x80]
        word_mask[
            np.concatenate(
                [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
            )
        ] = False
        return cls(data, bounds, word_mask)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word."""
        hashes = mix64(
            self.read(self.starts, self.lengths)
            + self.lengths.astype(np.uint64) * np.uint64(_BASE)
        )
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _MAX_VECTORISED_BYTES, 8):
            hashes[pending] = mix64(
                hashes[pending]
                ^ self.read(
                    self.starts[pending] + offset, self.lengths[pending] - offset
                )
            )
            pending = pending[self.lengths[pending] > offset + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def read(self, positions: np.ndarray, byte_counts: np.ndarray) -> np.ndarray:
        """Read ``byte_counts`` bytes (at most eight) from each position as a little-endian integer."""
        return self._eight_bytes[positions] & _LOW_BYTES[np.minimum(byte_counts, 8)]

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of ``size`` words that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def span_hashes(
        self, span_starts: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Return the rolling hash of each word span, in constant time per span."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[span_starts + sizes] - prefix_sums[span_starts])
            * inverse_powers[span_starts]
        )

    def code_points(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word span within its text, in code points."""
        positions = np.stack(
            [
                self.bounds[self.rows[span_starts]],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            ]
        )
        text_starts, starts, ends = positions - np.searchsorted(
            np.flatnonzero(self.data & 0xC0 == 0x80), positions
        )
        return starts - text_starts, ends - text_starts

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``mask`` into one space-separated string per text."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        selected = to_list_array(
            counts_to_offsets(row_sums(mask, self.offsets)),
            words_and_gaps.take(2 * np.flatnonzero(mask)),
        )
        return pc.binary_join(selected, pa.scalar(b" ")).view(pa.string())

    @cached_property
    def _eight_bytes(self) -> np.ndarray:
        return np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=1,
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(len(self), _BASE, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(len(self), _INVERSE_BASE, np.uint64).cumprod()


def _space_terminated_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, appending a space to each text so words cannot cross text boundaries."""
    return get_byte_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
