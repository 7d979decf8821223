"""Detect benchmark contamination in training documents, tolerating word substitutions.

A *spaced seed* hashes the words at the 1s of a mask and ignores those at its 0s. Document seeds are joined with
benchmark seeds, and each hit is verified by comparing the surrounding text word by word.

The benchmark is the build side of a hash join, split into blocks of about ``BLOCK_BYTES``. Each block requires one
scan of the documents, without shuffling them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    mix64,
    concat_ranges,
    offsets_to_row_indices,
    runs,
    slice_by_weight,
)
from holdfast.llm.corpus import id_and_text, sum_column
from holdfast.llm.words import Words
from holdfast.operators.joins import Lookup
from holdfast.sources.tables import stage_as_parquet

BLOCK_BYTES = 4 * 2**20

_HITS_PER_BATCH = 50_000
_ROW_KEY = ["id_hash", "text_hash"]


@dataclass(frozen=True)
class MatchTolerance:
    """Matching criteria: an overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    For any placement of 3 substitutions among 14 words, at least one default mask avoids them all, so there are no
    false negatives. Other settings need their own masks for that guarantee.

    An item shorter than the window allows proportionally fewer substitutions, rounded down.
    """

    window: int = 14
    substitutions: int = 3
    masks: tuple[str, ...] = ("111111", "1110111", "1100010111", "11001001011")

    def __post_init__(self):
        if not self.masks or not 0 <= self.substitutions < self.window:
            raise ValueError(
                "there must be a mask, and fewer substitutions than words in a window"
            )
        if any(
            mask.strip("01")
            or mask != mask.strip("0")
            or not 0 < len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of 0s and 1s, begins and ends with 1, and fits into the window"
            )

    def agreeing(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of matching words per window for items of the given lengths."""
        window_sizes = np.minimum(lengths, self.window)
        return window_sizes - window_sizes * self.substitutions // self.window

    def masks_for(self, lengths: np.ndarray) -> dict[str, np.ndarray]:
        """Map each seed mask to a boolean array of the items it applies to, given the item lengths.

        Substitutions split a short item's matching words into runs, one of which must be at least the mean length.
        """
        is_short = lengths < self.window
        min_matches = self.agreeing(lengths)
        guaranteed_runs = is_short * -(-min_matches // (lengths - min_matches + 1))
        items_by_mask = dict.fromkeys(self.masks, ~is_short)
        for run_length in np.unique(guaranteed_runs[guaranteed_runs > 0]).tolist():
            items_by_mask["1" * run_length] = items_by_mask.get(
                "1" * run_length, False
            ) | (guaranteed_runs == run_length)
        return items_by_mask


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return one row per maximal overlap between a document and a benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, ``start`` and ``end`` (code point offsets in the document), and ``n_words``.
    Case and punctuation are ignored, and items of any length are matched. By default, items of 10 to 13 words allow
    two substitutions, items of 5 to 9 allow one, and shorter items must match exactly. An item that is only a common
    word or phrase therefore overlaps with every document that contains it.

    Null texts never match, ids may be null, and duplicate rows on either side count once. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    return _find_block_overlaps(docs, _split_benchmark(benchmark), tolerance).drop(
        *_ROW_KEY
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count and longest overlap in words.

    Rows that share an id are evaluated independently. Other edge cases are handled as in ``find_overlaps``.
    """
    metric_cols = [
        coalesce(name, lit(0)).alias(name) for name in ("n_items", "overlap_words")
    ]
    joined_df = _summaries(docs, _split_benchmark(benchmark), tolerance).attach(
        _with_row_key(docs).drop("text", "row")
    )
    return joined_df.select(
        "doc_id", col("n_items").isNotNull().alias("contaminated"), *metric_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns.

    The last block is applied as a filter, so a single-block benchmark needs no join, however many rows are contaminated.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark)
    if earlier_blocks:
        joined_df = _summaries(docs, earlier_blocks, tolerance).attach(
            _with_row_key(docs).select(*_ROW_KEY, "row")
        )
        docs = joined_df.filter(col("n_items").isNull()).select("row.*")
    index = _SeedIndex(last_block.toArrow(), tolerance)

    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        word_batches = (
            Words.folded(batch["text"])
            for batch in split_batches_by_bytes([pa.record_batch({"text": texts})])
        )
        overlap_counts = [
            np.bincount(_search_index(index, words)[0], minlength=len(words.counts))
            for words in word_batches
        ]
        return pa.array(np.concatenate([[], *overlap_counts]) == 0)

    return docs.filter(is_clean(col("text").cast("string")))


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add a non-null join key that distinguishes rows with the same id but different text."""
    rows_df = docs.select(*id_and_text(), struct("*").alias("row"))
    return rows_df.withColumns(
        {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    )


def _summaries(
    docs: DataFrame, blocks: list[DataFrame], tolerance: MatchTolerance
) -> Lookup:
    aggregations = count_distinct(struct("item_id")).alias("n_items"), F.max(
        "n_words"
    ).alias("overlap_words")
    return Lookup(
        _find_block_overlaps(docs, blocks, tolerance)
        .groupBy(_ROW_KEY)
        .agg(*aggregations),
        _ROW_KEY,
    )


def _split_benchmark(benchmark: DataFrame) -> list[DataFrame]:
    items_df = benchmark.select("item_id", col("text").cast("string")).distinct()
    block_count = (
        sum_column(items_df, octet_length(concat_ws(" ", "item_id", "text")))
        // BLOCK_BYTES
        + 1
    )
    return [
        items_df.filter(pmod(xxhash64("item_id", "text"), lit(block_count)) == i)
        for i in range(block_count)
    ]


def _find_block_overlaps(
    docs: DataFrame, blocks: list[DataFrame], tolerance: MatchTolerance
) -> DataFrame:
    item_id_type = dict(blocks[0].dtypes)["item_id"]
    schema = f"doc_id long, id_hash long, text_hash long, item_id {item_id_type}, start long, end long, n_words long"
    overlap_dfs = []
    for block in blocks:
        index = _SeedIndex(block.toArrow(), tolerance)
        overlap_dfs.append(
            stage_as_parquet(
                _with_row_key(docs)
                .drop("row")
                .mapInArrow(partial(_scan_batches, index), schema)
            )
        )
    return reduce(DataFrame.union, overlap_dfs).distinct()


def _seeds(words: Words, masks: tuple[str, ...]) -> Iterator[np.ndarray]:
    """Yield each mask's seed hashes at every word position. Some seeds cross text boundaries."""
    for mask in masks:
        seeds = np.zeros(max(len(words) - len(mask) + 1, 0), np.uint64)
        for offset, multiplier in enumerate(mix64(np.arange(len(mask))) | 1):
            if mask[offset] == "1":
                seeds += words.hashes[offset : offset + len(seeds)] * multiplier
        yield seeds


def _has_new_context(words: Words, window: int) -> np.ndarray:
    """Flag the first word with each distinct context in a text. Later occurrences would verify identically."""
    positions = np.arange(len(words))
    starts = np.maximum(positions - window + 1, words.offsets[words.rows])
    stops = np.minimum(positions + window, words.offsets[words.rows + 1])
    context_hashes = words.span_hashes(starts, stops - starts) ^ mix64(
        words.rows * window + positions - starts
    )
    return (
        np.bincount(
            np.unique(context_hashes, return_index=True)[1], minlength=len(words)
        )
        > 0
    )


class _SeedIndex:
    """Sorted seed index for one benchmark block, with a bitmap prefilter that rejects most misses before the search."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        words = Words.folded(items["text"].combine_chunks())
        self.tolerance = tolerance
        self.item_ids = items["item_id"].combine_chunks()
        self._hashes = words.hashes
        self._items = words.rows
        self._offsets = words.offsets
        is_new = _has_new_context(words, tolerance.window)
        items_by_mask = tolerance.masks_for(words.counts)
        self._masks = tuple(items_by_mask)
        self._needed = tolerance.agreeing(words.counts)
        windows = (
            (words.windows(len(mask)), uses_mask)
            for mask, uses_mask in items_by_mask.items()
        )
        positions = [
            starts[is_new[starts] & uses_mask[words.rows[starts]]]
            for starts, uses_mask in windows
        ]
        seeds = np.concatenate(
            [
                seeds[starts]
                for starts, seeds in zip(positions, _seeds(words, self._masks))
            ]
        )
        order = np.argsort(seeds)
        self._seeds = seeds[order]
        self._places = np.concatenate(positions)[order].astype(np.int32)
        bits = min(len(seeds).bit_length() + 6, 25)
        self._shift = 64 - bits
        self._bitmap = np.zeros(2**bits, bool)
        self._bitmap[seeds >> self._shift] = True

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and item positions that share a seed, in batches of bounded size."""
        for seeds in _seeds(words, self._masks):
            doc_positions = np.flatnonzero(
                self._bitmap[(seeds >> self._shift).view(np.int64)]
            )
            starts = np.searchsorted(self._seeds, seeds[doc_positions], "left")
            counts = (
                np.searchsorted(self._seeds, seeds[doc_positions], "right") - starts
            )
            for batch in slice_by_weight(counts, _HITS_PER_BATCH):
                yield np.repeat(doc_positions[batch], counts[batch]), self._places[
                    concat_ranges(starts[batch], counts[batch])
                ]

    def verify(
        self, words: Words, doc_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return the document, item, start word and stop word indices for each hit that lies in an overlap."""
        window = self.tolerance.window
        rows = words.rows[doc_positions]
        items = self._items[item_positions]
        deltas = np.arange(1 - window, window)
        doc_context = doc_positions[:, None] + deltas
        item_context = item_positions[:, None] + deltas
        is_match = words.hashes.take(doc_context, mode="clip") == self._hashes.take(
            item_context, mode="clip"
        )
        is_match &= (words.offsets[rows, None] <= doc_context) & (
            doc_context < words.offsets[rows + 1, None]
        )
        is_match &= (self._offsets[items, None] <= item_context) & (
            item_context < self._offsets[items + 1, None]
        )
        is_overlap = (
            sliding_window_view(is_match, window, axis=1).sum(axis=2)
            >= self._needed[items, None]
        )

        # All qualifying windows contain the hit, so they form one span. Trim it to its first and last matching words.
        columns = np.arange(len(deltas))
        is_match &= columns >= is_overlap.argmax(axis=1)[:, None]
        is_match &= columns[::-1] >= is_overlap[:, ::-1].argmax(axis=1)[:, None]
        starts = doc_positions + deltas[is_match.argmax(axis=1)]
        stops = doc_positions + window - is_match[:, ::-1].argmax(axis=1)
        return np.stack([rows, items, starts, stops])[:, is_overlap.any(axis=1)]


def _merge_overlaps(overlaps: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans for each (document, item) pair."""
    rows, items, starts, stops = overlaps = overlaps[:, np.lexsort(overlaps[2::-1])]
    group_offsets = offsets_to_row_indices(runs(rows, items)) << 32
    running_max_stops = np.maximum.accumulate(stops + group_offsets)
    boundaries = np.flatnonzero(
        starts + group_offsets > np.concatenate([[-1], running_max_stops])[:-1]
    )
    return np.vstack([overlaps[:3, boundaries], np.maximum.reduceat(stops, boundaries)])


def _search_index(index: _SeedIndex, words: Words) -> np.ndarray:
    """Return the maximal overlaps with a benchmark block as document, item, start word and stop word indices."""
    overlaps = np.zeros((4, 0), np.int64)
    for doc_positions, item_positions in index.hits(words):
        if len(doc_positions):
            overlaps = _merge_overlaps(
                np.hstack(
                    [overlaps, index.verify(words, doc_positions, item_positions)]
                )
            )
    return overlaps


def _scan_batches(
    index: _SeedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = Words.folded(batch["text"])
        rows, items, word_starts, word_stops = _search_index(index, words)
        starts, ends = words.code_points(word_starts, word_stops)
        yield pa.record_batch(
            {name: batch[name].take(rows) for name in ("doc_id", *_ROW_KEY)}
            | {
                "item_id": index.item_ids.take(items),
                "start": starts,
                "end": ends,
                "n_words": word_stops - word_starts,
            }
        )
