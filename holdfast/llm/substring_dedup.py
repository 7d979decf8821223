"""Find and remove long duplicate substrings using seed-and-extend matching.

1. *Seed.* Winnowing selects the n-gram with the lowest hash as the anchor of each window of ``min_words`` words.
   Identical windows select the same anchor, so joining documents on anchors finds every duplicate.
2. *Extend.* Occurrences of an anchor are grouped along with their context words, and each match is extended left
   and right while the words are equal. Matches of at least ``min_words`` words are kept.
3. *Merge.* Each document's remaining matches are merged into maximal duplicate spans.

Hot anchors, those with more than ``CROWD`` occurrences, are never grouped or compared pairwise. Instead,
each occurrence is expanded to the windows that selected it, and these are matched by hash, which gives the same result
in linear time. Words and windows are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, octet_length, struct

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    span_coverage_mask,
    mix64,
    concat_ranges,
    row_sums,
    runs,
    flatten_struct_lists,
    to_struct_list_array,
)
from holdfast.llm.corpus import id_and_text, deduplicate_by_id, sum_column
from holdfast.llm.packs import RecordLayout
from holdfast.llm.words import Words
from holdfast.sources.tables import stage_as_parquet

MIN_WORDS = 35
CROWD = 8

# Prose has about one anchor per 80 bytes. This value only sizes the buckets, and leaves headroom for denser text.
_BYTES_PER_ANCHOR = 50
_OCCURRENCES_LAYOUT = RecordLayout(
    key=np.uint64,
    crowded=bool,
    doc_id=np.int64,
    start=np.int32,
    left=np.int16,
    right=np.int16,
)
_MATCH_SCHEMA = "doc_id long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string"


@dataclass(frozen=True)
class _MatchConfig:
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its anchor."""
        return self.window - self.anchor

    @property
    def flanked(self) -> RecordLayout:
        """Record layout for an anchor and its left and right context words, both ordered from the anchor outwards."""
        extents_dtype = (np.int16, 2)
        contexts_dtype = (np.uint64, (2, self.reach))
        return RecordLayout(
            key=np.uint64,
            doc_id=np.int64,
            start=np.int32,
            room=extents_dtype,
            flanks=contexts_dtype,
        )


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int | None = None
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that is duplicated within or across documents.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared without
    normalisation. Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` as
    0-based, end-exclusive word offsets, and ``text``, the remaining words joined by single spaces. ``anchor_words``
    defaults to a third of ``min_words`` and only affects performance.

    Null or blank text has no words and is returned as an empty string. Rows with a null id are dropped, and the rest
    are deduplicated by id, keeping the greatest text. Other columns are ignored, and empty input produces an empty
    result.
    """
    if anchor_words is None:
        anchor_words = math.ceil(min_words / 3)
    if not 1 <= anchor_words < min_words < 2**15:
        raise ValueError(
            "anchor_words must be positive and less than min_words, and that less than 32,768"
        )
    shape = _MatchConfig(min_words, anchor_words)
    texts = deduplicate_by_id(docs.select(*id_and_text()))
    seeds = stage_as_parquet(_seeds(texts, shape))
    matches = _extend_seeds(texts, seeds.filter(~col("crowded")), shape)
    matches = matches.union(_extend_hot_seeds(texts, seeds.filter("crowded"), shape))
    matches_by_doc = matches.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("matches")
    )
    return texts.join(matches_by_doc, "doc_id", "left").mapInArrow(
        _remove_matched_spans, _RESULT_SCHEMA
    )


def _seeds(texts: DataFrame, shape: _MatchConfig) -> DataFrame:
    """Return the occurrences of repeated anchors, with the left and right extents of their windows."""
    buckets = _OCCURRENCES_LAYOUT.bucket_count(
        texts.sparkSession, sum_column(texts, octet_length("text")) // _BYTES_PER_ANCHOR
    )
    occurrences = texts.mapInArrow(
        lambda batches: _partition_occurrences(_winnow(shape, batches), CROWD, buckets),
        _OCCURRENCES_LAYOUT.schema,
    )
    schema = "doc_id long, start int, left short, right short, crowded boolean"
    return occurrences.groupBy("bucket").applyInArrow(_filter_repeated_keys, schema)


def _extend_seeds(texts: DataFrame, seeds: DataFrame, shape: _MatchConfig) -> DataFrame:
    buckets = shape.flanked.bucket_count(texts.sparkSession, seeds.count())
    contexts = _join_seeds(texts, seeds).mapInArrow(
        partial(_emit_anchor_contexts, shape, buckets), shape.flanked.schema
    )
    return contexts.groupBy("bucket").applyInArrow(
        lambda packed: _extend_anchor_matches(packed, shape), _MATCH_SCHEMA
    )


def _extend_hot_seeds(
    texts: DataFrame, seeds: DataFrame, shape: _MatchConfig
) -> DataFrame:
    window_count = sum_column(
        seeds, col("left").cast("long") + col("right") - shape.reach + 1
    )
    buckets = _OCCURRENCES_LAYOUT.bucket_count(texts.sparkSession, window_count)
    occurrences = _join_seeds(texts, seeds).mapInArrow(
        lambda batches: _partition_occurrences(
            _expand_seed_windows(shape, batches), 1, buckets
        ),
        _OCCURRENCES_LAYOUT.schema,
    )
    return occurrences.groupBy("bucket").applyInArrow(
        lambda packed: _merge_consecutive_windows(_filter_repeated_keys(packed), shape),
        _MATCH_SCHEMA,
    )


def _join_seeds(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    seeds_by_doc = seeds.groupBy("doc_id").agg(
        collect_list(struct("start", "left", "right")).alias("seeds")
    )
    return texts.join(seeds_by_doc, "doc_id")


def _winnow(
    shape: _MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Yield the anchors of each batch. Hash ties within a window are broken by earliest position."""
    for batch in split_batches_by_bytes(batches):
        words = Words.between_spaces(batch["text"])
        windows = words.windows(shape.window)
        if not len(windows):
            continue
        positions = np.arange(len(words) - shape.anchor + 1)
        hashes = words.span_hashes(positions, shape.anchor)
        rolling_min = hashes >> 32 << 32 | positions.view(np.uint64)
        width = 1
        while width <= shape.reach:
            step = min(width, shape.reach + 1 - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_anchors = (rolling_min[windows] & 0xFFFFFFFF).view(np.int64)
        offsets = runs(window_anchors)
        anchors = window_anchors[offsets[:-1]]
        first = windows[offsets[:-1]]
        last = windows[offsets[1:] - 1]
        rows = words.rows[anchors]
        doc_ids = batch["doc_id"].to_numpy()[rows]
        starts = anchors - words.offsets[rows]
        yield [
            hashes[anchors],
            doc_ids,
            starts,
            anchors - first,
            last + shape.reach - anchors,
        ]


def _expand_seed_windows(
    shape: _MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    """Expand each seed into all full windows that selected it."""
    for batch in split_batches_by_bytes(batches):
        words = Words.between_spaces(batch["text"])
        rows, starts, left, right = flatten_struct_lists(batch["seeds"])
        counts = left.astype(np.int64) + right - shape.reach + 1
        rows = np.repeat(rows, counts)
        starts = concat_ranges(starts - left, counts)
        hashes = words.span_hashes(words.offsets[rows] + starts, shape.window)
        zero_extents = np.zeros(len(rows), np.int16)
        yield [
            hashes,
            batch["doc_id"].to_numpy()[rows],
            starts,
            zero_extents,
            zero_extents,
        ]


def _partition_occurrences(
    occurrences: Iterable[list[np.ndarray]], hot_key_threshold: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack occurrences into buckets by key, partitioning locally hot keys by document to avoid skew.

    One occurrence of each hot key still goes to the key's own bucket to flag it as hot there.
    """
    for keys, doc_ids, *rest in _OCCURRENCES_LAYOUT.gathered(occurrences):
        _, first_indices, groups, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_hot = counts[groups] > hot_key_threshold
        partition_keys = np.where(is_hot, mix64(doc_ids), keys)
        partition_keys[first_indices] = keys[first_indices]
        yield _OCCURRENCES_LAYOUT.pack(
            partition_keys, buckets, keys, is_hot, doc_ids, *rest
        )


def _filter_repeated_keys(packed: pa.Table) -> pa.Table:
    """Return the occurrences in a bucket whose key appears more than once."""
    keys, is_hot, doc_ids, starts, left, right = _OCCURRENCES_LAYOUT.unpack(packed)
    _, groups, counts = np.unique(keys, return_inverse=True, return_counts=True)
    counts[groups[is_hot]] = CROWD + 1
    key_counts = counts[groups]
    occurrences = {
        "doc_id": doc_ids,
        "start": starts,
        "left": left,
        "right": right,
        "crowded": key_counts > CROWD,
    }
    return pa.table(occurrences).filter(key_counts > 1)


def _emit_anchor_contexts(
    shape: _MatchConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    steps = np.arange(shape.reach)
    context_offsets = np.stack([-1 - steps, shape.anchor + steps])
    for batch in split_batches_by_bytes(batches):
        words = Words.between_spaces(batch["text"])
        rows, starts, *side_extents = flatten_struct_lists(batch["seeds"])
        anchors = words.offsets[rows] + starts
        max_extents = np.column_stack(side_extents)
        contexts = words.hashes.take(
            anchors[:, None, None] + context_offsets, mode="clip"
        ) * (steps < max_extents[:, :, None])
        keys = words.span_hashes(anchors, shape.anchor)
        yield shape.flanked.pack(
            keys,
            buckets,
            keys,
            batch["doc_id"].to_numpy()[rows],
            starts,
            max_extents,
            contexts,
        )


def _extend_anchor_matches(packed: pa.Table, shape: _MatchConfig) -> pa.Table:
    """Extend the occurrences of each non-hot anchor pairwise, keeping matches that span at least a full window."""
    keys, doc_ids, starts, max_extents, contexts = shape.flanked.unpack(packed)
    order = np.argsort(keys)
    best_extents = np.zeros(max_extents.shape, np.int64)
    for distance in range(1, CROWD):
        idx_a, idx_b = order[:-distance], order[distance:]
        can_extend = (best_extents < max_extents).any(axis=1)
        is_candidate_pair = (keys[idx_a] == keys[idx_b]) & (
            can_extend[idx_a] | can_extend[idx_b]
        )
        idx_a = idx_a[is_candidate_pair]
        idx_b = idx_b[is_candidate_pair]
        match_lengths = np.logical_and.accumulate(
            contexts[idx_a] == contexts[idx_b], axis=2
        ).sum(axis=2)
        extents = np.minimum(
            match_lengths, np.minimum(max_extents[idx_a], max_extents[idx_b])
        )
        extents[extents.sum(axis=1) < shape.reach] = 0
        best_extents[idx_a] = np.maximum(best_extents[idx_a], extents)
        best_extents[idx_b] = np.maximum(best_extents[idx_b], extents)
    left, right = best_extents.T
    matches = {
        "doc_id": doc_ids,
        "start": starts - left,
        "end": starts + shape.anchor + right,
    }
    return pa.table(matches).filter(left + right > 0)


def _merge_consecutive_windows(windows: pa.Table, shape: _MatchConfig) -> pa.Table:
    """Convert duplicate windows to match spans, merging windows that start at consecutive words."""
    windows = windows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc_ids = windows["doc_id"].to_numpy()
    starts = windows["start"].to_numpy().astype(np.int64)
    offsets = runs(doc_ids, starts - np.arange(len(starts)))
    first, last = offsets[:-1], offsets[1:] - 1
    return pa.table(
        {
            "doc_id": doc_ids[first],
            "start": starts[first],
            "end": starts[last] + shape.window,
        }
    )


def _remove_matched_spans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches):
        words = Words.between_spaces(batch["text"])
        rows, starts, ends = flatten_struct_lists(batch["matches"])
        removed = span_coverage_mask(
            words.offsets[rows] + starts, words.offsets[rows] + ends, len(words)
        )
        offsets = runs(removed, words.rows)
        is_repeat = removed[offsets[:-1]]
        starts = offsets[:-1][is_repeat]
        ends = offsets[1:][is_repeat]
        rows = words.rows[starts]
        doc_offsets = words.offsets[rows]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": row_sums(removed, words.offsets),
                "repeats": to_struct_list_array(
                    rows, len(batch), start=starts - doc_offsets, end=ends - doc_offsets
                ),
                "text": words.joined(~removed),
            }
        )
