"""T-occurrence search with DivideSkip, over the posting lists of one bounded tile of a similarity join.

See Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008).
Posting lists are weighted here, because shingles that occur in exactly the same documents share one list.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from holdfast.llm.arrays import binary_search, offsets_to_row_indices, runs

# The paper's coefficient for the cost of probing a long list, relative to merging it.
_PROBE_COST = 0.0085


class InvertedIndex:
    """Map each element to a sorted posting list of the ids of the records that contain it."""

    def __init__(self, records: Sequence[np.ndarray]):
        elements = np.concatenate(records)
        order = np.argsort(elements, kind="stable")
        record_ids = np.repeat(
            np.arange(len(records)), [len(record) for record in records]
        )[order]
        offsets = runs(elements[order])
        self._elements = elements[order[offsets[:-1]]]
        self._lengths = np.diff(offsets)
        flat_postings = record_ids.tolist()
        self._lists = [
            flat_postings[start:stop] for start, stop in pairwise(offsets.tolist())
        ]
        self._stride = len(records)
        self._postings = offsets_to_row_indices(offsets) * self._stride + record_ids

    def search(
        self, query: np.ndarray, weights: np.ndarray, min_overlap: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and weighted query overlaps of the records in ``id_range`` that reach ``min_overlap``."""
        is_indexed, list_ids = binary_search(self._elements, query)
        if weights[is_indexed].sum() < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        longest_first = np.argsort(-self._lengths[list_ids[is_indexed]], kind="stable")
        list_ids, weights = (
            list_ids[is_indexed][longest_first],
            weights[is_indexed][longest_first],
        )
        max_long_weight = min(
            min_overlap - 1,
            min_overlap / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1),
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")

        short_lists = [self._lists[list_id] for list_id in list_ids[n_long:]]
        candidates = merge_skip(
            short_lists,
            weights[n_long:].tolist(),
            min_overlap - int(weights[:n_long].sum()),
            id_range,
        )
        record_ids, overlaps = np.array(candidates, np.int64).reshape(-1, 2).T
        overlaps = overlaps + weights[:n_long] @ self._probe(
            list_ids[:n_long], record_ids
        )
        return record_ids[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def first_held(self, elements: np.ndarray, record_ids: np.ndarray) -> np.ndarray:
        """Return the index of the first of ``elements`` found in each record. Each must contain at least one."""
        is_indexed, list_ids = binary_search(self._elements, elements)
        return np.argmax(
            self._probe(list_ids, record_ids) & is_indexed[:, None], axis=0
        )

    def _probe(self, list_ids: np.ndarray, record_ids: np.ndarray) -> np.ndarray:
        return binary_search(
            self._postings, list_ids[:, None] * self._stride + record_ids
        )[0]


def merge_skip(
    posting_lists: Sequence[list[int]],
    weights: Sequence[int],
    min_overlap: int,
    id_range: range,
) -> list[tuple[int, int]]:
    """Return (id, weight) for each record in ``id_range`` whose total posting list weight is at least ``min_overlap``.

    A min-heap tracks the current record id of each list. Lists are popped until their total weight reaches the
    threshold. No id below the last one popped can qualify, so all popped lists skip ahead to it by binary search.
    """
    lists_by_head = {id_range.start - 1: list(range(len(posting_lists)))}
    heap = list(lists_by_head)
    matches = []
    while heap:
        min_id, popped_lists, weight = heap[0], [], 0
        while heap and weight < min_overlap:
            target_id = heappop(heap)
            weight += sum(map(weights.__getitem__, lists_by_head[target_id]))
            popped_lists += lists_by_head.pop(target_id)
        if weight < min_overlap:
            break
        if target_id == min_id:
            if min_id in id_range:
                matches.append((min_id, weight))
            target_id += 1
        for list_id in popped_lists:
            postings = posting_lists[list_id]
            position = bisect_left(postings, target_id)
            if (
                position < len(postings)
                and (record_id := postings[position]) < id_range.stop
            ):
                if record_id in lists_by_head:
                    lists_by_head[record_id].append(list_id)
                else:
                    lists_by_head[record_id] = [list_id]
                    heappush(heap, record_id)
    return matches
