"""Build the suffix array of a token stream and use it to find repeated n-grams."""

import numpy as np

from holdfast.llm.arrays import runs


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes, using prefix doubling that re-sorts only tied suffixes."""
    size = len(tokens)
    order = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = suffixes = order[tied][key_order]
        group_offsets = runs(keys[key_order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(tied[group_offsets[:-1]] + 1, group_sizes)
        still_tied = np.repeat(group_sizes > 1, group_sizes)
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = (
            ranks[suffixes] * (size + 1)
            + ranks[np.minimum(suffixes + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def count_ngram_owners(
    tokens: np.ndarray, owners: np.ndarray, length: int
) -> np.ndarray:
    """Count the distinct owners of the n-gram of ``length`` tokens starting at each position."""
    order = suffix_array(tokens)
    matching_pairs = np.flatnonzero(
        np.maximum(order[1:], order[:-1]) + length <= len(tokens)
    )
    for offset in reversed(range(length)):
        matching_pairs = matching_pairs[
            tokens[order[matching_pairs] + offset]
            == tokens[order[matching_pairs + 1] + offset]
        ]
    # Adjacent suffixes with a long enough common prefix form an interval holding all occurrences of one n-gram.
    matches_previous = np.zeros(len(tokens) + 1, bool)
    matches_previous[matching_pairs + 1] = True
    repeat_ranks = np.flatnonzero(matches_previous[:-1] | matches_previous[1:])
    interval_ids = np.cumsum(~matches_previous[repeat_ranks])
    stride = owners.max(initial=0) + 1
    counts = np.ones(len(tokens), np.int64)
    counts[order[repeat_ranks]] = np.bincount(
        np.unique(interval_ids * stride + owners[order[repeat_ranks]]) // stride
    )[interval_ids]
    return counts
