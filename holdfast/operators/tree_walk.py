"""Evaluate a model bundle's trees on Arrow batches. This is the only scoring code that runs in Python.

As a single SQL expression, a hundred trees compile to a method too large for the JVM to optimise
and score several times slower. This module is pickled by value so that executors do not need the
package installed; it must therefore not import anything from the package.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Different combinations of leaves can have the same sum. Round it so that such rows tie instead
# of being ordered by floating-point error.
_SUM_DECIMALS = 12


class Tree(NamedTuple):
    """A decision tree indexed leaves first, then splits with children before parents; the root is last.

    Each split is (feature index, threshold, child if below the threshold, child otherwise).
    """

    leaf_values: Sequence[float]
    splits: Sequence[tuple[int, float, int, int]]


def leaf_sum(
    vector: Column, trees: Sequence[Tree], mean: Sequence[float], scale: Sequence[float]
) -> Column:
    """Standardise the vector and sum its leaf values across all trees. Return null for a null vector."""

    @arrow_udf("double")
    def walk_trees(vectors: pa.Array) -> pa.Array:
        non_null_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        sums = np.zeros(len(vectors))
        sums[non_null_mask] = sum(
            _iter_leaf_values(vectors.drop_null(), trees, mean, scale)
        )
        return pa.array(sums.round(_SUM_DECIMALS), mask=~non_null_mask)

    return walk_trees(vector)


def running_leaf_sums(
    vector: Column, trees: Sequence[Tree], mean: Sequence[float], scale: Sequence[float]
) -> Column:
    """Return an array of the cumulative leaf sum after each tree. The vector must not be null."""

    @arrow_udf("array<double>")
    def walk_trees_in_stages(vectors: pa.Array) -> pa.Array:
        cumulative_sums = np.cumsum(
            list(_iter_leaf_values(vectors, trees, mean, scale)), axis=0
        )
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(trees)
        return pa.ListArray.from_arrays(
            offsets, cumulative_sums.T.ravel().round(_SUM_DECIMALS)
        )

    return walk_trees_in_stages(vector)


def _iter_leaf_values(
    vectors: pa.Array,
    trees: Sequence[Tree],
    mean: Sequence[float],
    scale: Sequence[float],
) -> Iterator[np.ndarray]:
    """Yield each row's leaf value, one array per tree. Missing inputs are NaN and follow the right branch."""
    matrix = (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), len(mean))
    )
    with np.errstate(over="ignore"):
        scaled = np.ascontiguousarray(((matrix - mean) / scale).T)
    for leaf_values, splits in trees:
        # Selecting leaf indices with arithmetic on a small integer dtype is much faster than branching.
        leaf_ids = list(
            np.arange(len(leaf_values), dtype=np.min_scalar_type(-len(leaf_values)))
        )
        for feature, threshold, left, right in splits:
            leaf_ids.append(
                leaf_ids[right]
                + (scaled[feature] < threshold) * (leaf_ids[left] - leaf_ids[right])
            )
        yield np.broadcast_to(np.take(leaf_values, leaf_ids[-1]), len(vectors))
