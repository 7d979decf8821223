"""Distributed connected components, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step aggregates a minimum per
node and joins it back, so the neighbours of a high-degree node are never collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from holdfast.operators.joins import Lookup
from holdfast.session import materialize_and_aggregate

# The edge list is much smaller than its corpus, so it needs fewer partitions.
_EDGES_PER_TASK = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component, given edges as two id columns.

    Roots and isolated nodes are omitted from the result.
    """
    endpoints = [col(name) for name in edges_df.columns]
    edges_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    while True:
        edges_df = _materialize_edges(edges_df)
        if _is_star_forest(edges_df):
            return edges_df.withColumnRenamed("other", "root")
        edges_df = _small_star(_materialize_edges(_large_star(edges_df)))


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    edges_df, edge_count = materialize_and_aggregate(
        edges_df.filter(col("node") != col("other")).distinct(), count("*")
    )
    return edges_df.coalesce(edge_count // _EDGES_PER_TASK + 1)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("other", "node")).alias("is_larger", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_larger").alias("is_larger"), count("*").alias("degree")
    )
    return not degrees_df.filter((col("is_larger") == 1) & (col("degree") > 1)).count()


def _min_neighbours(edges_df: DataFrame) -> Lookup:
    return Lookup(edges_df.groupBy("node").agg(F.min("other").alias("least")), ["node"])


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_df = edges_df.select(
        col("other").alias("node"), col("node").alias("larger")
    )
    joined_df = _min_neighbours(edges_df).attach(reversed_df)
    return joined_df.select(
        col("larger").alias("node"), coalesce("least", "node").alias("other")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return (
        _min_neighbours(edges_df)
        .attach(edges_df)
        .select(source_node.alias("node"), col("least").alias("other"))
    )
