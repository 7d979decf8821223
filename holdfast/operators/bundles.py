"""Boosted-tree model bundles stored in a table. Each row holds the trees, scaler and feature order."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exp,
    expr,
    inline,
    lit,
    posexplode,
    struct,
)

from holdfast.functions.risk import predicted_churn
from holdfast.functions.vectors import align_features
from holdfast.operators.metrics import evaluate
from holdfast.operators.tree_walk import Tree, leaf_sum, running_leaf_sums
from holdfast.schema import FEATURES, LABEL, PROBABILITY, require_columns
from holdfast.session import materialize_and_aggregate

BUNDLES_PER_SCAN = 16


@dataclass(frozen=True)
class Bundle:
    """A model loaded from one row of the bundle table, ready for scoring."""

    bundle_id: int
    feature_names: list[str]
    mean: list[float]
    scale: list[float]
    base_margin: float
    trees: list[Tree]

    missing_number = 0.0

    @classmethod
    def from_row(cls, row: Row | None) -> "Bundle":
        """Deserialise a bundle, failing fast if the row is missing or a tree is malformed."""
        if row is None:
            raise LookupError("there is no saved model bundle")
        nodes_by_tree = defaultdict(dict)
        for node in row.nodes:
            nodes_by_tree[node.tree_no][node.node_no] = node
        try:
            trees = [
                _sort_nodes_topologically(nodes_by_tree[tree_no])
                for tree_no in sorted(nodes_by_tree)
            ]
        except KeyError as exc:
            raise ValueError(
                f"a tree of bundle {row.bundle_id} lacks node {exc}"
            ) from None
        return cls(
            row.bundle_id,
            row.feature_names,
            row.scaler_mean,
            row.scaler_scale,
            row.base_margin,
            trees,
        )

    @classmethod
    def newest(cls, bundles: DataFrame) -> "Bundle":
        """Load the bundle with the highest id, which is the one used for serving."""
        return cls.from_row(bundles.orderBy(desc("bundle_id")).first())

    @classmethod
    def oldest(cls, bundles: DataFrame) -> "Bundle":
        """Load the bundle with the lowest id."""
        return cls.from_row(bundles.orderBy("bundle_id").first())

    def probability(self, vector: Column) -> Column:
        """Return the churn probability for an unscaled vector in this bundle's feature order."""
        return self.probability_of_leaves(
            leaf_sum(vector, self.trees, self.mean, self.scale)
        )

    def probability_of_leaves(self, leaf_total: Column) -> Column:
        """Convert a sum of leaf values to a probability by adding the base margin and applying the sigmoid."""
        return 1 / (1 + exp(-(leaf_total + self.base_margin)))

    def score(
        self, rows: DataFrame, vector: Column | None = None, output: str = PROBABILITY
    ) -> DataFrame:
        """Add the churn probability as ``output``. By default, ``vector`` is assembled from the feature columns."""
        if vector is None:
            required_features = [
                name for name in self.feature_names if name in FEATURES
            ]
            require_columns(rows.columns, required_features, "the table to score")
            vector = align_features(self.feature_names, rows.columns)
        return rows.withColumn(output, self.probability(vector))


def compute_learning_curve(bundle: Bundle, labelled: DataFrame) -> DataFrame:
    """Compute ROC-AUC and accuracy after each boosting round. Each tree is evaluated only once per row."""
    cumulative_sums = running_leaf_sums(
        align_features(bundle.feature_names), bundle.trees, bundle.mean, bundle.scale
    )
    round_scores = labelled.select(
        LABEL, posexplode(cumulative_sums).alias("tree_no", "leaves")
    ).select(
        (col("tree_no") + 1).alias("round_no"),
        LABEL,
        bundle.probability_of_leaves(col("leaves")).alias(PROBABILITY),
    )
    return evaluate(round_scores, ["round_no"]).selectExpr(
        "round_no", "roc_auc", "tp + tn as correct_rows", "accuracy"
    )


def compare_bundles(bundles: DataFrame, labelled: DataFrame) -> DataFrame:
    """Evaluate all bundles, one batch per scan, and flag the most accurate. Ties go to the lowest bundle id."""
    batches = batched(map(Bundle.from_row, bundles.toLocalIterator()), BUNDLES_PER_SCAN)
    batch_results = [_compute_accuracies(batch, labelled) for batch in batches]
    if not batch_results:
        raise LookupError("there is no saved model bundle")
    best_id_expr = expr("min_by(bundle_id, struct(-correct_rows, bundle_id))")
    comparison, best_id = materialize_and_aggregate(
        reduce(DataFrame.unionByName, batch_results), best_id_expr
    )
    return comparison.withColumn("selected", col("bundle_id") == best_id)


def _compute_accuracies(batch: Sequence[Bundle], labelled: DataFrame) -> DataFrame:
    predictions = [
        predicted_churn(bundle.probability(align_features(bundle.feature_names)))
        for bundle in batch
    ]
    results = [
        struct(
            lit(bundle.bundle_id).cast("bigint").alias("bundle_id"),
            lit(len(bundle.trees)).alias("tree_count"),
            lit(sum(name not in FEATURES for name in bundle.feature_names)).alias(
                "absent_features"
            ),
            expr(f"count_if(predictions[{index}] = 1) as predicted_churners"),
            expr(f"count_if(predictions[{index}] = {LABEL}) as correct_rows"),
            expr(f"avg(int(predictions[{index}] = {LABEL})) as accuracy"),
        )
        for index, bundle in enumerate(batch)
    ]
    scored = labelled.select(LABEL, array(*predictions).alias("predictions"))
    return scored.agg(array(*results).alias("results")).select(inline("results"))


def _sort_nodes_topologically(nodes: Mapping[int, Row]) -> Tree:
    """Reindex the nodes reachable from the root (node 0) in evaluation order: leaves, then splits bottom-up."""
    children, stack = {}, [0]
    while stack:
        node_no = stack.pop()
        if node_no not in children:
            node = nodes[node_no]
            children[node_no] = (
                () if node.leaf_value is not None else (node.yes_node, node.no_node)
            )
            stack.extend(children[node_no])
    bottom_up = [
        nodes[node_no] for node_no in TopologicalSorter(children).static_order()
    ]
    leaves = [node for node in bottom_up if node.leaf_value is not None]
    splits = [node for node in bottom_up if node.leaf_value is None]
    node_index = {node.node_no: index for index, node in enumerate(leaves + splits)}
    return Tree(
        [leaf.leaf_value for leaf in leaves],
        [
            (
                node.feature_no,
                node.threshold,
                node_index[node.yes_node],
                node_index[node.no_node],
            )
            for node in splits
        ],
    )
