"""A tree ensemble stored as a table of nodes, with pair scoring, feature ablation and explanations.

Features are cast to 32-bit floats before they are compared with a split. A value takes the low branch if it is
at most the split value, and null follows the node's default direction.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    exp,
    expr,
    lit,
    posexplode,
)

from linkwright.defaults import MATCH_THRESHOLD, PAIR_KEYS
from linkwright.functions.measures import MIN_PROBABILITY, log_loss
from linkwright.kernels.arrays import to_columns, to_lists
from linkwright.kernels.leaves import MASK_BITS, Leaves, Scorer, shapley_values
from linkwright.operators.features import FEATURES
from linkwright.session import create_local_df

# A model is sent to every executor; 500 trees of 63 leaves have 62,500 nodes.
MAX_NODES = 500_000

_LOSS_SCHEMA = "tree_id long, total double, pairs long"


class Node(NamedTuple):
    node_id: int
    tree_id: int
    is_root: bool
    is_leaf: bool
    split_feature: str
    split_value: float
    null_goes_low: bool
    low_node: int
    high_node: int
    leaf_value: float


class TreeModel:
    """A tree ensemble whose leaf values sum to a pair's log-odds. A malformed model raises ``ValueError``.

    ``leaves`` holds the trees in id order, and ``last_rows`` maps each tree id to its last row in ``leaves``.
    """

    def __init__(self, nodes: Sequence[Node], features: Sequence[str] = FEATURES):
        self.nodes = sorted(nodes)
        self.features = tuple(features)
        roots = sorted(
            (node for node in self.nodes if node.is_root), key=lambda root: root.tree_id
        )
        if Counter(root.tree_id for root in roots) != Counter(
            {node.tree_id for node in self.nodes}
        ):
            raise ValueError("every tree of the model must have exactly one root")
        unvisited = {node.node_id: node for node in self.nodes}
        num_features = len(self.features)
        unreachable_leaf = (
            np.full(num_features, np.inf),
            np.full(num_features, np.inf),
            np.zeros(num_features, bool),
            0.0,
        )
        leaf_regions, self.last_rows = [], {}
        for root in roots:
            leaf_regions.extend(self._boxes(root, unvisited))
            leaf_regions.extend([unreachable_leaf] * (-len(leaf_regions) % MASK_BITS))
            self.last_rows[root.tree_id] = len(leaf_regions) // MASK_BITS - 1
        leaf_arrays = map(
            np.array, zip(*leaf_regions or [unreachable_leaf] * MASK_BITS)
        )
        self.leaves = Leaves(
            *(array.reshape(-1, MASK_BITS, *array.shape[1:]) for array in leaf_arrays)
        )

    @classmethod
    def from_table(
        cls, nodes: DataFrame, features: Sequence[str] = FEATURES
    ) -> TreeModel:
        table = nodes.select(*Node._fields).limit(MAX_NODES + 1).toArrow()
        if len(table) > MAX_NODES:
            raise ValueError(f"the model has more than {MAX_NODES} nodes")
        return cls([Node(**row) for row in table.to_pylist()], features)

    def _boxes(self, root: Node, unvisited: dict[int, Node]) -> Iterator[tuple]:
        num_features = len(self.features)
        stack = [
            (
                root.node_id,
                np.full(num_features, -np.inf),
                np.full(num_features, np.inf),
                np.ones(num_features, bool),
            )
        ]
        while stack:
            node_id, lower_bounds, upper_bounds, accepts_null = stack.pop()
            node = unvisited.pop(node_id, None)
            if node is None:
                raise ValueError(
                    f"the model names node {node_id}, which is unknown or has two parents"
                )
            if node.is_leaf:
                yield lower_bounds, upper_bounds, accepts_null, node.leaf_value
                continue
            if node.split_feature not in self.features:
                raise ValueError(
                    f"node {node_id} names the unknown feature {node.split_feature!r}"
                )
            split_mask = np.arange(num_features) == self.features.index(
                node.split_feature
            )
            low_child_upper = np.where(
                split_mask, np.minimum(upper_bounds, node.split_value), upper_bounds
            )
            high_child_lower = np.where(
                split_mask, np.maximum(lower_bounds, node.split_value), lower_bounds
            )
            stack.append(
                (
                    node.low_node,
                    lower_bounds,
                    low_child_upper,
                    accepts_null & (~split_mask | node.null_goes_low),
                )
            )
            stack.append(
                (
                    node.high_node,
                    high_child_lower,
                    upper_bounds,
                    accepts_null & ~(split_mask & node.null_goes_low),
                )
            )

    def inputs(self) -> Column:
        """Return the model's features, in order, as one struct of 32-bit floats."""
        return expr(
            f"struct({', '.join(f'float({name}) AS {name}' for name in self.features)})"
        )


def _sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def log_odds(model: TreeModel) -> Column:
    """Return the model's log-odds for a row of features."""
    scorer = Scorer(model.leaves)

    @arrow_udf("double")
    def evaluate(inputs: pa.Array) -> pa.Array:
        return pa.array(scorer.log_odds(to_columns(inputs)))

    # Mark the UDF nondeterministic, or Spark would re-evaluate it in any later filter on the score.
    return evaluate.asNondeterministic()(model.inputs())


def score_pairs(
    features: DataFrame, model: TreeModel, output_column: str = "proba"
) -> DataFrame:
    """Add the model's match probability to each row of features."""
    return features.withColumn(output_column, _sigmoid(log_odds(model)))


def learning_curve(labelled_pairs: DataFrame, model: TreeModel) -> DataFrame:
    """Compute the ``log_loss`` of the ensemble truncated after each ``tree_id``, in a single pass."""
    scorer = Scorer(model.leaves)
    tree_ids = list(model.last_rows)
    last_rows = list(model.last_rows.values())

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = batch["label"].to_numpy()[:, None] == 1
            loss_sums = np.zeros(len(tree_ids))
            for rows, cumulative_log_odds in scorer.running_log_odds(
                to_columns(batch["inputs"])
            ):
                proba = np.exp(-np.logaddexp(0, -cumulative_log_odds[:, last_rows]))
                loss_sums -= np.log(
                    np.where(is_match[rows], proba, 1 - proba).clip(MIN_PROBABILITY)
                ).sum(axis=0)
            pair_counts = np.full(len(tree_ids), len(batch))
            yield pa.record_batch(
                {
                    "tree_id": np.array(tree_ids, np.int64),
                    "total": loss_sums,
                    "pairs": pair_counts,
                }
            )

    batch_losses = labelled_pairs.select(
        "label", model.inputs().alias("inputs")
    ).mapInArrow(sum_batch_losses, _LOSS_SCHEMA)
    return batch_losses.groupBy("tree_id").agg(
        (F.sum("total") / F.sum("pairs")).alias("log_loss")
    )


def feature_ablation(
    labelled_pairs: DataFrame, model: TreeModel, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Compute log loss and match counts with all features, and with each feature set to null in turn."""
    scorer = Scorer(model.leaves)
    ablated_features = ("none", *model.features)

    @arrow_udf("array<double>")
    def evaluate(inputs: pa.Array) -> pa.Array:
        return to_lists(
            scorer.ablated_log_odds(to_columns(inputs)).T.ravel(), len(ablated_features)
        )

    is_match = col("proba") >= threshold
    metrics = (
        labelled_pairs.select(
            "label", evaluate.asNondeterministic()(model.inputs()).alias("variants")
        )
        .withColumn("was_match", _sigmoid(col("variants")[0]) >= threshold)
        .selectExpr("label", "was_match", "posexplode(variants) AS (variant, log_odds)")
        .withColumn("proba", _sigmoid(col("log_odds")))
        .groupBy("variant")
        .agg(
            avg(log_loss("proba", "label")).alias("log_loss"),
            count_if(is_match).alias("matches"),
            count_if(is_match & (col("label") == 1)).alias("true_matches"),
            count_if(is_match != col("was_match")).alias("flipped"),
        )
    )
    variants = create_local_df(
        labelled_pairs.sparkSession,
        enumerate(ablated_features),
        "variant int, withheld string",
    )
    return (
        variants.join(metrics, "variant", "left")
        .drop("variant")
        .fillna(0, ["matches", "true_matches", "flipped"])
    )


def explain_scores(features: DataFrame, model: TreeModel) -> DataFrame:
    """Return the exact Shapley value per pair and feature, in log-odds relative to an all-null baseline."""
    leaves = model.leaves
    num_features = len(model.features)

    @arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        return to_lists(
            shapley_values(leaves, to_columns(inputs)).round(9).ravel() + 0.0,
            num_features,
        )

    base_value = float(leaves.values[leaves.holds_null.all(axis=-1)].sum())
    contributions = features.select(
        *PAIR_KEYS,
        compute_contributions.asNondeterministic()(model.inputs()).alias("shares"),
    )
    return contributions.select(
        *PAIR_KEYS, posexplode("shares").alias("place", "contribution")
    ).select(
        *PAIR_KEYS,
        lit(list(model.features))[col("place")].alias("feature"),
        "contribution",
        lit(base_value).alias("base_value"),
    )
