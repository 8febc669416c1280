"""Tests for tree model validation, scoring and training."""

from __future__ import annotations

import logging
from itertools import count

import numpy as np
import pytest
from linkwright.kernels.leaves import Scorer, shapley_values
from linkwright.operators.features import FEATURES
from linkwright.operators.tree_model import Node, TreeModel, score_pairs
from linkwright.session import create_local_df
from linkwright.sources.matchers import (
    load_model,
    load_threshold,
    save_model,
    save_threshold,
)
from tests.brute_force.matchers import brute_force_shapley
from tests.brute_force.world import predict_log_odds

STUMP = [
    Node(1, 1, True, False, "pin_match", 0.5, True, 2, 3, 0.0),
    Node(2, 1, False, True, "", 0.0, False, 0, 0, -1.0),
    Node(3, 1, False, True, "", 0.0, False, 0, 0, 1.0),
]


def make_random_trees(rng, depths):
    nodes = []

    def build_subtree(tree_id, depth, is_root):
        children = [
            build_subtree(tree_id, depth - 1, False) if depth else 0 for _ in range(2)
        ]
        split = (
            str(rng.choice(FEATURES)),
            int(rng.integers(5)) / 4,
            bool(rng.integers(2)),
        )
        nodes.append(
            Node(
                len(nodes) + 1,
                tree_id,
                is_root,
                depth == 0,
                *split,
                *children,
                float(rng.normal()),
            )
        )
        return len(nodes)

    for tree_id, depth in enumerate(depths):
        build_subtree(tree_id, depth, True)
    return nodes


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"split_feature": "shoe_size"}, "unknown feature"),
        ({"low_node": 9}, "node 9"),
        ({"high_node": 1}, "node 1"),
        ({"is_root": False}, "exactly one root"),
    ],
)
def test_rejects_malformed_model(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        TreeModel([STUMP[0]._replace(**change), *STUMP[1:]])


def test_scores_and_shapley_values_match_brute_force_on_random_trees():
    rng = np.random.default_rng(5)
    nodes = make_random_trees(rng, [0, 8, *[3] * 40])
    rows = rng.choice([np.nan, -2, 0, 0.25, 0.375, 0.5, 1, 7], (1500, len(FEATURES)))
    leaves = TreeModel(nodes).leaves
    assert Scorer(leaves).log_odds(rows.T) == pytest.approx(
        predict_log_odds(nodes, rows)
    )
    assert shapley_values(leaves, rows[:3].T) == pytest.approx(
        np.array([brute_force_shapley(nodes, row) for row in rows[:3]])
    )


def test_model_and_threshold_round_trip(spark, tmp_path):
    save_model(spark, TreeModel(STUMP, ["extra", "pin_match"]), f"{tmp_path}/model")
    save_threshold(spark, 0.93, f"{tmp_path}/threshold.txt")
    model = load_model(spark, f"{tmp_path}/model")
    assert (model.nodes, model.features) == (STUMP, ("extra", "pin_match"))
    assert load_threshold(spark, f"{tmp_path}/threshold.txt") == 0.93


def test_manually_edited_threshold_is_loaded_and_validated(spark, tmp_path):
    path = tmp_path / "threshold.txt"
    save_threshold(spark, 0.93, str(path))
    path.write_text("0.5\n")
    assert load_threshold(spark, str(path)) == 0.5
    path.write_text("50\n")
    with pytest.raises(ValueError, match="not a probability"):
        load_threshold(spark, str(path))


def make_noisy_examples(spark, size, seed):
    """Generate pairs that match if ``x`` is null or exactly one of ``x`` and ``y`` is high, with 10% label noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(size):
        x = None if rng.random() < 0.2 else rng.random()
        y = rng.random()
        label = (x is None or (x > 0.4) != (y > 0.7)) != (rng.random() < 0.1)
        rows.append((f"S1-{i}", f"S2-{seed}", x, y, None, int(label)))
    return create_local_df(
        spark,
        rows,
        "s1_id string, o_id string, x double, y double, absent double, label int",
    )
