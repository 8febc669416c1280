"""Tests for embedding and nearest-neighbour search, with much finer partitioning than the defaults."""

from __future__ import annotations

import numpy as np
import pytest

from linkwright.operators import neighbours
from linkwright.operators.embeddings import (
    EncoderTrainingConfig,
    fine_tune_encoder,
    embed_names,
)
from linkwright.operators.neighbours import (
    NeighbourSearch,
    approximate_neighbours,
    exact_neighbours,
    pool_of,
    queries_of,
)
from linkwright.plans.dataset import Dataset
from linkwright.session import create_local_df
from tests.brute_force import World, vectors
from tests.comparison import assert_same_rows, collect_rows


def test_embed_names_rejects_empty_encoder(data):
    with pytest.raises(ValueError, match="no grams"):
        embed_names(
            data.distinct("business_name"), data.table("encoder_grams").limit(0)
        )


@pytest.fixture(scope="module")
def supplied(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.01").vectors(), World(f"{data_root}/sf0.01")


def search_cells(embeddings, config):
    return collect_rows(
        approximate_neighbours(
            queries_of(embeddings), pool_of(embeddings), config
        ).drop("neighbour_rank")
    )


def test_fine_tuned_encoder_is_independent_of_partition_count(data):
    def train_weights(num_partitions):
        dataset = Dataset(data.spark.newSession(), data.data_dir)
        dataset.spark.conf.set("spark.sql.shuffle.partitions", num_partitions)
        config = EncoderTrainingConfig(epochs=2, pairs_per_group=40)
        tuned_encoder = fine_tune_encoder(
            dataset.table("encoder_grams"),
            dataset.true_pairs(),
            dataset.distinct("business_name"),
            config,
        )
        return np.array([vector for _, vector in sorted(collect_rows(tuned_encoder))])

    tuned_weights = train_weights(4)
    initial_weights = np.array(
        [vector for _, vector in sorted(collect_rows(data.table("encoder_grams")))]
    )
    assert (
        np.abs(tuned_weights - train_weights(16)).max()
        < 1e-6
        < 1e-2
        < np.abs(tuned_weights - initial_weights).max()
    )


def test_returns_k_neighbours_with_duplicates_zero_vectors_and_sparse_cells(spark):
    embeddings = [[1.0, 0.0]] * 1500 + [[0.0, 1.0]] * 2 + [[0.0, 0.0]] * 3
    schema = "source int, country string, {} string, embedding array<double>"
    pool = create_local_df(
        spark,
        [(2, "US", f"S2-{n:04}", vector) for n, vector in enumerate(embeddings)],
        schema.format("o_id"),
    )
    queries = create_local_df(
        spark,
        [(2, "US", f"S1-{n}", embeddings[n]) for n in (0, 1500, 1502)],
        schema.format("s1_id"),
    )
    expected_scores = {
        "S1-0": [1.0] * 4,
        "S1-1500": [1.0, 1.0, 0.0, 0.0],
        "S1-1502": [0.0] * 4,
    }
    config = NeighbourSearch(
        k=4, pool_per_tile=100, pool_per_cell=500, target_recall=0.1
    )
    approximate_df = approximate_neighbours(queries, pool, config).select(
        "s1_id", "embed_score"
    )
    assert_same_rows(
        approximate_df,
        [
            (query_id, score)
            for query_id, top_scores in expected_scores.items()
            for score in top_scores
        ],
    )

    exact_df = exact_neighbours(queries, pool, NeighbourSearch(k=3)).filter(
        "s1_id = 'S1-1500'"
    )
    assert_same_rows(
        exact_df.select("neighbour_rank", "o_id"),
        [(1, "S2-1500"), (2, "S2-1501"), (3, "S2-0000")],
    )
