"""Exact top-k dot product search between one tile of queries and one tile of a pool."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from linkwright.kernels.arrays import start_offsets, to_matrix

# Scores are compared in millionths. A neighbour's ``cost`` is its negated score in that unit, so
# sorting ascending by (cost, id) gives the result order.
SCORE_SCALE = 1_000_000

# Dimensions of each matrix product, chosen to fit in the CPU cache.
QUERIES_PER_STEP = 128
TARGETS_PER_STEP = 1024

LISTS_PER_BATCH = 1000

NEAREST_SCHEMA = pa.schema(
    [
        ("source", pa.int32()),
        ("country", pa.string()),
        ("s1_id", pa.string()),
        ("nearest", pa.list_(pa.struct({"cost": pa.int32(), "o_id": pa.string()}))),
    ]
)


def _top_k_keys(
    vectors: np.ndarray, targets: np.ndarray, tie_breakers: np.ndarray, k: int
) -> np.ndarray:
    """Return each vector's ``k`` lowest keys. A key is a rounded cost plus the target's fractional tie-breaker.

    The first batch of targets sets a cost threshold for each vector. Later targets lose all ties, so only the
    few that beat the threshold are processed further. Both matrices have an extra last column (all ones in
    ``targets``) so that the matrix product also subtracts the threshold.
    """
    first_batch_size = max(TARGETS_PER_STEP, k)
    top_keys = np.rint(vectors @ targets[:first_batch_size].T)
    top_keys += tie_breakers[:first_batch_size]
    top_keys.partition(k - 1)
    for start in range(first_batch_size, len(targets), TARGETS_PER_STEP):
        thresholds = np.floor(top_keys[:, k - 1]) - 0.5
        vectors[:, -1] = -thresholds
        cost_deltas = vectors @ targets[start : start + TARGETS_PER_STEP].T
        hit_idx = np.flatnonzero(cost_deltas <= 0)
        row, column = np.divmod(hit_idx, cost_deltas.shape[1])
        keys = (
            np.rint(cost_deltas.take(hit_idx) + thresholds[row])
            + tie_breakers[start + column]
        )
        counts = np.bincount(row, minlength=len(vectors))
        candidate_keys = np.full((len(vectors), counts.max()), np.inf)
        candidate_keys[row, np.arange(len(row)) - start_offsets(counts)[row]] = keys
        top_keys = np.hstack([top_keys[:, :k], candidate_keys])
        top_keys.partition(k - 1)
    return np.sort(top_keys[:, :k])


def nearest_in_tile(queries: pa.Table, pool: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` pool records in order, keeping only costs below its ``cost_to_beat``."""
    if not len(queries) or not len(pool):
        return NEAREST_SCHEMA.empty_table()
    pool = pool.select(["o_id", "embedding"]).sort_by("o_id")
    vectors = np.column_stack(
        [to_matrix(queries["embedding"]) * -SCORE_SCALE, np.zeros(len(queries))]
    )
    targets = np.column_stack([to_matrix(pool["embedding"]), np.ones(len(pool))])
    index_scale = 1 << len(pool).bit_length()
    tie_breakers = np.arange(len(pool)) / index_scale
    batches = np.array_split(vectors, -(-len(vectors) // QUERIES_PER_STEP))
    top_keys = np.vstack(
        [
            _top_k_keys(batch, targets, tie_breakers, min(k, len(pool)))
            for batch in batches
        ]
    )

    costs = np.floor(top_keys)
    below_threshold = costs < queries["cost_to_beat"].to_numpy()[:, None]
    ids = pool["o_id"].take(
        ((top_keys - costs)[below_threshold] * index_scale).astype(np.int64)
    )
    return to_neighbour_lists(
        queries, below_threshold.sum(axis=1), costs[below_threshold], ids
    )


def to_neighbour_lists(
    queries: pa.Table, counts: np.ndarray, costs: np.ndarray, ids: pa.ChunkedArray
) -> pa.Table:
    """Group flat ``costs`` and ``ids`` into one ``NEAREST_SCHEMA`` row per query that has neighbours."""
    entries = pa.StructArray.from_arrays(
        [costs.astype(np.int32), ids.combine_chunks()], ["cost", "o_id"]
    )
    lists = pa.ListArray.from_arrays(np.append(0, counts.cumsum()), entries)
    result = pa.table(
        [queries["source"], queries["country"], queries["s1_id"], lists], NEAREST_SCHEMA
    ).filter(counts > 0)
    return pa.Table.from_batches(result.to_batches(LISTS_PER_BATCH), NEAREST_SCHEMA)
