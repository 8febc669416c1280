"""Test the multi-hop count exchange against an in-memory aggregation."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from linkwright.llm.buffers import unpack_counts
from linkwright.llm.count_exchange import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    COUNT_COLUMNS,
    Routes,
    exchange_totals,
)

KEYS = np.unique(np.random.default_rng(5).integers(0, 2**64, 20_000, np.uint64))


@pytest.mark.parametrize("routes", [Routes(2, 3), Routes(3, 2)])
def test_each_sender_receives_global_totals_for_its_keys(spark, routes):
    rng = np.random.default_rng(1)
    shared_keys = np.array([0, 2**63, 2**64 - 1], np.uint64)
    sender_keys = [
        np.union1d(rng.choice(KEYS[::50], 10 * sender), shared_keys)
        for sender in range(20)
    ]
    sender_counts = [
        [rng.choice([0, 1, 254, 255, 2**40], len(keys)) for _ in COUNT_COLUMNS]
        for keys in sender_keys
    ]
    requests = pa.Table.from_batches(
        [
            routes.parcels(n, keys, sender_counts[n])
            for n, keys in enumerate(sender_keys)
        ]
    )
    responses = (
        exchange_totals(spark.createDataFrame(requests, REQUEST_SCHEMA), routes)
        .toArrow()
        .sort_by("node")
    )

    expected_totals = [Counter() for _ in COUNT_COLUMNS]
    for keys, counts_by_column in zip(sender_keys, sender_counts):
        for totals, counts in zip(expected_totals, counts_by_column):
            totals.update(dict(zip(keys.tolist(), counts.tolist())))
    for sender, keys in enumerate(sender_keys):
        actual = responses.filter(pc.equal(responses["sender"], sender))
        for column, totals in zip(COUNT_COLUMNS, expected_totals):
            assert unpack_counts(actual[column]).tolist() == [
                totals[key] for key in keys.tolist()
            ]
    assert len(responses) == len(requests)
    assert pc.sum(responses["types"]).as_py() == sum(
        map(bool, expected_totals[0].values())
    )


@pytest.mark.parametrize("shards", [1, 90, 9_000, 20_000_000])
def test_fan_out_per_block_is_bounded_regardless_of_shard_count(shards):
    routes = Routes.to_reach(shards)
    requests = routes.parcels(123_456_789, KEYS, [np.ones(len(KEYS), np.int64)] * 2)
    assert shards <= routes.nodes < 1.3 * shards
    assert len(requests) == routes.fan_out <= MAX_FAN_OUT
    assert (
        0 <= pc.min(requests["node"]).as_py()
        and pc.max(requests["node"]).as_py() < routes.nodes
    )


def test_requests_are_evenly_distributed_across_nodes():
    routes = Routes(3, 3)
    counts = [np.ones(len(KEYS[::100]), np.int64)] * 2
    node_loads = Counter(
        node
        for n in range(54)
        for node in routes.parcels(n, KEYS[::100], counts)["node"].to_pylist()
    )
    assert node_loads == dict.fromkeys(range(27), 6)
