"""Multi-hop aggregation of counts by key across corpus blocks, returning to each block the totals for its keys.

If every block wrote to every shard, the row count would grow as blocks times shards. Instead, a sender
range-partitions its sorted keys into a bounded number of requests, and each intermediate node merges its requests
and repartitions them into narrower key ranges. Nodes in the last hop see all counts for their keys. Responses take
the reverse route and hold only the totals, in key order. Every node in every hop receives about one shard of data,
and even a hot key costs only one entry per request.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkwright.llm.buffers import (
    COUNTS_TYPE,
    pack_counts,
    compress_ints,
    unpack_counts,
    decompress_ints,
)
from linkwright.llm.ngrams import shard_bounds
from linkwright.session import group_round_robin, num_shuffle_partitions

MAX_FAN_OUT = 64

# Each key has two counts: total occurrences, and occurrences in a marked subset of the corpus.
COUNT_COLUMNS = ("counts", "marked_counts")
RESPONSE_SCHEMA = f"node int, sender int, counts {COUNTS_TYPE}, marked_counts {COUNTS_TYPE}, types long"
REQUEST_SCHEMA = f"node int, sender int, counts {COUNTS_TYPE}, marked_counts {COUNTS_TYPE}, keys binary"


@dataclass(frozen=True)
class Routes:
    """Routing topology with ``hops`` layers of nodes, where each sender writes to at most ``fan_out`` nodes."""

    hops: int
    fan_out: int

    @classmethod
    def to_reach(cls, shards: int, max_fan_out: int = MAX_FAN_OUT) -> Routes:
        """Choose the fewest hops (minimum two), then the smallest fan-out, for at least ``shards`` nodes per layer."""
        if max_fan_out < 2:
            raise ValueError("max_fan_out must be at least 2")
        hops = next(hops for hops in count(2) if max_fan_out**hops >= shards)
        return cls(
            hops, next(fan_out for fan_out in count(1) if fan_out**hops >= shards)
        )

    @property
    def nodes(self) -> int:
        return self.fan_out**self.hops

    def parcels(
        self,
        sender: int,
        keys: np.ndarray,
        count_arrays: list[np.ndarray],
        hop: int = 1,
    ) -> pa.RecordBatch:
        """Build ``REQUEST_SCHEMA`` rows for sorted distinct ``keys``. Senders map round-robin to a key range's nodes."""
        ranges, bounds = shard_bounds(keys, self.fan_out**hop)
        nodes_per_range = self.fan_out ** (self.hops - hop)
        key_deltas = [
            compress_ints(np.diff(keys[start:end], prepend=np.uint64(0)))
            for start, end in pairwise(bounds)
        ]
        return pa.record_batch(
            {
                "node": ranges * nodes_per_range + sender % nodes_per_range,
                "sender": np.full(len(ranges), sender, np.int32),
                **{
                    name: pack_counts(counts, bounds)
                    for name, counts in zip(COUNT_COLUMNS, count_arrays)
                },
                "keys": pa.array(key_deltas, pa.binary()),
            }
        )


def exchange_totals(parcels: DataFrame, routes: Routes, hop: int = 1) -> DataFrame:
    """Return one ``RESPONSE_SCHEMA`` row per request in ``parcels``, with the totals for its keys.

    A sender's responses, sorted by ``node``, follow the order of its keys. Over all rows, ``types`` sums to the
    number of distinct keys with a non-zero count.
    """
    n_partitions = min(routes.nodes, num_shuffle_partitions(parcels.sparkSession))
    requests_by_node = group_round_robin(parcels, "node", n_partitions)
    if hop == routes.hops:
        return requests_by_node.applyInArrow(_build_responses, RESPONSE_SCHEMA)
    forwarded = requests_by_node.applyInArrow(
        lambda requests: _forward_requests(requests, routes, hop + 1), REQUEST_SCHEMA
    )
    responses = group_round_robin(
        exchange_totals(forwarded, routes, hop + 1), "sender", n_partitions
    )
    return requests_by_node.cogroup(responses).applyInArrow(
        _propagate_responses, RESPONSE_SCHEMA
    )


class _MergedRequests(NamedTuple):
    """One node's requests, their distinct ``keys``, each entry's index into ``keys``, and each request's offset."""

    parcels: pa.Table
    keys: np.ndarray
    places: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, parcels: pa.Table) -> _MergedRequests:
        sorted_runs = [
            decompress_ints(key_deltas, np.uint64).cumsum()
            for key_deltas in parcels["keys"]
        ]
        keys = np.concatenate(sorted_runs)
        order = keys.argsort(kind="stable")
        keys, key_indices = keys[order], np.empty(len(keys), np.intp)
        is_first = np.append(True, keys[1:] != keys[:-1])
        key_indices[order] = is_first.cumsum() - 1
        return cls(
            parcels, keys[is_first], key_indices, np.cumsum([0, *map(len, sorted_runs)])
        )

    def sums(self) -> list[np.ndarray]:
        return [
            np.bincount(self.places, unpack_counts(self.parcels[name])).astype(np.int64)
            for name in COUNT_COLUMNS
        ]

    def answers(self, totals: list[np.ndarray], n_distinct: int) -> pa.Table:
        return pa.table(
            {
                **{name: self.parcels[name] for name in ("node", "sender")},
                **{
                    name: pack_counts(total[self.places], self.bounds)
                    for name, total in zip(COUNT_COLUMNS, totals)
                },
                "types": np.where(np.arange(len(self.parcels)) == 0, n_distinct, 0),
            }
        )


def _forward_requests(parcels: pa.Table, routes: Routes, hop: int) -> pa.Table:
    merged = _MergedRequests.of(parcels)
    return pa.table(
        routes.parcels(parcels["node"][0].as_py(), merged.keys, merged.sums(), hop)
    )


def _build_responses(parcels: pa.Table) -> pa.Table:
    merged = _MergedRequests.of(parcels)
    totals = merged.sums()
    return merged.answers(totals, np.count_nonzero(totals[0]))


def _propagate_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("node")
    totals = [unpack_counts(answers[name]) for name in COUNT_COLUMNS]
    return _MergedRequests.of(parcels).answers(
        totals, answers["types"].to_numpy().sum()
    )
