"""In-memory final steps for subgraphs that are known to fit in a single task."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa


def label_components(edges: pa.Table) -> pa.Table:
    """Label each node in the edges ``(a, b)`` with a representative node of its connected component."""
    endpoints = (
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    a, b = endpoints.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(endpoints.dictionary))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return pa.table(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )


def choose_greedily(pairs: pa.Table) -> pa.Table:
    """Greedily select one-to-one matches within each source, in descending score order."""
    pairs = pairs.sort_by(
        [("proba", "descending"), ("s1_id", "ascending"), ("o_id", "ascending")]
    )
    matched_masters = set()
    matched_records = set()
    selected_rows = []
    columns = (pairs[name].to_pylist() for name in ("source", "s1_id", "o_id"))
    for row, (source, master_id, record_id) in enumerate(zip(*columns)):
        if (
            source,
            master_id,
        ) not in matched_masters and record_id not in matched_records:
            matched_masters.add((source, master_id))
            matched_records.add(record_id)
            selected_rows.append(row)
    return pairs.select(["s1_id", "o_id", "source", "proba"]).take(selected_rows)


def propagate_master_ids(members: pa.Table, hops: int) -> pa.Table:
    """Propagate ``s1_id`` breadth-first over shared links, starting from the records assigned at depth ``hops``."""
    links_by_record = defaultdict(list)
    records_by_link = defaultdict(list)
    frontier = {}
    for record_id, link, master_id in zip(
        *(members[name].to_pylist() for name in ("o_id", "link", "s1_id"))
    ):
        links_by_record[record_id].append(link)
        records_by_link[link].append(record_id)
        if master_id is not None:
            frontier[record_id] = master_id
    # Seed the queue in master id order; every later BFS level inherits that order.
    queue = [
        (record_id, frontier[record_id], hops)
        for record_id in sorted(frontier, key=frontier.get)
    ]
    visited = set(frontier)
    for record_id, master_id, distance in queue:
        for link in links_by_record[record_id]:
            unvisited = [
                neighbour
                for neighbour in records_by_link.pop(link, ())
                if neighbour not in visited
            ]
            visited.update(unvisited)
            queue.extend(
                (neighbour, master_id, distance + 1) for neighbour in unvisited
            )
    result_type = pa.struct(
        {"o_id": pa.string(), "s1_id": pa.string(), "hops": pa.int32()}
    )
    return pa.Table.from_struct_array(pa.array(queue[len(frontier) :], result_type))
