"""Reference implementations for matches, ID lists, crosswalks and clusters derived from logged scores."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

from tests.brute_force.world import grouped, mean, source_of


def _join_ids(ids):
    return ",".join(sorted(ids)) or None


def id_lists(scores, masters):
    pairs = grouped(scores, lambda pair: pair[0])
    return [
        (
            m,
            *(
                _join_ids(pair[1] for pair in pairs[m] if scores[pair] >= threshold)
                for threshold in (0.1, 0.8)
            ),
        )
        for m in masters
    ]


def select_matches(dataset):
    return [
        (*pair, proba, proba >= 0.8)
        for pair, proba in dataset.logged.items()
        if proba >= 0.1
    ]


def entity_id_lists(dataset):
    return id_lists(dataset.logged, dataset.masters)


def stream_match_lists(dataset):
    valid_rows = (
        row
        for row in dataset.table("score_log")
        if row.proba is not None and row.scored_at
    )
    latest_scores = {
        row[:2]: row.proba
        for row in sorted(valid_rows, key=lambda row: (row.scored_at, row.proba))
    }
    for master_id, pairs in grouped(latest_scores, lambda pair: pair[0]).items():
        matched_ids = [pair[1] for pair in pairs if latest_scores[pair] >= 0.8]
        yield master_id, len(pairs), len(matched_ids), _join_ids(matched_ids)


def _sort_matches_by_score(dataset):
    return sorted(
        ((*pair, proba) for pair, proba in dataset.matches.items()),
        key=lambda row: (-row[2], row),
    )


def best_owner(dataset):
    for record_id, matches in grouped(
        _sort_matches_by_score(dataset), lambda row: row[1]
    ).items():
        best, runner_up = [*matches, (None, None, None)][:2]
        yield record_id, best[0], best[2], runner_up[0], runner_up[2], len(matches)


def one_to_one_matches(dataset):
    assigned = set()
    for master_id, record_id, proba in _sort_matches_by_score(dataset):
        if (source := source_of(record_id)) and assigned.isdisjoint(
            [(source, master_id), record_id]
        ):
            assigned.update([(source, master_id), record_id])
            yield master_id, record_id, source, proba


def review_queue(dataset):
    entries = [
        (dataset.logged[a.id, b.id], a, b)
        for a, b in dataset.known(dataset.logged)
        if dataset.logged[a.id, b.id] >= 0.1
    ]
    for (country, is_match), queue in grouped(
        entries, lambda entry: (entry[1].country, entry[0] >= 0.8)
    ).items():
        queue.sort(
            key=lambda entry: (
                entry[0] if is_match else -entry[0],
                entry[1].id,
                entry[2].id,
            )
        )
        yield from (
            (a.id, b.id, country, is_match, rank, p, a.name, b.name)
            for rank, (p, a, b) in enumerate(queue[:100], 1)
        )


def _most_common(values):
    counts = Counter(values)
    return max(sorted(counts), key=counts.get, default=None)


def enrich_master(dataset):
    matches_by_master = grouped(
        dataset.known(row[:2] for row in _sort_matches_by_score(dataset)),
        lambda pair: pair[0].id,
    )
    for master in dataset.records(1):
        matched_records = [record for _, record in matches_by_master[master.id]]
        address_and_id = next(
            (
                (record.address, record.id)
                for record in (master, *matched_records)
                if record.tokens
            ),
            (None, None),
        )
        postal_code = _most_common(
            postal_code
            for record in matched_records
            for postal_code in set(record.codes)
        )
        alias = _most_common(
            record.core
            for record in matched_records
            if record.core and record.core != master.core
        )
        yield master.id, len(matched_records), *address_and_id, postal_code, alias


def _adjacency(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return neighbours


def components(nodes, edges):
    """Map each node to its connected component, as a frozenset."""
    neighbours = _adjacency(edges)
    component_by_node = {}
    for node in nodes:
        if node not in component_by_node:
            members, frontier = set(), {node}
            while frontier:
                members |= frontier
                frontier = {
                    neighbour for member in frontier for neighbour in neighbours[member]
                } - members
            component_by_node.update(dict.fromkeys(members, frozenset(members)))
    return component_by_node


def _clusters(dataset, pairs):
    return components(
        [*dataset.masters, *dataset.noisy],
        [(a.id, b.id) for a, b in dataset.known(pairs)],
    )


def match_clusters(dataset):
    cluster_by_id = _clusters(dataset, dataset.matches)
    summaries = {
        c: (min(c), len(c), sum(member in dataset.masters for member in c))
        for c in set(cluster_by_id.values())
    }
    return [
        (record.id, record.source, *summaries[cluster_by_id[record.id]])
        for record in dataset.records(1, 2, 3)
    ]


def cluster_quality(dataset):
    predicted = _clusters(dataset, dataset.matches)
    actual = _clusters(dataset, dataset.truth)
    for country, records in grouped(
        dataset.records(1, 2, 3), lambda record: record.country
    ).items():
        cluster_pairs = [
            (predicted[record.id], actual[record.id]) for record in records
        ]
        precision = mean(len(p & a) / len(p) for p, a in cluster_pairs)
        recall = mean(len(p & a) / len(a) for p, a in cluster_pairs)
        yield country, len(records), precision, recall, sum(
            p == a for p, a in cluster_pairs
        )


def _value_links(dataset):
    for field in ("core", "place"):
        for (country, value), records in grouped(
            dataset.records(2, 3), lambda r: (r.country, getattr(r, field))
        ).items():
            if country is not None and value and len(records) <= 40:
                yield from combinations([record.id for record in records], 2)


def propagate_matches(dataset):
    neighbours, visited, hops = _adjacency(_value_links(dataset)), set(), 0
    candidates = [
        (record_id, master_id)
        for master_id, record_id in dataset.matches
        if record_id in dataset.noisy
    ]
    while candidates:
        frontier = dict(sorted(candidates, reverse=True))
        yield from (
            (record_id, master_id, hops) for record_id, master_id in frontier.items()
        )
        visited.update(frontier)
        candidates = [
            (neighbour, master_id)
            for record_id, master_id in frontier.items()
            for neighbour in neighbours[record_id] - visited
        ]
        hops += 1


def new_entity_groups(dataset):
    unmatched_ids = set(dataset.noisy) - {record_id for _, record_id in dataset.matches}
    clusters = components(
        unmatched_ids, filter(unmatched_ids.issuperset, _value_links(dataset))
    )
    return [
        (record_id, min(cluster), len(cluster), len(set(map(source_of, cluster))) == 2)
        for record_id, cluster in clusters.items()
    ]
