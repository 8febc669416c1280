"""Reference implementations and checks for name embeddings and nearest-neighbour search."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import product

import numpy as np

from tests.brute_force.candidates import cap_candidates, missed_pairs
from tests.brute_force.strings import grams, md5
from tests.brute_force.world import grouped, in_training, mean, ratio
from tests.comparison import assert_same_rows


def encode(records, encoder):
    """Map each record ID to its L2-normalized name embedding and in-vocabulary trigram count."""
    weights = {gram: np.array(vector) for gram, vector in encoder}
    encoded = {}
    for record in records:
        gram_vectors = [
            weights[gram]
            for gram in grams(f" {(record.name or '').lower()} ", 3)
            if gram in weights
        ]
        total = sum(gram_vectors, np.zeros(32))
        encoded[record.id] = total / (np.linalg.norm(total) or 1), len(gram_vectors)
    return encoded


@cache
def _encoded(world):
    return encode(world.records(1, 2, 3), world.table("encoder_grams"))


def _rank(encoded, query_ids, candidate_ids, k=100):
    """Yield each query ID with its top-k ``(record ID, score)`` candidates by cosine similarity."""
    candidate_ids = sorted(candidate_ids)
    matrix = np.array([encoded[record_id][0] for record_id in candidate_ids]).reshape(
        -1, 32
    )
    for query_id in query_ids:
        scores = np.round(matrix @ encoded[query_id][0], 6)
        yield query_id, [
            (candidate_ids[i], float(scores[i]))
            for i in np.argsort(-scores, kind="stable")[:k]
        ]


def _nearest(records, encoded, k=100):
    blocks = grouped(records, lambda record: (record.source, record.country))
    return {
        (master, source): nearest
        for (source, country), block in list(blocks.items())
        if source != 1 and country is not None
        for master, nearest in _rank(
            encoded, [r.id for r in blocks[1, country]], [r.id for r in block], k
        )
    }


@cache
def _neighbours(world):
    return _nearest(world.records(1, 2, 3), _encoded(world))


def embed_names(world):
    return [
        (r.source, r.id, _encoded(world)[r.id][0].tolist(), _encoded(world)[r.id][1])
        for r in world.records(1, 2, 3)
    ]


def exact_neighbours(world):
    return [
        (master, record, source, score, rank)
        for (master, source), nearest in _neighbours(world).items()
        for rank, (record, score) in enumerate(nearest, 1)
    ]


def check_embedding_candidates(rows, world):
    assert_nearest(rows, world.records(1, 2, 3), world.table("encoder_grams"))


def assert_nearest(rows, records, encoder, k=100):
    by_id = {record.id: record for record in records}
    encoded = encode(records, encoder)
    exact = _nearest(records, encoded, k)
    assert len({row[:2] for row in rows}) == len(rows)
    assert Counter((row[0], row[2]) for row in rows) == {
        key: len(nearest) for key, nearest in exact.items()
    }
    for master, record, source, country, score in rows:
        assert (
            by_id[master].country == by_id[record].country == country
            and by_id[record].source == source
        )
        assert abs(score - encoded[master][0] @ encoded[record][0]) < 5.01e-7
    for block in grouped(rows, lambda row: row[2:4]).values():
        assert (
            mean(row[4] >= exact[row[0], row[2]][-1][1] - 2e-6 for row in block) >= 0.9
        ), "the recall is too low"


def check_hybrid_candidates(rows, world):
    assert_same_rows(
        [row[:5] for row in rows if row[3] or row[4]],
        [row[:5] for row in cap_candidates(world)],
    )
    assert len({row[:2] for row in rows}) == len(rows)
    assert all(any(row[3:6]) and (row[6] is not None) == row[5] for row in rows)
    check_embedding_candidates(
        [(*row[:3], world.masters[row[0]].country, row[6]) for row in rows if row[5]],
        world,
    )


def assert_neighbour_recall(pairs, masters, world):
    """Assert that the pairs reach at least 90% recall against exact search across the given masters."""
    encoded = _encoded(world)
    actual = grouped(pairs, lambda pair: (pair[0], world.noisy[pair[1]].source))
    exact = {
        key: nearest for key, nearest in _neighbours(world).items() if key[0] in masters
    }
    hits = 0
    for key, nearest in exact.items():
        assert len(nearest) <= len(actual[key]) <= len(nearest) + 40
        hits += min(
            sum(
                encoded[a][0] @ encoded[b][0] >= nearest[-1][1] - 2e-6
                for a, b in actual[key]
            ),
            len(nearest),
        )
    assert hits >= 0.9 * sum(map(len, exact.values()))


def check_hybrid_recall(rows, world):
    neighbour_pairs = {row[:2] for row in exact_neighbours(world)}
    groups = grouped(
        world.known(world.truth),
        lambda pair: (pair[1].source, pair[0].devanagari != pair[1].devanagari),
    )
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for *key, true_pairs, by_tokens, by_embedding, by_either in rows:
        pairs = {(left.id, right.id) for left, right in groups[tuple(key)]}
        blocked = pairs & set(world.capped("train"))
        assert (true_pairs, by_tokens) == (len(pairs), len(blocked))
        for count, exact in (
            (by_embedding, pairs & neighbour_pairs),
            (by_either, pairs & neighbour_pairs | blocked),
        ):
            assert abs(count - len(exact)) <= max(len(pairs) / 10, 3)


def check_neighbour_recall_audit(rows, world):
    sampled_ids = sorted(world.masters, key=lambda master: md5(f"audit:42:{master}"))[
        :200
    ]
    exact = _neighbours(world)
    cutoffs = [
        (*key, len(exact[key]), exact[key][-1][1])
        for key in product(sampled_ids, (2, 3))
        if key in exact
    ]
    assert_same_rows([row[:4] for row in rows], cutoffs)
    assert all(hits <= k and recall == hits / k for _, _, k, _, hits, recall in rows)
    assert sum(row[4] for row in rows) >= 0.85 * sum(row[2] for row in rows)


def sample_missed_entities(world):
    for source, rows in grouped(missed_pairs(world), lambda row: row[2]).items():
        sampled_ids = sorted(
            {row[0] for row in rows}, key=lambda master: md5(f"sample:42:{master}")
        )[:200]
        yield from (
            (*row[:2], source, sampled_ids.index(row[0]) + 1)
            for row in rows
            if row[0] in sampled_ids
        )


def decoy_pool(world, size=20_000):
    targets = {row[1] for row in sample_missed_entities(world)}
    for source in (2, 3):
        for rank, record in enumerate(
            sorted(
                world.records(source), key=lambda record: md5(f"decoy:42:{record.id}")
            )
        ):
            if rank < size or record.id in targets:
                yield source, record.id, record.name, rank < size, record.id in targets


def embedding_hit_rate(world):
    for source in (2, 3):
        pool = {row[1] for row in decoy_pool(world) if row[0] == source}
        target_pairs = {
            row[:2]
            for row in sample_missed_entities(world)
            if row[0] in world.masters and row[1] in pool
        }
        ranked = dict(
            _rank(_encoded(world), {master for master, _ in target_pairs}, pool)
        )
        for k in (20, 50, 100):
            hits = sum(
                any((master, record) in target_pairs for record, _ in nearest[:k])
                for master, nearest in ranked.items()
            )
            yield source, k, len(ranked), hits, ratio(100 * hits, len(ranked)) or 0.0


def _master_hit_rate(world, encoder, pairs):
    """Return the fraction of pairs whose master is among the 10 masters nearest to the noisy name."""
    ranked = _rank(
        encode(world.records(1, 2, 3), encoder),
        [right.id for _, right in pairs],
        world.masters,
        10,
    )
    return mean(
        left.id in dict(nearest) for (left, _), (_, nearest) in zip(pairs, ranked)
    )


def check_train_name_encoder(rows, world):
    base_encoder = world.table("encoder_grams")
    assert sorted(gram for gram, _ in rows) == sorted(gram for gram, _ in base_encoder)
    assert np.isfinite([weights for _, weights in rows]).all()
    for pairs in grouped(
        world.known(world.truth), lambda pair: in_training(pair[0].id)
    ).values():
        if len(pairs) >= 300:
            assert _master_hit_rate(world, rows, pairs) > _master_hit_rate(
                world, base_encoder, pairs
            )
