"""Reference implementations for candidate generation and blocking reports."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import product

from tests.brute_force.strings import grams, jaccard, levenshtein
from tests.brute_force.world import (
    get_blocking_keys,
    frequencies,
    grouped,
    rank_candidate_pairs,
    ratio,
    record_of,
)


def token_frequencies(world):
    left = frequencies(world.records(1))
    for source in (2, 3):
        right = frequencies(world.records(source))
        yield from (
            (source, *key, left[key], right[key], total, total <= 500)
            for key, total in (left + right).items()
        )


def block_candidates(world):
    return [
        (pair.left.id, pair.right.id, source, pair.by_name, pair.by_address)
        for source in (2, 3)
        for pairs in world.ranked(source)
        for pair in pairs
    ]


def cap_candidates(world):
    return [
        (*ids, pair.right.source, *pair[2:], rank)
        for ids, (pair, rank) in world.capped("train").items()
    ]


@cache
def _true_candidate_pairs(world):
    return {row[:2] for row in block_candidates(world) if row[:2] in world.truth}


def blocking_recall(world):
    for source in (2, 3):
        true_pairs = world.truth_of(source)
        hit_counts = [
            sum(pair in candidates for pair in true_pairs)
            for candidates in (_true_candidate_pairs(world), world.capped("train"))
        ]
        yield source, len(true_pairs), *hit_counts, *(
            ratio(100 * count, len(true_pairs)) for count in hit_counts
        )


def missed_pairs(world):
    for source in (2, 3):
        for pair in set(world.truth_of(source)) - set(world.capped("train")):
            left = world.masters.get(pair[0])
            right = world.noisy.get(pair[1])
            if left is None or right is None:
                reason = "unknown_id"
            elif left.country is None or left.country != right.country:
                reason = "country"
            elif not set(get_blocking_keys(left)) & set(get_blocking_keys(right)):
                reason = "no_shared_token"
            else:
                reason = (
                    "cut_by_cap"
                    if pair in _true_candidate_pairs(world)
                    else "frequent_tokens"
                )
            yield *pair, source, reason


def blocking_quality_by_country(world):
    record_counts = Counter(
        (record.source, record.country) for record in world.records(1, 2, 3)
    )
    candidates = grouped(
        world.capped("train"),
        lambda ids: (world.noisy[ids[1]].source, world.masters[ids[0]].country),
    )
    for source, country in product(
        (2, 3), {record.country for record in world.records(1)} - {None}
    ):
        pairs = set(candidates[source, country])
        true_pairs = {
            (a, b)
            for a, b in world.truth_of(source)
            if a in world.masters and world.masters[a].country == country
        }
        num_hits = len(true_pairs & pairs)
        num_possible = record_counts[1, country] * record_counts[source, country]
        num_without_candidates = record_counts[1, country] - len(
            {master_id for master_id, _ in pairs}
        )
        metrics = (
            ratio(num_hits, len(true_pairs)),
            ratio(num_hits, len(pairs)),
            ratio(num_possible - len(pairs), num_possible),
        )
        yield source, country, len(pairs), num_without_candidates, len(
            true_pairs
        ), num_hits, *metrics


def blocking_cost_forecast(world):
    doc_freqs = Counter(
        (record.source, *key)
        for record in world.records(1, 2, 3)
        for key in set(get_blocking_keys(record))
    )
    for group_key, rows in grouped(
        token_frequencies(world), lambda row: row[:3]
    ).items():
        pair_counts = {
            row[3]: doc_freqs[1, *row[1:4]] * doc_freqs[row[:4]] for row in rows
        }
        usable_counts = [pair_counts[row[3]] for row in rows if row[-1]]
        top_token = max(sorted(pair_counts), key=pair_counts.get)
        yield *group_key, len(rows), len(rows) - len(usable_counts), sum(
            usable_counts
        ), sum(pair_counts.values()), top_token, pair_counts[top_token]


def _labels_by_rank(world, source, cap=500):
    return [
        [(pair.left.id, pair.right.id) in world.truth for pair in pairs]
        for pairs in world.ranked(source, cap=cap)
    ]


def frequency_cap_sweep(world):
    for source, cap in product((2, 3), (50, 100, 250, 500, 1000)):
        label_lists = _labels_by_rank(world, source, cap)
        num_true_pairs = len(world.truth_of(source))
        num_hits = sum(map(sum, label_lists))
        yield source, cap, sum(map(len, label_lists)), num_true_pairs, num_hits, ratio(
            num_hits, num_true_pairs
        )


def top_k_recall_curve(world):
    for source in (2, 3):
        label_lists, num_true_pairs = _labels_by_rank(world, source), len(
            world.truth_of(source)
        )
        for k in (1, 2, 5, 10, 20, 40, 80):
            top_labels = [label for labels in label_lists for label in labels[:k]]
            num_truncated = sum(len(labels) > k for labels in label_lists)
            yield source, k, len(top_labels), num_truncated, num_true_pairs, sum(
                top_labels
            ), ratio(sum(top_labels), num_true_pairs)


def check_approx_candidate_counts(rows, world):
    assert sorted(row[:2] for row in rows) == list(product(("test", "train"), (2, 3)))
    for split, source, num_masters, raw_count, capped_count in rows:
        sizes = [len(pairs) for pairs in world.ranked(source, split)]
        assert num_masters == len(sizes) and 0 <= capped_count <= min(
            raw_count, 40 * num_masters
        )
        for estimate, exact in (
            (raw_count, sum(sizes)),
            (capped_count, sum(min(size, 40) for size in sizes)),
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 10)


def _core_name_without_spaces(record):
    return (record.core or "").replace(" ", "")


def _group_by_country(records):
    return grouped(
        (record for record in records if record.country is not None),
        lambda record: record.country,
    )


def sorted_neighbourhood_candidates(world):
    for source in (2, 3):
        for records in _group_by_country(
            filter(_core_name_without_spaces, world.records(1, source))
        ).values():
            records.sort(
                key=lambda record: (_core_name_without_spaces(record), record.id)
            )
            for i, offset in product(range(len(records)), range(-10, 11)):
                if (
                    0 <= i + offset < len(records)
                    and records[i].source == 1 != records[i + offset].source
                ):
                    yield records[i].id, records[i + offset].id, source, abs(offset)


def ngram_candidates(world):
    for source in (2, 3):
        for records in _group_by_country(
            filter(_core_name_without_spaces, world.records(1, source))
        ).values():
            grams_by_id = {
                record.id: set(
                    grams(_core_name_without_spaces(record), 5)
                    or [_core_name_without_spaces(record)]
                )
                for record in records
            }
            inverted_index = grouped(
                (
                    (gram, record)
                    for record in records
                    for gram in grams_by_id[record.id]
                ),
                lambda posting: posting[0],
            )
            for master in (record for record in records if record.source == 1):
                posting_lists = [
                    inverted_index[gram]
                    for gram in grams_by_id[master.id]
                    if len(inverted_index[gram]) <= 500
                ]
                overlaps = Counter(
                    record.id
                    for postings in posting_lists
                    for _, record in postings
                    if record.source != 1
                )
                top_ids = sorted(
                    overlaps, key=lambda record_id: (-overlaps[record_id], record_id)
                )[:40]
                yield from (
                    (master.id, other_id, source, overlaps[other_id], rank)
                    for rank, other_id in enumerate(top_ids, 1)
                )


def _text_pairs(world, get_text):
    """Yield every (master text, noisy text) pair within a country, with each text's trigram set and records."""
    for country, records in _group_by_country(
        filter(get_text, world.records(1, 2, 3))
    ).items():
        sides = (
            grouped((r for r in records if (r.source == 1) == is_left), get_text)
            for is_left in (True, False)
        )
        texts = (
            [(text, set(grams(f" {text} ", 3)), group) for text, group in side.items()]
            for side in sides
        )
        yield from ((country, *left, *right) for left, right in product(*texts))


def trigram_name_pairs(world):
    for country, left, left_grams, masters, right, right_grams, noisy in _text_pairs(
        world, lambda record: record.core
    ):
        if 9 * len(left_grams & right_grams) >= 4 * (
            len(left_grams) + len(right_grams)
        ):
            yield country, left, right, jaccard(left_grams, right_grams), len(
                masters
            ), len(noisy)


def typo_name_pairs(world):
    for country, left, left_grams, _, right, right_grams, _ in _text_pairs(
        world, lambda record: record.core
    ):
        # One edit changes at most three trigrams, so this prefilter prunes most pairs cheaply.
        is_candidate = (
            min(len(left), len(right)) >= 6 and len(left_grams - right_grams) <= 6
        )
        if is_candidate and levenshtein(left, right) in (1, 2):
            yield country, left, right, levenshtein(left, right)


def approx_similar_records(world):
    return {
        (master.id, record.id, record.source, jaccard(left, right))
        for _, _, left, masters, _, right, noisy in _text_pairs(
            world, lambda record: " ".join(record.words + record.tokens)
        )
        if 17 * len(left & right) >= 7 * (len(left) + len(right))
        for master, record in product(masters, noisy)
    }


def master_duplicates(world):
    masters = world.records(1)
    for pairs in rank_candidate_pairs(masters, masters, frequencies(masters)):
        for left, right, *_ in pairs:
            scores = jaccard(left.words, right.words), jaccard(
                left.tokens, right.tokens
            )
            if left.id < right.id and min(scores) >= 0.5:
                yield left.id, right.id, left.country, *scores


def _merged_records(world, source):
    return [record for record in world.merged if record.source == source]


def top_candidates_after_changes(world):
    masters = world.records(1)
    return [
        pair
        for source in (2, 3)
        for pairs in rank_candidate_pairs(
            masters,
            _merged_records(world, source),
            frequencies(masters + _merged_records(world, source)),
        )
        for pair in pairs[:40]
    ]


def refresh_candidates(world):
    before = {row[:3]: row[3:5] for row in cap_candidates(world)}
    after = {
        (pair.left.id, pair.right.id, pair.right.source): pair[2:4]
        for pair in top_candidates_after_changes(world)
    }
    for key in before | after:
        if key not in after:
            yield *key, "removed", *before[key]
        elif key not in before:
            yield *key, "added", *after[key]
        elif before[key] != after[key] or key[1] in world.latest_changes:
            yield *key, "rescore", *after[key]


def stream_token_frequencies(world):
    for source in (2, 3):
        before = frequencies(world.records(1, source))
        after = frequencies(world.records(1) + _merged_records(world, source))
        for key in before | after:
            if before[key] != after[key]:
                yield source, *key, before[key], after[key], (before[key] > 500) != (
                    after[key] > 500
                )


def find_master_candidates(world, changes):
    """Return each upsert in ``changes`` with its top 40 candidate pairs. The master record is ``pair.right``."""
    upserts = [change for change in changes if change.change_kind == "upsert"]
    masters = world.records(1)
    ranked_pairs = rank_candidate_pairs(
        list(map(record_of, upserts)), masters, frequencies(masters)
    )
    return [(change, pairs[:40]) for change, pairs in zip(upserts, ranked_pairs)]


def stream_candidates(world):
    return [
        (
            change.change_id,
            pair.right.id,
            change.entity_id,
            pair.by_name,
            pair.by_address,
            rank,
        )
        for change, pairs in find_master_candidates(world, world.valid_changes)
        for rank, pair in enumerate(pairs, 1)
    ]
