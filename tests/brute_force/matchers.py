"""Reference implementations and checks for features, the training split, and trained and pretrained matchers."""

from __future__ import annotations

from collections import Counter, namedtuple
from itertools import islice
from math import comb

import numpy as np
import pytest

from tests.brute_force.candidates import (
    block_candidates,
    top_candidates_after_changes,
    find_master_candidates,
)
from tests.brute_force.decisions import id_lists
from tests.brute_force.scores import pairwise_curve, compute_entity_scores
from tests.brute_force.strings import (
    hash_bucket,
    edit_similarity,
    jaccard,
    jaro_winkler,
)
from tests.brute_force.vectors import assert_neighbour_recall
from tests.brute_force.world import (
    ENTITY_GRID,
    FEATURES,
    average_precision,
    best_threshold,
    f05,
    compute_features,
    grouped,
    in_training,
    log_loss,
    mean,
    ratio,
    source_of,
    predict_log_odds,
)
from tests.comparison import assert_same_rows

# Minimum number of true pairs needed for the model quality assertions to be meaningful.
MIN_POSITIVES = 300


def _to_feature_matrix(features):
    return np.array(list(features), np.float64).reshape(-1, len(FEATURES))


def _labelled_pairs(world):
    return [
        (*ids, source_of(ids[1]), int(ids in world.truth))
        for ids in world.capped("train")
    ]


def _logged_record_pairs(world):
    return world.known({row[:2] for row in world.table("score_log")})


def pair_features(world):
    return [(*ids, *features) for ids, features in world.features("test").items()]


def labelled_features(world):
    return [
        (*ids, *features, int(ids in world.truth))
        for ids, features in world.features("train").items()
    ]


def jaro_winkler_features(world):
    return [
        (
            a.id,
            b.id,
            jaro_winkler(a.full, b.full),
            jaro_winkler(a.core, b.core),
            jaro_winkler(a.place, b.place),
        )
        for a, b in _logged_record_pairs(world)
    ]


def edit_similarity_features(world):
    for a, b in _logged_record_pairs(world):
        fields = (a.core, b.core), (a.place, b.place)
        yield a.id, b.id, *(
            edit_similarity(*texts, by_bytes)
            for by_bytes in (True, False)
            for texts in fields
        )


def agreement_features(world):
    for a, b in _logged_record_pairs(world):
        overlaps = [
            len(set(getattr(a, field)) & set(getattr(b, field)))
            for field in ("words", "tokens", "codes", "markers")
        ]
        length_diff = (
            None if None in (a.core, b.core) else abs(len(a.core) - len(b.core))
        )
        scores = jaccard(a.words, b.words), jaccard(a.tokens, b.tokens)
        yield a.id, b.id, *overlaps[:2], *scores, min(overlaps[2], 1), min(
            overlaps[3], 1
        ), length_diff


def feature_profile(world):
    for label, rows in grouped(labelled_features(world), lambda row: row[-1]).items():
        for feature, column in zip(
            FEATURES, _to_feature_matrix(row[2:-1] for row in rows).T
        ):
            values = column[~np.isnan(column)]
            summary = [
                float(agg_fn(values)) if len(values) else None
                for agg_fn in (np.mean, np.std, np.min, np.max)
            ]
            yield label, feature, len(column), len(column) - len(values), *summary


def feature_drift(world):
    train, test = (
        _to_feature_matrix(world.features(split).values()).astype(np.float32).T
        for split in ("train", "test")
    )
    for feature, *columns in zip(FEATURES, train, test):
        a, b = (np.sort(column[~np.isnan(column)]) for column in columns)
        ks_stat = None
        if len(a) and len(b):
            cdfs = [
                np.searchsorted(values, np.concatenate([a, b]), side="right")
                / len(values)
                for values in (a, b)
            ]
            ks_stat = float(np.abs(cdfs[0] - cdfs[1]).max())
        yield feature, *(mean(np.isnan(col).tolist()) for col in columns), mean(
            a.tolist()
        ), mean(b.tolist()), ks_stat


def split_entities(world):
    return [
        (
            master,
            hash_bucket(f"split:{master}"),
            "train" if in_training(master) else "validation",
        )
        for master in world.masters
    ]


def downsample_negatives(world):
    return [
        row
        for row in _labelled_pairs(world)
        if in_training(row[0])
        and (row[3] or hash_bucket(f"negative:42:{row[0]}:{row[1]}") < 10)
    ]


def split_summary(world):
    pairs_by_split = grouped(_labelled_pairs(world), lambda row: in_training(row[0]))
    for subset, rows in (
        ("train", pairs_by_split[True]),
        ("validation", pairs_by_split[False]),
        ("train_sample", downsample_negatives(world)),
    ):
        positives = sum(row[3] for row in rows)
        yield subset, len(rows), len({row[0] for row in rows}), positives, ratio(
            positives, len(rows)
        )


def score_pairs(world):
    return [
        (*ids, source_of(ids[1]), proba) for ids, proba in world.scored("test").items()
    ]


def predict_matches(world):
    return id_lists(
        world.scored("test"), [record.id for record in world.records(1, split="test")]
    )


def tune_entity_threshold(world):
    entities = [master for master in world.masters if not in_training(master)]
    if not entities:
        return []
    curve = {
        t: mean(
            row[5]
            for row in compute_entity_scores(world, world.scored("train"), entities, t)
        )
        for t in ENTITY_GRID
    }
    return [
        (threshold, len(entities), score, threshold == best_threshold(curve))
        for threshold, score in curve.items()
    ]


def feature_ablation(world):
    features = _to_feature_matrix(world.features("train").values())
    labels = np.array([ids in world.truth for ids in world.features("train")], bool)
    baseline = np.array(world.probabilities(features)) >= 0.8
    for ablated_feature in ("none", *FEATURES):
        proba = world.probabilities(
            np.where([name == ablated_feature for name in FEATURES], np.nan, features)
        )
        predictions = np.array(proba) >= 0.8
        counts = [
            int(mask.sum())
            for mask in (predictions, predictions & labels, predictions != baseline)
        ]
        yield ablated_feature, log_loss(zip(proba, labels)), *counts


def brute_force_shapley(nodes, features):
    """Compute exact Shapley values by evaluating the model on all 8,192 feature subsets."""
    n_features = len(FEATURES)
    subsets = np.arange(1 << n_features)
    masks = (subsets[:, None] >> np.arange(n_features) & 1).astype(bool)
    log_odds = predict_log_odds(
        nodes, np.where(masks, _to_feature_matrix([features]), np.nan)
    )
    weights = np.array(
        [1 / (n_features * comb(n_features - 1, size)) for size in range(n_features)]
    )
    values = []
    for feature in range(n_features):
        others = subsets[~masks[:, feature]]
        values.append(
            float(
                weights[masks[others].sum(axis=1)]
                @ (log_odds[others | 1 << feature] - log_odds[others])
            )
        )
    return values


def check_explain_match_scores(rows, world):
    nodes = world.table("matcher_nodes")
    explanations = grouped(rows, lambda row: row[:2])
    assert set(explanations) == {
        ids for ids, proba in world.scored("test").items() if proba >= 0.8
    }
    features = [world.features("test")[ids] for ids in explanations]
    base_value = float(predict_log_odds(nodes, [None] * len(FEATURES))[0])
    totals = [
        base_value + sum(row[3] for row in contributions)
        for contributions in explanations.values()
    ]
    assert totals == pytest.approx(predict_log_odds(nodes, features), abs=1e-7)
    for ids, values in islice(
        zip(explanations, features), 0, None, len(explanations) // 25 + 1
    ):
        exact = zip(FEATURES, brute_force_shapley(nodes, values))
        assert_same_rows(
            explanations[ids],
            [(*ids, feature, shap_value, base_value) for feature, shap_value in exact],
        )


def compare_matchers(world):
    new_matches = [ids for ids, proba in world.scored("train").items() if proba >= 0.8]
    grouped_pairs = [
        grouped(pairs, lambda ids: ids[0])
        for pairs in (world.matches, new_matches, world.truth)
    ]
    for master in world.masters:
        old, new, truth = (set(pairs[master]) for pairs in grouped_pairs)
        if old != new:
            scores = [
                f05(len(matches & truth), len(matches), len(truth))
                for matches in (old, new)
            ]
            yield master, len(old & new), len(new - old), len(old - new), *scores


def stream_match_records(world):
    lookups = find_master_candidates(world, world.latest_changes.values())
    features = [
        compute_features(pair.right, pair.left, pair.by_name, pair.by_address)
        for _, pairs in lookups
        for pair in pairs
    ]
    probabilities = iter(world.probabilities(features))
    for change, pairs in lookups:
        scored = [(pair.right.id, next(probabilities)) for pair in pairs]
        master, proba = min(
            scored, key=lambda entry: (-round(entry[1], 9), entry[0]), default=(None, 0)
        )
        yield change.entity_id, change.change_id, *(
            (master, proba) if proba >= 0.8 else (None, None)
        )


def unsupervised_match_weights(world):
    for source, rows in grouped(
        world.features("test").values(), lambda row: row[0]
    ).items():
        x = dict(zip(FEATURES, _to_feature_matrix(rows).T))
        signals = {
            "name": x["name_tok_jaccard"] >= 0.5,
            "address": x["addr_tok_jaccard"] >= 0.5,
            "postal": x["pin_match"] == 1,
            "legal": x["legal_marker_match"] == 1,
            "length": x["name_len_diff"] <= 2,
        }
        agrees = np.column_stack(list(signals.values()))
        prior, m, u = 0.1, np.full(5, 0.9), np.full(5, 0.1)
        for _ in range(50):
            odds = (
                prior
                / (1 - prior)
                * np.where(agrees, m / u, (1 - m) / (1 - u)).prod(axis=1)
            )
            p_match, p_nonmatch = odds / (1 + odds), 1 / (1 + odds)
            prior, m, u = (
                np.clip(p, 1e-6, 1 - 1e-6)
                for p in (
                    p_match.mean(),
                    p_match @ agrees / p_match.sum(),
                    p_nonmatch @ agrees / p_nonmatch.sum(),
                )
            )
        yield from (
            (source, *values, float(prior))
            for values in zip(signals, m.tolist(), u.tolist())
        )


def _assert_min_average_precision(outcomes, min_score):
    assert all(0 <= proba <= 1 for proba, _ in outcomes)
    if sum(label for _, label in outcomes) >= MIN_POSITIVES:
        assert average_precision(outcomes) >= min_score


def _validation_pairs(world):
    return [row for row in _labelled_pairs(world) if not in_training(row[0])]


def check_train_matcher(rows, world):
    assert_same_rows([row[:4] for row in rows], _validation_pairs(world))
    outcomes = [(row[4], row[3]) for row in rows]
    _assert_min_average_precision(outcomes, 0.9)
    assert {row[5] for row in rows} <= {
        point[0] for point in pairwise_curve(outcomes) if point[-1]
    }
    pairs = {ids: pair for ids, (pair, _) in world.capped("train").items()}
    rows_by_input = grouped(
        rows,
        lambda row: tuple(
            (r.source, r.country, r.full, r.place) for r in pairs[row[:2]][:2]
        ),
    )
    assert all(len({row[4] for row in group}) == 1 for group in rows_by_input.values())


def max_tree_depth(nodes):
    """Return the maximum number of splits on any root-to-leaf path."""
    by_id, level, depth = (
        {node.node_id: node for node in nodes},
        [node for node in nodes if node.is_root],
        -1,
    )
    while level:
        level = [
            by_id[child]
            for node in level
            if not node.is_leaf
            for child in (node.low_node, node.high_node)
        ]
        depth += 1
    return depth


def check_extend_saved_matcher(rows, world):
    base_nodes = world.table("matcher_nodes")
    validation = _validation_pairs(world)
    nodes = list(
        map(
            namedtuple("Node", [*base_nodes[0]._fields, "loss", "threshold"])._make,
            rows,
        )
    )
    last_base_tree_id = max(node.tree_id for node in base_nodes)
    new_nodes = [node for node in nodes if node.tree_id > last_base_tree_id]
    assert (
        len({node.node_id for node in nodes})
        == len(nodes)
        == len(base_nodes) + len(new_nodes)
    )
    assert set(base_nodes) <= {node[:10] for node in nodes}
    assert (
        max(
            Counter(node.tree_id for node in new_nodes if node.is_leaf).values(),
            default=0,
        )
        <= 63
    )
    if not validation:
        assert not new_nodes and {node[10:] for node in nodes} == {(None, None)}
        return
    pairs = [row[:2] for row in validation]
    labels = [row[3] for row in validation]
    features = _to_feature_matrix(
        compute_features(*world.capped("train")[ids][0][:4]) for ids in pairs
    )
    margins, losses = 0, []
    for _, tree in sorted(grouped(nodes, lambda node: node.tree_id).items()):
        margins += predict_log_odds(tree, features)
        losses.append(log_loss(zip((1 / (1 + np.exp(-margins))).tolist(), labels)))
        assert list({node.loss for node in tree}) == pytest.approx(losses[-1:])
    baseline_index = len({node.tree_id for node in base_nodes}) - 1
    assert losses[-1] == min(losses[baseline_index:])
    scored = dict(zip(pairs, 1 / (1 + np.exp(-margins))))
    entities = [m for m in world.masters if not in_training(m)]
    curve = {
        t: mean(row[5] for row in compute_entity_scores(world, scored, entities, t))
        for t in ENTITY_GRID
    }
    assert {node.threshold for node in nodes} == {best_threshold(curve)}
    if sum(labels) >= MIN_POSITIVES:
        assert (
            losses[-1] <= 0.95 * losses[baseline_index]
            and max_tree_depth(new_nodes) > 6
        )


def check_train_hybrid_matcher(rows, world):
    assert_same_rows(
        [(*row[:3], row[4]) for row in rows if row[3]], _validation_pairs(world)
    )
    assert all(
        not in_training(row[0]) and row[4] == (row[:2] in world.truth) for row in rows
    )
    assert len({row[:2] for row in rows}) == len(rows)
    assert_neighbour_recall(
        [row[:2] for row in rows],
        {m for m in world.masters if not in_training(m)},
        world,
    )
    _assert_min_average_precision([(row[5], row[4]) for row in rows], 0.85)
    _assert_min_average_precision([(row[5], row[4]) for row in rows if row[3]], 0.9)


def check_cross_validate_matcher(rows, world):
    assert_same_rows(
        [row[:5] for row in rows],
        [
            (*row[:3], hash_bucket(f"split:{row[0]}") % 5, row[3])
            for row in _labelled_pairs(world)
        ],
    )
    for fold in grouped(rows, lambda row: row[3]).values():
        _assert_min_average_precision([(row[5], row[4]) for row in fold], 0.88)


def check_train_linear_matcher(rows, world):
    sample = downsample_negatives(world)
    y = np.array([row[3] for row in sample])
    if len(set(y)) < 2:
        assert rows == []
        return
    x = np.column_stack(
        [
            np.ones(len(y)),
            np.nan_to_num(
                _to_feature_matrix(world.features("train")[row[:2]] for row in sample)
            ),
        ]
    )
    penalty = np.array([0] + [0.0005] * len(FEATURES))

    def objective(weights):
        return (
            np.logaddexp(0, (1 - 2 * y) * (x @ weights)).mean() + penalty @ weights**2
        )

    coefs = np.zeros(len(penalty))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ coefs))
        hessian = (x.T * p * (1 - p)) @ x / len(y) + np.diag(2 * penalty)
        coefs -= 0.5 * np.linalg.solve(
            hessian, x.T @ (p - y) / len(y) + 2 * penalty * coefs
        )
    assert len(rows) == len(penalty)
    assert (
        objective(np.array([dict(rows)[term] for term in ("intercept", *FEATURES)]))
        <= objective(coefs) + 0.0001
    )


def _parse_id_lists(rows, masters):
    """Validate and parse rows starting with (master ID, candidate IDs, match IDs) into candidate and match pairs."""
    assert sorted(row[0] for row in rows) == sorted(masters)
    assert all(
        ids is None or ids.split(",") == sorted(set(ids.split(",")))
        for row in rows
        for ids in row[1:3]
    )
    candidates, matches = (
        {(row[0], other) for row in rows if row[n] for other in row[n].split(",")}
        for n in (1, 2)
    )
    assert matches <= candidates
    return candidates, matches


def _assert_easy_cases_correct(matches, world):
    overlaps = {
        ids: (
            jaccard(pair.left.words, pair.right.words),
            jaccard(pair.left.tokens, pair.right.tokens),
        )
        for ids, (pair, _) in world.capped("test").items()
    }
    assert (
        mean(
            ids in matches
            for ids, (name, address) in overlaps.items()
            if name == address == 1
        )
        >= 0.95
    )
    assert (
        mean(
            ids in matches
            for ids, (name, address) in overlaps.items()
            if name == 0 and address < 0.2
        )
        <= 0.01
    )


def check_link_end_to_end(rows, world):
    candidates, matches = _parse_id_lists(
        rows, [record.id for record in world.records(1, split="test")]
    )
    assert len({row[3:] for row in rows}) <= 1 and candidates <= set(
        world.capped("test")
    )
    if sum(row[3] for row in _validation_pairs(world)) >= MIN_POSITIVES:
        assert rows[0][3] in ENTITY_GRID and rows[0][4] >= 0.87
        _assert_easy_cases_correct(matches, world)


def check_predict_hybrid_matches(rows, world):
    held_out = [master for master in world.masters if not in_training(master)]
    matches = {}
    for subset, split in (("test", "test"), ("validation", "train")):
        masters = (
            held_out
            if subset == "validation"
            else [record.id for record in world.records(1, split=split)]
        )
        candidates, matches[subset] = _parse_id_lists(
            [row[1:] for row in rows if row[0] == subset], masters
        )
        country_by_id = {
            record.id: record.country for record in world.records(1, 2, 3, split=split)
        }
        assert all(
            country_by_id[a] == country_by_id[b] is not None for a, b in candidates
        )
    assert len({row[4] for row in rows}) <= 1
    positives = sum(row[3] for row in _validation_pairs(world))
    if positives >= MIN_POSITIVES:
        assert rows[0][4] in ENTITY_GRID
        _assert_easy_cases_correct(matches["test"], world)
        assert (
            0.08
            <= mean(pair not in world.capped("test") for pair in matches["test"])
            <= 0.4
        )
    if positives >= 10 * MIN_POSITIVES:
        scores = compute_entity_scores(
            world, dict.fromkeys(matches["validation"], 1), held_out, 1
        )
        assert mean(row[-1] for row in scores) >= 0.87


def evaluate_run(world):
    stages = {
        "blocked": {row[:2] for row in block_candidates(world)},
        "capped": world.capped("train"),
        "candidate": [
            pair for pair, proba in world.scored("train").items() if proba >= 0.1
        ],
        "matched": [
            pair for pair, proba in world.scored("train").items() if proba >= 0.8
        ],
    }
    for scope, sources in (("source2", [2]), ("source3", [3]), ("all", [2, 3, None])):
        prev_hits = truth = {
            pair for pair in world.truth if source_of(pair[1]) in sources
        }
        for stage, pairs in stages.items():
            pairs = {pair for pair in pairs if source_of(pair[1]) in sources}
            hits = pairs & truth
            counts = [
                Counter(master for master, _ in pair_set)
                for pair_set in (hits, pairs, truth)
            ]
            recall_precision = ratio(len(hits), len(truth)), ratio(
                len(hits), len(pairs)
            )
            macro_f05 = mean(
                f05(*(count[master] for count in counts)) for master in world.masters
            )
            yield stage, scope, len(pairs), len(truth), len(hits), len(prev_hits) - len(
                hits
            ), *recall_precision, macro_f05
            prev_hits = hits


def relink_after_changes(world):
    pairs = top_candidates_after_changes(world)
    scores = world.probabilities([compute_features(*pair[:4]) for pair in pairs])
    relinked = id_lists(
        {(pair.left.id, pair.right.id): proba for pair, proba in zip(pairs, scores)},
        world.masters,
    )
    for old, new in zip(id_lists(world.scored("train"), world.masters), relinked):
        old_ids, new_ids = (
            set(row[2].split(",") if row[2] else ()) for row in (old, new)
        )
        yield *new, *(
            ",".join(sorted(ids)) or None
            for ids in (new_ids - old_ids, old_ids - new_ids)
        )
