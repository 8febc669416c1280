"""Reference implementations and checks for evaluation metrics on logged scores."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.brute_force.world import (
    ENTITY_GRID,
    average_precision,
    best_threshold,
    f05,
    grouped,
    in_training,
    log_loss,
    mean,
    ratio,
    source_of,
)


def _outcomes(world, predicate=lambda pair: True):
    return [
        (proba, int(pair in world.truth))
        for pair, proba in world.logged.items()
        if predicate(pair)
    ]


def pairwise_curve(outcomes):
    points = {}
    for threshold in (percent / 100 for percent in range(5, 96)):
        confusion = Counter((proba >= threshold, label) for proba, label in outcomes)
        tp = confusion[True, 1]
        fp = confusion[True, 0]
        fn = confusion[False, 1]
        tn = confusion[False, 0]
        class_scores = [
            ratio(1.25 * tp, 1.25 * tp + 0.25 * fn + fp),
            ratio(1.25 * tn, 1.25 * tn + 0.25 * fp + fn),
        ]
        macro_f05 = mean(score for score in class_scores if score is not None)
        points[threshold] = (
            tp,
            fp,
            fn,
            tn,
            ratio(tp, tp + fp) or 0.0,
            ratio(tp, tp + fn) or 0.0,
            macro_f05 or 0.0,
        )
    best = best_threshold({threshold: point[-1] for threshold, point in points.items()})
    return [
        (threshold, *point, threshold == best) for threshold, point in points.items()
    ]


def pairwise_threshold_sweep(world):
    return pairwise_curve(_outcomes(world))


def compute_entity_scores(world, pair_scores, masters, threshold):
    predicted = [pair for pair, proba in pair_scores.items() if proba >= threshold]
    pair_sets = (
        predicted,
        world.truth.keys() & predicted,
        world.truth.keys() & pair_scores.keys(),
        world.truth,
    )
    counts = [Counter(master for master, _ in pairs) for pairs in pair_sets]
    for master in masters:
        pred_n, tp, true_n, full_true_n = (count[master] for count in counts)
        yield master, pred_n, tp, true_n, full_true_n, f05(tp, pred_n, true_n), f05(
            tp, pred_n, full_true_n
        )


def entity_scores(world, threshold=0.8):
    return list(compute_entity_scores(world, world.logged, world.masters, threshold))


def entity_threshold_sweep(world):
    if not world.masters:
        return []
    scores = {threshold: entity_scores(world, threshold) for threshold in ENTITY_GRID}
    curves = [
        {
            threshold: mean(row[column] for row in rows)
            for threshold, rows in scores.items()
        }
        for column in (5, 6)
    ]
    return [
        (
            t,
            len(rows),
            sum(row[1] for row in rows),
            *(curve[t] for curve in curves),
            *(t == best_threshold(c) for c in curves),
        )
        for t, rows in scores.items()
    ]


def country_thresholds(world):
    scores = {
        threshold: {row[0]: row[5] for row in entity_scores(world, threshold)}
        for threshold in ENTITY_GRID
    }

    def tune_threshold(masters):
        return (
            best_threshold({t: mean(map(scores[t].get, masters)) for t in ENTITY_GRID})
            if masters
            else 0.8
        )

    global_threshold = tune_threshold(list(filter(in_training, world.masters)))
    for country, masters in grouped(
        world.masters, lambda master: world.masters[master].country
    ).items():
        masters_by_split = grouped(masters, in_training)
        thresholds = tune_threshold(masters_by_split[True]), global_threshold
        validation_scores = [
            mean(map(scores[threshold].get, masters_by_split[False]))
            for threshold in thresholds
        ]
        yield country, len(masters_by_split[True]), len(
            masters_by_split[False]
        ), *thresholds, *validation_scores


def check_entity_score_interval(rows, world):
    assert sorted(row[0] for row in rows) == (
        ["f05", "full_f05"] if world.masters else []
    )
    for metric, n_entities, mean_score, low, high in rows:
        scores = np.array(
            [row[5 if metric == "f05" else 6] for row in entity_scores(world)]
        )
        assert (
            n_entities == len(scores)
            and mean_score == pytest.approx(scores.mean())
            and 0 <= low <= high <= 1
        )
        if n_entities >= 1000:
            sem = scores.std() / n_entities**0.5
            assert [low, high] == pytest.approx(
                [mean_score - 1.96 * sem, mean_score + 1.96 * sem], abs=0.5 * sem
            )


def ranking_metrics(world):
    for scope, sources in (("all", (2, 3, None)), ("source2", [2]), ("source3", [3])):
        if outcomes := _outcomes(world, lambda pair: source_of(pair[1]) in sources):
            positives, negatives = (
                np.array([proba for proba, y in outcomes if y == label])
                for label in (1, 0)
            )
            u_stat = sum(
                float((negatives < proba).sum() + (negatives == proba).sum() / 2)
                for proba in positives
            )
            roc_auc = ratio(u_stat, len(positives) * len(negatives))
            yield scope, len(outcomes), len(positives), roc_auc, average_precision(
                outcomes
            ), log_loss(outcomes)


def score_calibration(world):
    bins = grouped(_outcomes(world), lambda outcome: min(int(10 * outcome[0]), 9))
    for bin_id in range(10):
        scores = [proba for proba, _ in bins[bin_id]]
        labels = [label for _, label in bins[bin_id]]
        yield bin_id, len(labels), sum(labels), mean(scores), mean(labels), mean(
            (p - y) ** 2 for p, y in bins[bin_id]
        )


def calibrate_scores(world):
    steps = []
    for proba, tied in sorted(
        grouped(
            _outcomes(world, lambda pair: in_training(pair[0])),
            lambda outcome: outcome[0],
        ).items()
    ):
        lower_bound = proba
        n_pairs = len(tied)
        n_positives = sum(label for _, label in tied)
        while steps and steps[-1][2] * n_pairs >= n_positives * steps[-1][1]:
            lower_bound, prev_n_pairs, prev_n_positives = steps.pop()
            n_pairs = n_pairs + prev_n_pairs
            n_positives = n_positives + prev_n_positives
        steps.append((lower_bound, n_pairs, n_positives))
    for pair, proba in world.logged.items():
        if not in_training(pair[0]):
            eligible = [step for step in steps if step[0] <= proba] or steps[:1]
            yield *pair, proba, int(pair in world.truth), (
                eligible[-1][2] / eligible[-1][1] if eligible else None
            )


def match_errors(world):
    for pair in world.truth.keys() ^ world.matches.keys():
        error_type = (
            "false_match"
            if pair in world.matches
            else "low_score" if pair in world.logged else "not_scored"
        )
        left, right = world.masters.get(pair[0]), world.noisy.get(pair[1])
        record_fields = [
            value
            for record in (left, right)
            for value in ((record.name, record.address) if record else (None, None))
        ]
        yield *pair, error_type, world.logged.get(pair), *record_fields


def check_approx_score_quantiles(rows, world):
    valid_rows = (
        row
        for row in world.table("score_log")
        if row.proba is not None and row.scored_at
    )
    by_day = grouped(valid_rows, lambda row: row.scored_at.date())
    assert sorted(row[0] for row in rows) == sorted(by_day)
    for day, n, approx_n_masters, *estimates in rows:
        scores = np.array([row.proba for row in by_day[day]])
        n_masters = len({row.s1_id for row in by_day[day]})
        assert n == len(scores) and abs(approx_n_masters - n_masters) <= max(
            0.05 * n_masters, 2
        )
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in scores
            assert (scores < estimate).sum() <= (q + 0.001) * n + 1
            assert (scores <= estimate).sum() >= (q - 0.001) * n - 1
