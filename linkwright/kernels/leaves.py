"""Evaluate decision tree leaves on a batch of feature rows.

A leaf is a hyperrectangle: for each feature, an interval and a flag for whether it includes null. A row's
log-odds is the sum of the values of the leaves that contain it. Null features are represented as NaN.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, groupby
from math import factorial
from operator import and_, iand
from typing import NamedTuple

import numpy as np

# Leaves per bitmask, and bitmasks that share one set of lookup tables.
MASK_BITS = 64
MASKS_PER_GROUP = 32

# Batch sizes: rows for scoring, and (row, leaf, feature) combinations for Shapley values.
ROWS_PER_STEP = 1024
TESTS_PER_STEP = 1 << 20


class Leaves(NamedTuple):
    """Leaf bounds and values, arranged in rows of ``MASK_BITS`` leaves.

    All leaves in a row come from the same tree, so at most one contains a given point.
    """

    above: np.ndarray
    up_to: np.ndarray
    holds_null: np.ndarray
    values: np.ndarray


def _bin_upper_bounds(leaves: Leaves, feature: int) -> np.ndarray:
    """Return the sorted upper bounds of a feature's bins. NaN sorts after them, into its own bin."""
    return np.unique(
        np.concatenate(
            [leaves.above[..., feature], leaves.up_to[..., feature], [np.inf]],
            axis=None,
        )
    )


def _to_bitmasks(flags: np.ndarray) -> np.ndarray:
    return np.packbits(np.ascontiguousarray(flags), axis=-1, bitorder="little").view(
        np.uint64
    )[..., 0]


class _MaskGroup:
    """Lookup tables that map each feature's bins to bitmasks of matching leaves, for a group of leaf rows."""

    def __init__(self, leaves: Leaves, all_bounds: list[np.ndarray]):
        self.values = np.pad(leaves.values, ((0, 0), (0, 1))).ravel()
        self.rows = np.arange(len(leaves.values)) * (MASK_BITS + 1)
        self.stretches, self.masks = [], []
        for feature, model_bounds in enumerate(all_bounds):
            bounds = _bin_upper_bounds(leaves, feature)[:, None, None]
            in_range = (bounds > leaves.above[..., feature]) & (
                bounds <= leaves.up_to[..., feature]
            )
            self.masks.append(
                _to_bitmasks(
                    np.concatenate([in_range, leaves.holds_null[None, ..., feature]])
                )
            )
            self.stretches.append(
                bounds.ravel()
                .searchsorted(np.append(model_bounds, np.nan))
                .astype(np.uint16)
            )

    def allowed(self, bin_indices: list[np.ndarray]) -> Iterator[np.ndarray]:
        for masks, bin_lookup, bin_idx in zip(self.masks, self.stretches, bin_indices):
            yield masks.take(bin_lookup.take(bin_idx), axis=0)

    def shares(self, leaf_masks: np.ndarray) -> np.ndarray:
        return self.values.take(np.bitwise_count(leaf_masks - 1) + self.rows)

    def total(self, leaf_masks: np.ndarray) -> np.ndarray:
        return self.shares(leaf_masks).sum(axis=1)


class Scorer:
    """Finds all of a row's leaves at once by intersecting one bitmask per feature, without tree traversal."""

    def __init__(self, leaves: Leaves):
        self.bounds = [
            _bin_upper_bounds(leaves, feature)
            for feature in range(leaves.above.shape[-1])
        ]
        self.groups = [
            _MaskGroup(
                Leaves(*(array[start : start + MASKS_PER_GROUP] for array in leaves)),
                self.bounds,
            )
            for start in range(0, len(leaves.values), MASKS_PER_GROUP)
        ]

    def _steps(
        self, features: np.ndarray
    ) -> Iterator[tuple[slice, _MaskGroup, Iterator[np.ndarray]]]:
        for start in range(0, features.shape[1], ROWS_PER_STEP):
            rows = slice(start, start + ROWS_PER_STEP)
            bin_indices = [
                bounds.searchsorted(values[rows])
                for bounds, values in zip(self.bounds, features)
            ]
            yield from (
                (rows, group, group.allowed(bin_indices)) for group in self.groups
            )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample. ``features`` has shape (features, samples)."""
        total = np.zeros(features.shape[1])
        for rows, group, feature_masks in self._steps(features):
            total[rows] += group.total(reduce(iand, feature_masks))
        return total

    def running_log_odds(
        self, features: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of the samples and their cumulative log-odds after each row of leaves."""
        for rows, steps in groupby(self._steps(features), key=lambda step: step[0]):
            yield rows, np.hstack(
                [group.shares(reduce(iand, masks)) for _, group, masks in steps]
            ).cumsum(axis=1)

    def ablated_log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return a row of baseline log-odds, then one row per feature with that feature set to null."""
        totals = np.zeros((len(features) + 1, features.shape[1]))
        for rows, group, feature_masks in self._steps(features):
            feature_masks = list(feature_masks)
            full_mask = ~np.uint64(0)
            prefixes = list(accumulate(feature_masks, and_, initial=full_mask))
            suffixes = list(
                accumulate(reversed(feature_masks[1:]), and_, initial=full_mask)
            )[::-1]
            ablated = (
                prefix & masks[-1] & suffix
                for prefix, masks, suffix in zip(prefixes, group.masks, suffixes)
            )
            totals[:, rows] += [
                group.total(leaf_masks) for leaf_masks in (prefixes[-1], *ablated)
            ]
        return totals


def shapley_values(leaves: Leaves, features: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values per row and feature, treating features outside the coalition as null.

    A leaf contributes when the coalition includes every feature for which the leaf rejects null, and excludes
    every feature whose value it rejects. The Shapley value of such a game depends only on those two set sizes.
    """
    n = len(features)
    lower, upper, allows_null, values = (array[leaves.values != 0] for array in leaves)
    weights = np.array(
        [
            [factorial(a) * factorial(b) / factorial(a + b) for b in range(n + 1)]
            for a in range(n + 1)
        ]
    )
    required = ~allows_null.T
    required_per_leaf = required.sum(axis=0)
    result = np.empty(features.T.shape)
    batch_size = max(TESTS_PER_STEP // max(required.size, 1), 1)
    for start in range(0, len(result), batch_size):
        points = features[:, start : start + batch_size, None]
        rejected = (
            (points <= lower.T[:, None])
            | (points > upper.T[:, None])
            | (np.isnan(points) & required[:, None])
        )
        row, leaf = np.nonzero(~(rejected & required[:, None]).any(axis=0))
        excluded = rejected[:, row, leaf]
        num_required = required_per_leaf[leaf]
        num_excluded = excluded.sum(axis=0)
        weighted = values[leaf] * weights[num_required, num_excluded]
        contribs = required[:, leaf] * (
            weighted / np.maximum(num_required, 1)
        ) - excluded * (weighted / np.maximum(num_excluded, 1))
        result[start : start + batch_size] = np.column_stack(
            [np.bincount(row, contrib, points.shape[1]) for contrib in contribs]
        )
    return result
