"""MaxScore (Turtle and Flood, 1995) on one segment's posting lists, with bounds tightened by term pairs.

Once the remaining terms cannot raise an unseen document to the current k-th best score, their lists are no
longer scanned, only probed for the remaining candidates. Plain MaxScore bounds those terms by the sum of their maximum
impacts, but two terms rarely reach their maxima in the same document. A pair contributes at most its joint maximum,
and for documents outside its short intersection list often no more than the maximum of a single term.
Pair lists are precomputed; each query selects the disjoint term pairs that lower its upper bound most.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# A pair list has at most one entry per this many postings of its rarer term, so it is cheap to scan.
_POSTINGS_PER_LISTED = 64


class Postings(NamedTuple):
    """A term's posting list: ascending document indices (``places``) and their score contributions (``impacts``)."""

    places: np.ndarray
    impacts: np.ndarray

    def probe(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``doc_indices`` that are in this list, and their impacts."""
        positions = np.minimum(
            self.places.searchsorted(doc_indices), len(self.places) - 1
        )
        is_match = self.places[positions] == doc_indices
        return is_match, self.impacts[positions[is_match]]


class PairList(NamedTuple):
    """The top documents containing both terms, with the pair's score bounds for them and for the rest (``elsewhere``)."""

    places: np.ndarray
    joint_maximum: int
    elsewhere: int


class PairLists(NamedTuple):
    """The ``PairList`` of every pair in a set of terms, concatenated in the order 1-0, 2-0, 2-1, 3-0 and so on."""

    places: np.ndarray
    bounds: np.ndarray
    joint_maxima: np.ndarray
    elsewhere: np.ndarray

    @classmethod
    def of(cls, size: int, posting_lists: Sequence[Postings]) -> PairLists:
        """Intersect each posting list over ``size`` documents with all earlier ones; the longest should come first."""
        impacts = np.zeros((len(posting_lists), size), np.int64)
        empty = np.zeros(0, np.int64)
        maxima = np.array(
            [postings.impacts.max() for postings in posting_lists], np.int64
        )
        columns = [(empty, [0], empty, empty)]
        for n, (docs, current) in enumerate(posting_lists):
            previous = impacts[:n, docs]
            single_maxima = np.maximum(maxima[:n], maxima[n])
            joint = np.where(previous > 0, previous + current, 0)
            cutoff = -(-len(docs) // _POSTINGS_PER_LISTED) + 1
            unlisted_max = np.maximum(
                single_maxima,
                np.partition(joint, -cutoff)[:, -cutoff] if len(docs) > 1 else 0,
            )
            is_listed = joint > unlisted_max[:, None]
            joint_maxima = np.maximum(single_maxima, joint.max(axis=1))
            columns.append(
                (
                    docs[is_listed.nonzero()[1]],
                    is_listed.sum(axis=1),
                    joint_maxima,
                    unlisted_max,
                )
            )
            impacts[n, docs] = current
        docs, sizes, *score_bounds = map(np.concatenate, zip(*columns))
        return cls(docs, sizes.cumsum(), *score_bounds)

    def pair(self, pair_id: int) -> PairList:
        doc_indices = self.places[self.bounds[pair_id] : self.bounds[pair_id + 1]]
        return PairList(
            doc_indices, int(self.joint_maxima[pair_id]), int(self.elsewhere[pair_id])
        )


class PairBoundSearch:
    """Top-k search over ``size`` documents. A term is the index of its posting list, which must not be empty.

    ``slots`` maps each term to its index among the terms of ``pairs``, or -1. ``visited`` counts the posting list
    and pair list entries that searches have scanned or probed.
    """

    def __init__(
        self,
        size: int,
        posting_lists: Sequence[Postings],
        pairs: PairLists,
        slots: np.ndarray,
    ):
        self.size = size
        self.lists = posting_lists
        self.pairs = pairs
        self.slots = slots
        self.visited = 0
        self.maxima = np.array(
            [postings.impacts.max() for postings in posting_lists], np.int64
        )

    def combine(self, terms: Sequence[int]) -> dict[int, tuple[PairList, int]]:
        """Greedily select disjoint pairs. Return each with its bound reduction, keyed by its later term's position."""
        terms = np.asarray(terms, np.intp)
        paired = np.flatnonzero(self.slots[terms] >= 0)
        slots = self.slots[terms[paired]]
        maxima = self.maxima[terms[paired]]
        high, low = np.nonzero(slots[:, None] > slots)
        pair_ids = slots[high] * (slots[high] - 1) // 2 + slots[low]
        savings = maxima[high] + maxima[low] - self.pairs.elsewhere[pair_ids]
        ranked = np.column_stack([paired[high], paired[low], pair_ids, savings])[
            np.argsort(-savings, kind="stable")
        ]
        available, selected = set(paired.tolist()), {}
        for left, right, pair_id, saving in ranked[
            : np.count_nonzero(savings)
        ].tolist():
            if left in available and right in available:
                available -= {left, right}
                selected[max(left, right)] = self.pairs.pair(pair_id), saving
        return selected

    def search(self, terms: Sequence[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` documents scoring above 0, breaking ties by lower index.

        ``terms`` should be sorted by ascending weight. Only documents that cannot reach the threshold are pruned.
        """
        remaining = RemainingTerms(self, terms)
        threshold = 1
        candidates = np.arange(self.size)
        scores = np.zeros(self.size, np.int64)
        self.visited += sum(len(pair.places) for pair in remaining.pairs.values())
        while remaining.terms:
            postings = self.lists[remaining.pop()]
            self.visited += min(len(postings.places), len(candidates))
            if len(postings.places) <= len(candidates):
                scores[postings.places] += postings.impacts
            else:
                is_match, impacts = postings.probe(candidates)
                scores[candidates[is_match]] += impacts
            partial_sums = scores[candidates]
            threshold = _update_threshold(threshold, partial_sums, k)
            if remaining.ceiling < threshold:
                candidates = candidates[
                    partial_sums + remaining.headroom[candidates]
                    >= threshold - remaining.ceiling
                ]
        candidates = candidates[scores[candidates] >= threshold]
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
        return top_k, scores[top_k]


class RemainingTerms:
    """A query's unprocessed terms. They add at most ``ceiling`` plus a document's ``headroom`` to its score."""

    def __init__(self, searcher: PairBoundSearch, terms: Sequence[int]):
        self.terms = list(terms)
        self.headroom = np.zeros(searcher.size, np.int64)
        self.pairs, term_bounds = {}, searcher.maxima[self.terms]
        for position, (pair, saving) in searcher.combine(terms).items():
            self.pairs[position] = pair
            term_bounds[position] -= saving
            self.headroom[pair.places] += pair.joint_maximum - pair.elsewhere
        self._ceilings = [0, *term_bounds.cumsum().tolist()]

    @property
    def ceiling(self) -> int:
        return self._ceilings[len(self.terms)]

    def pop(self) -> int:
        """Remove and return the highest-weight term. If it was paired, the other term reverts to its own bound."""
        if pair := self.pairs.get(len(self.terms) - 1):
            self.headroom[pair.places] -= pair.joint_maximum - pair.elsewhere
        return self.terms.pop()


def _update_threshold(threshold: int, scores: np.ndarray, k: int) -> int:
    """Return the k-th highest score if it exceeds ``threshold``, otherwise ``threshold``."""
    higher_scores = scores[scores > threshold]
    return (
        int(np.partition(higher_scores, -k)[-k])
        if len(higher_scores) >= k
        else threshold
    )
