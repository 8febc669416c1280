"""K-means partitioning of a bounded set of unit vectors, and approximate search in each query's nearest cells."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from linkwright.defaults import SEED
from linkwright.kernels.arrays import spans, start_offsets, to_matrix
from linkwright.kernels.nearest import NEAREST_SCHEMA, SCORE_SCALE, to_neighbour_lists
from linkwright.kernels.trigrams import normalize_rows

TRAINING_ROWS_PER_CELL = 32
TRAINING_ITERATIONS = 6

# Unit vectors quantized at this scale have exact float32 dot products, so every task assigns the same cell.
_QUANTIZATION_SCALE = 2048

_QUERIES_PER_STEP = 4096
_PAIRS_PER_STEP = 1024
_PRODUCTS_PER_STEP = 1 << 22

_RECORD_BITS, _COST_BITS = 29, 22


class Cells(NamedTuple):
    """K-means centroids (``centres``) and a lower bound on each cell's record count (``sizes``).

    A query probes the cells whose centroids score at most ``margin`` below its current reference score.
    """

    centres: np.ndarray
    sizes: np.ndarray
    margin: float = 0.0

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return _nearest_centroid(_quantize(vectors), self.centres)

    def affinities(self, vectors: np.ndarray) -> np.ndarray:
        """Score each vector against each centroid, with a small offset to break ties between identical centroids."""
        tie_breaker = (
            np.arange(len(self.centres), dtype=np.float32) / _QUANTIZATION_SCALE**2
        )
        return (
            vectors.astype(np.float32) @ (self.centres.T / _QUANTIZATION_SCALE)
            - tie_breaker
        )

    def probe(
        self, vectors: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, cell index and rank of each probe.

        A query probes the cells within ``margin`` of its best centroid, plus any needed to cover ``k`` records.
        """
        centroid_scores = self.affinities(vectors)
        order = np.argsort(-centroid_scores)
        ranked = np.take_along_axis(centroid_scores, order, 1)
        sizes = self.sizes[order]
        query_idx, rank = np.nonzero(
            (sizes.cumsum(axis=1) - sizes < k) | (ranked >= ranked[:, :1] - self.margin)
        )
        return query_idx, order[query_idx, rank], rank


def _quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(vectors * _QUANTIZATION_SCALE).astype(np.float32)


def _split_into_batches(vectors: np.ndarray, width: int) -> list[np.ndarray]:
    return np.array_split(
        vectors, max(min(len(vectors) * width // _PRODUCTS_PER_STEP, len(vectors)), 1)
    )


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            (batch @ centroids.T).argmax(axis=1)
            for batch in _split_into_batches(points, len(centroids))
        ]
    )


def _k_means(points: np.ndarray, num_cells: int) -> np.ndarray:
    sample = np.random.default_rng(SEED).permutation(points)[
        : num_cells * TRAINING_ROWS_PER_CELL
    ]
    centroids = sample[:num_cells]
    for _ in range(TRAINING_ITERATIONS):
        assignments = _nearest_centroid(sample, centroids)
        sizes = np.bincount(assignments)
        sums = np.add.reduceat(
            sample[assignments.argsort()],
            start_offsets(sizes[sizes > 0]),
            dtype=np.float64,
        )
        centroids = _quantize(normalize_rows(sums)[0])
    return centroids


def build_cells(
    pool: np.ndarray, num_cells: int, max_size: int | None = None
) -> tuple[Cells, np.ndarray]:
    """Return about ``num_cells`` non-empty cells and the indices that sort the pool by cell.

    A cell with more than ``max_size`` records (e.g. many duplicates) is split into cells that share a centroid.
    """
    points = _quantize(pool)
    centroids = _k_means(points, num_cells)
    return build_cells_from_assignments(
        centroids, _nearest_centroid(points, centroids), max_size
    )


def build_cells_from_assignments(
    centroids: np.ndarray, assignments: np.ndarray, max_size: int | None = None
) -> tuple[Cells, np.ndarray]:
    """Like ``build_cells``, but with precomputed ``centroids`` and cell ``assignments``."""
    sizes = np.bincount(assignments, minlength=len(centroids))
    max_size = max_size or len(assignments)
    num_splits = -(-sizes // max_size)
    sizes = np.minimum(
        np.repeat(sizes, num_splits)
        - max_size * spans(np.zeros_like(num_splits), num_splits),
        max_size,
    )
    return Cells(np.repeat(centroids, num_splits, axis=0), sizes), assignments.argsort(
        kind="stable"
    )


def calibrate_margin(
    cells: Cells,
    sorted_pool: np.ndarray,
    sample: np.ndarray,
    k: int,
    recall: float,
    thresholds: np.ndarray | None = None,
) -> Cells:
    """Return ``cells`` with the smallest margin at which the ``sample`` queries reach ``recall`` at ``k``.

    With ``thresholds``, only records scoring above a query's threshold count, and the margin is relative to
    the lowest qualifying score. Otherwise it is relative to the best centroid's score.
    """
    gaps, weights = [], []
    for rows in _split_into_batches(np.arange(len(sample)), len(sorted_pool)):
        scores = sample[rows].astype(sorted_pool.dtype) @ sorted_pool.T
        centroid_scores = cells.affinities(sample[rows])
        cutoffs = np.partition(scores, -k)[:, -k, None] - 1 / SCORE_SCALE
        if thresholds is not None:
            cutoffs = np.maximum(cutoffs, thresholds[rows, None])
        hit_counts = np.add.reduceat(
            scores > cutoffs, start_offsets(cells.sizes), axis=1, dtype=np.int32
        )
        reference = (
            centroid_scores.max(axis=1, keepdims=True)
            if thresholds is None
            else cutoffs
        )
        gaps.append((reference - centroid_scores)[hit_counts > 0])
        # Cap each query's total weight at k, however many records tie.
        weights.append(
            (hit_counts * k / np.maximum(hit_counts.sum(axis=1, keepdims=True), k))[
                hit_counts > 0
            ]
        )
    gaps = np.concatenate(gaps)
    weights = np.concatenate(weights)
    if not len(gaps):
        return cells
    return cells._replace(
        margin=float(np.quantile(gaps, recall, weights=weights, method="inverted_cdf"))
        + 1e-5
    )


def _pack_hits(
    query_idx: np.ndarray, scores: np.ndarray, record_idx: np.ndarray
) -> np.ndarray:
    """Pack each hit into one integer that sorts by query, then cost, then record."""
    shifted_costs = (1 << _COST_BITS - 1) - np.rint(scores * SCORE_SCALE).astype(
        np.int64
    )
    return (query_idx << _COST_BITS | shifted_costs) << _RECORD_BITS | record_idx


def _unpack_hits(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack hits into query indices, costs and record indices."""
    costs = (hits >> _RECORD_BITS & (1 << _COST_BITS) - 1) - (1 << _COST_BITS - 1)
    return hits >> _COST_BITS + _RECORD_BITS, costs, hits & (1 << _RECORD_BITS) - 1


def _search_cells(
    vectors: np.ndarray,
    sorted_pool: np.ndarray,
    cells: Cells,
    k: int,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return each query's top ``k`` hits that score above its threshold, packed and sorted.

    Each round widens the set of nearest cells considered, then raises a query's threshold to its k-th best
    score, so the margin prunes most cells in the later, larger rounds.
    """
    centroid_scores = cells.affinities(vectors)
    starts = start_offsets(cells.sizes)
    ranked = np.sort(centroid_scores)
    unvisited = np.ones(centroid_scores.shape, bool)
    vectors = vectors.astype(np.float32)
    thresholds = thresholds.astype(np.float32)
    top_hits = np.empty(0, np.int64)
    nprobe = 1
    while nprobe <= len(starts):
        nprobe *= 3
        to_probe = unvisited & (
            centroid_scores
            >= np.maximum(ranked[:, -nprobe:][:, 0], thresholds - cells.margin)[:, None]
        )
        unvisited ^= to_probe
        hits = [top_hits]
        probes_by_cell = np.ascontiguousarray(to_probe.T)
        for cell in np.flatnonzero(probes_by_cell.any(axis=1)):
            query_idx = np.flatnonzero(probes_by_cell[cell])
            start = starts[cell]
            size = cells.sizes[cell]
            scores = vectors[query_idx] @ sorted_pool[start : start + size].T
            hit_idx = np.flatnonzero(scores > thresholds[query_idx, None])
            row = hit_idx // size
            hits.append(
                _pack_hits(
                    query_idx[row], scores.take(hit_idx), hit_idx - row * size + start
                )
            )
        top_hits = np.sort(np.concatenate(hits))
        counts = np.bincount(
            top_hits >> (_COST_BITS + _RECORD_BITS), minlength=len(vectors)
        )
        _, kth_costs, _ = _unpack_hits(
            top_hits[start_offsets(counts)[counts >= k] + k - 1]
        )
        thresholds[counts >= k] = (0.5 - kth_costs) / SCORE_SCALE
        top_hits = top_hits[spans(start_offsets(counts), np.minimum(counts, k))]
    return top_hits


def search_candidates(
    vectors: np.ndarray,
    sorted_pool: np.ndarray,
    cells: Cells,
    k: int,
    recall: float,
    sample_size: int,
    thresholds: np.ndarray | None = None,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Find each query's top ``k`` hits above its threshold, in batches.

    Yields each batch's slice of ``vectors``, query indices within the batch, and indices into ``sorted_pool``.
    Searches only the cells needed to reach ``recall``, as calibrated on a sample of the queries.
    """
    # A query with no threshold yet keeps probing, regardless of the margin, until it has k records.
    thresholds = (
        np.full(len(vectors), -np.inf)
        if thresholds is None
        else np.where(thresholds < -1, -np.inf, thresholds)
    )
    sample_idx = np.random.default_rng(SEED).permutation(
        np.flatnonzero(vectors.any(axis=1))
    )[:sample_size]
    cells = calibrate_margin(
        cells, sorted_pool, vectors[sample_idx], k, recall, thresholds[sample_idx]
    )
    for start in range(0, len(vectors), _QUERIES_PER_STEP):
        rows = slice(start, start + _QUERIES_PER_STEP)
        query_idx, _, position = _unpack_hits(
            _search_cells(vectors[rows], sorted_pool, cells, k, thresholds[rows])
        )
        yield rows, query_idx, position


def sort_hits(
    query_idx: np.ndarray, scores: np.ndarray, record_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hits' costs and record indices, sorted by query, then cost, then record."""
    return _unpack_hits(np.sort(_pack_hits(query_idx, scores, record_idx)))[1:]


def nearest_in_cells(
    queries: pa.Table,
    pool: pa.Table,
    k: int,
    cell_size: int,
    recall: float,
    sample_size: int,
) -> pa.Table:
    """Approximate ``nearest_in_tile``, searching only the cells needed to reach ``recall`` on a query sample.

    The search runs in single precision, and the top candidates are rescored in double precision.
    """
    if not len(queries) or not len(pool):
        return NEAREST_SCHEMA.empty_table()
    queries, pool, k = (
        queries.sort_by("s1_id"),
        pool.select(["o_id", "embedding"]).sort_by("o_id"),
        min(k, len(pool)),
    )
    vectors = to_matrix(queries["embedding"])
    targets = to_matrix(pool["embedding"])
    cells, order = build_cells(targets, -(-len(pool) // cell_size), 2 * cell_size)
    sorted_pool = targets[order].astype(np.float32)
    thresholds = (0.5 - queries["cost_to_beat"].to_numpy()) / SCORE_SCALE
    results = []
    for rows, query_idx, position in search_candidates(
        vectors, sorted_pool, cells, k, recall, sample_size, thresholds
    ):
        costs, record_idx = sort_hits(
            query_idx,
            paired_dot_products(vectors[rows], query_idx, targets, order[position]),
            order[position],
        )
        counts = np.bincount(query_idx, minlength=len(vectors[rows]))
        results.append(
            to_neighbour_lists(
                queries[rows], counts, costs, pool["o_id"].take(record_idx)
            )
        )
    return pa.concat_tables(results)


def paired_dot_products(
    vectors: np.ndarray,
    query_idx: np.ndarray,
    targets: np.ndarray,
    record_idx: np.ndarray,
) -> np.ndarray:
    batches = zip(
        *(
            np.array_split(rows, len(rows) // _PAIRS_PER_STEP + 1)
            for rows in (query_idx, record_idx)
        )
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", vectors.take(a, axis=0), targets.take(b, axis=0))
            for a, b in batches
        ]
    )
