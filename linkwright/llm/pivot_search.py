"""Exact top-k inner product search using precomputed pivot distances (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any pivot.
The largest such difference gives a lower bound on their distance and hence an upper bound on their inner product.
Candidates are scored in descending order of that bound until no remaining candidate can enter the top k.

The same bound prunes whole blocks. Rows are grouped into blocks by their nearest pivots, and each block stores its
min and max distance to every pivot. A query searches its closest (home) block first, and is then routed only to the
blocks whose upper bound is at least its k-th best score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    nvl,
    row_number,
    struct,
    when,
    xxhash64,
)

from linkwright.functions.ids import hash_bucket
from linkwright.kernels.arrays import to_lists, to_matrix
from linkwright.llm.integer_vectors import (
    longest,
    pad_vectors,
    check_product_overflow,
    select_valid_vectors,
)
from linkwright.llm.tables import store
from linkwright.operators.ordered import with_row_number
from linkwright.session import group_round_robin, num_shuffle_partitions

# Distances are stored in single precision, so bounds are relaxed by a margin well above the rounding error.
_BOUND_TOLERANCE = 1e-6

_MIN_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class PivotSearch:
    """Partitioning and performance settings. They never affect the search results.

    The ``pivots`` are chosen from a deterministic sample of at most ``pivot_sample`` rows; every row is indexed.
    A task holds one block of queries, plus either one block of rows or the ranges of ``blocks_per_page`` blocks.
    """

    pivots: int = 32
    pivot_sample: int = 2_000
    rows_per_block: int = 4_096
    queries_per_block: int = 4_096
    blocks_per_page: int = 1_024


def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, settings: PivotSearch = PivotSearch()
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query: ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs require ``vec_id`` and ``vector``, an integer array such as ``quantize`` returns; other columns
    are ignored. Ties are broken by ascending id, and rows with the query's own id are excluded. Rows with a
    null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate rows are ranked
    separately; queries are deduplicated by id, keeping the smallest vector. Empty input returns no rows.
    There is no limit on vector length, but a score that overflows 64 bits raises an error.
    """
    rows = select_valid_vectors(rows)
    sample = rows.orderBy(xxhash64("vec_id", "vector")).limit(settings.pivot_sample)
    pivots = choose_pivots(pad_vectors(sample.toArrow()["vector"]), settings.pivots)
    query_df = (
        select_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df = store(
        _with_distances(query_df, pivots)
        .withColumnRenamed("vec_id", "query_id")
        .drop("nearest"),
        "queries",
    )
    index = _PivotTable(
        _with_distances(rows, pivots), len(pivots), query_df.count(), settings
    )

    home_blocks = (
        index.route(query_df, _closest_block)
        .groupBy("query_id")
        .agg(F.min(struct("gap", "block")).alias("home"))
    )
    query_df = store(
        query_df.join(
            home_blocks.selectExpr("query_id", "home.block AS home"), "query_id"
        ),
        "queries",
    )
    initial_matches = store(
        index.search(
            query_df.withColumns({"block": col("home"), "bar": lit(_MIN_SCORE)}), k
        ),
        "found",
    )
    thresholds = initial_matches.groupBy("query_id").agg(
        when(count("*") == k, F.min("score")).alias("bar")
    )
    query_df = query_df.join(thresholds, "query_id", "left").withColumn(
        "bar", nvl("bar", lit(_MIN_SCORE))
    )
    candidate_blocks = store(
        index.route(query_df, _find_candidate_blocks).drop("gap"), "visits"
    )
    matches = initial_matches.union(
        index.search(query_df.join(candidate_blocks, "query_id"), k)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.inf
    while len(pivots) < min(num_pivots, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(np.float64))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    pivots = np.pad(pivots, ((0, 0), (0, vectors.shape[1] - pivots.shape[1])))
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    ).astype(np.float32)


def _score_bounds(
    distances: np.ndarray,
    max_norms: np.ndarray,
    min_distances: np.ndarray,
    max_pivot_distance: float,
) -> np.ndarray:
    """Return upper bounds on a vector's scores, given the candidates' ``max_norms`` and ``min_distances`` from it.

    The first pivot is the origin, so ``distances[0]`` is the vector's norm.
    """
    squares = np.square(max_norms, dtype=np.float64) - np.square(
        min_distances, dtype=np.float64
    )
    return (squares + float(distances[0]) ** 2) / 2 + _BOUND_TOLERANCE * max(
        max_pivot_distance, float(distances.max())
    ) ** 2


class PivotBlock:
    """One block of rows with their distances to the pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.by_pivot = np.ascontiguousarray(distances.T, np.float32)
        self.reach = float(distances.max())
        self.evaluated = 0

    def score_bounds(self, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each row's inner product with a vector that has these pivot ``distances``."""
        diffs = self.by_pivot - distances.astype(np.float32)[:, None]
        return _score_bounds(
            distances,
            self.by_pivot[0],
            np.abs(diffs, out=diffs).max(axis=0),
            self.reach,
        )

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: int = _MIN_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top ``k`` rows at or above ``min_score``, scoring in doubling batches."""
        bounds = self.score_bounds(distances)
        pending = np.flatnonzero((bounds >= min_score) & (self.ids != query_id))
        pending = pending[np.argsort(-bounds[pending])]
        best = pending[:0]
        scores = np.empty(0, np.int64)
        batch_size = max(4 * k, 128)
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            self.evaluated += len(batch)
            best = np.append(best, batch)
            scores = np.append(
                scores, (self.vectors.take(batch, axis=0) @ vector).astype(np.int64)
            )
            if len(scores) >= k:
                min_score = max(min_score, np.partition(scores, -k)[-k])
            best = best[scores >= min_score]
            scores = scores[scores >= min_score]
            pending = pending[bounds[pending] >= min_score]
        top_k = np.lexsort((self.ids[best], ~scores))[:k]
        return self.ids[best[top_k]], scores[top_k]


class _PivotTable:
    """An index of rows in fixed-size blocks, with each block's min and max pivot distances (``lows``, ``highs``)."""

    def __init__(
        self, rows: DataFrame, num_pivots: int, queries: int, settings: PivotSearch
    ):
        ordered = with_row_number(store(rows, "distances"), [], ["nearest", "vec_id"])
        block = expr(f"(position - 1) DIV {settings.rows_per_block} AS block")
        self.rows = store(
            ordered.select("vec_id", "vector", "distances", block), "pivot-table"
        )
        lows, highs = (
            array(*(agg_fn(col("distances")[i]) for i in range(num_pivots)))
            for agg_fn in (F.min, F.max)
        )
        self.ranges = store(
            self.rows.groupBy("block").agg(lows.alias("lows"), highs.alias("highs")),
            "ranges",
        )
        self.pages = max(-(-self.ranges.count() // settings.blocks_per_page), 1)
        self.queries_per_block = settings.queries_per_block
        self.query_blocks = max(-(-queries // settings.queries_per_block), 1)

    def route(self, queries: DataFrame, select_blocks: Callable) -> DataFrame:
        """Apply ``select_blocks`` to every page of block ranges, returning ``query_id``, ``block`` and ``gap``."""

        def route_tile(query_batch: pa.Table, page: pa.Table) -> pa.Table:
            query_idx, block_idx, gap = (
                select_blocks(query_batch, page)
                if len(query_batch) and len(page)
                else np.empty((3, 0), np.int64)
            )
            columns = (
                query_batch["query_id"].take(query_idx),
                page["block"].take(block_idx),
                gap.astype(np.float64),
            )
            return pa.table(columns, ["query_id", "block", "gap"])

        all_pages, all_buckets = (
            expr(f"explode(sequence(0, {n - 1}))")
            for n in (self.pages, self.query_blocks)
        )
        bucket = hash_bucket(self.query_blocks, "query_id")
        queries = queries.drop("vector").withColumns(
            {"page": all_pages, "share": bucket}
        )
        ranges = self.ranges.withColumns(
            {"page": (col("block") % self.pages).cast("int"), "share": all_buckets}
        )
        cogrouped = _group_by_tile(queries, "page").cogroup(
            _group_by_tile(ranges, "page")
        )
        return cogrouped.applyInArrow(
            route_tile, "query_id long, block long, gap double"
        )

    def search(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` rows per query and probed ``block``, replicating a block once per batch of queries."""
        bucket_counts = probes.groupBy("block").agg(
            ceil(count("*") / self.queries_per_block).cast("int").alias("shares")
        )
        bucket_counts = store(bucket_counts, "shares")
        probes = probes.join(bucket_counts, "block").withColumn(
            "share", hash_bucket(col("shares"), "query_id")
        )
        rows = self.rows.join(bucket_counts, "block").withColumn(
            "share", expr("explode(sequence(0, shares - 1))")
        )
        cogrouped = _group_by_tile(probes, "block").cogroup(
            _group_by_tile(rows, "block")
        )
        return cogrouped.applyInArrow(
            lambda query_batch, block_rows: _search(query_batch, block_rows, k),
            "query_id long, vec_id long, score long",
        )


def _group_by_tile(rows: DataFrame, key: str) -> GroupedData:
    num_partitions = num_shuffle_partitions(rows.sparkSession)
    task = ((col(key) + col("share")) % num_partitions).cast("int")
    return group_round_robin(
        rows.withColumn("task", task), "task", num_partitions, key, "share"
    )


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add pivot ``distances`` and the sort key ``nearest``, which orders by the two nearest pivots, then distance."""

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(
                pad_vectors(batch["vector"], pivots.shape[1]), pivots
            )
            # In high dimensions the origin is nearest to almost every vector, so skip it unless it is the only pivot.
            sort_distances = distances[:, min(1, len(pivots) - 1) :].astype(np.float64)
            first, second = sort_distances.argsort()[:, :2].T[[0, -1]]
            sort_key = (
                first * len(pivots) + second - 1 / (1 + sort_distances.min(axis=1))
            )
            with_distances = batch.append_column(
                "distances", to_lists(distances.ravel(), len(pivots))
            )
            yield with_distances.append_column("nearest", pa.array(sort_key))

    return vectors.mapInArrow(
        compute_distances,
        "vec_id long, vector array<long>, distances array<float>, nearest double",
    )


def _closest_block(queries: pa.Table, page: pa.Table) -> tuple[np.ndarray, ...]:
    """Find the block whose range endpoints are closest to each query's distances. The choice only affects speed."""
    distances = to_matrix(queries["distances"])
    lows = to_matrix(page["lows"])
    highs = to_matrix(page["highs"])
    gaps = (lows**2 + highs**2).sum(axis=1) - 2 * distances @ (lows + highs).T
    return np.arange(len(queries)), gaps.argmin(axis=1), gaps.min(axis=1)


def _find_candidate_blocks(queries: pa.Table, page: pa.Table) -> tuple[np.ndarray, ...]:
    """Find the (query, block) pairs whose upper bound meets the query's score threshold, excluding home blocks."""
    lows = to_matrix(page["lows"])
    highs = to_matrix(page["highs"])
    bounds = np.empty((len(queries), len(page)))
    for query_idx, distances in enumerate(to_matrix(queries["distances"])):
        min_distances = np.maximum(lows - distances, distances - highs).max(
            axis=1, initial=0
        )
        bounds[query_idx] = _score_bounds(
            distances, highs[:, 0], min_distances, highs.max()
        )
    margins = bounds - queries["bar"].to_numpy()[:, None]
    query_idx, block_idx = np.nonzero(
        (margins >= 0)
        & (queries["home"].to_numpy()[:, None] != page["block"].to_numpy())
    )
    return query_idx, block_idx, margins[query_idx, block_idx]


def _search(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    num_dims = max(longest(queries["vector"]), longest(rows["vector"]))
    query_vectors = pad_vectors(queries["vector"], num_dims)
    row_vectors = pad_vectors(rows["vector"], num_dims)
    query_ids = queries["query_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    min_scores = queries["bar"].to_numpy()
    check_product_overflow(query_vectors, row_vectors, query_ids, row_ids)
    max_sq_norm = max(
        np.square(matrix, dtype=np.float64).sum(axis=1).max()
        for matrix in (query_vectors, row_vectors)
    )
    # Floating-point products are faster, and exact as long as every partial sum fits in the mantissa.
    dtype = (
        np.float32
        if max_sq_norm < 2**24
        else np.float64 if max_sq_norm < 2**52 else np.int64
    )
    block = PivotBlock(row_ids, row_vectors.astype(dtype), to_matrix(rows["distances"]))
    matches = []
    for query_id, vector, distances, min_score in zip(
        query_ids,
        query_vectors.astype(dtype),
        to_matrix(queries["distances"]),
        min_scores,
    ):
        ids, scores = block.search(query_id, vector, distances, k, min_score)
        matches.append(np.array([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])
