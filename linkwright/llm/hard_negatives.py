"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Anchor blocks are paired with candidate blocks to form bounded-size tiles, which are scored exactly with Strassen
multiplication. The first pass finds positives within each label, and their scores define the score windows for
the second pass. Each tile emits only its local top-k results. Merging them is exact because the global top-k is
a subset of their union.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from linkwright.functions.ids import hash_bucket
from linkwright.kernels.arrays import start_offsets
from linkwright.llm.integer_vectors import (
    longest,
    pad_vectors,
    check_product_overflow,
    select_valid_vectors,
)
from linkwright.llm.strassen import strassen_product
from linkwright.llm.tables import store
from linkwright.session import group_round_robin, num_shuffle_partitions

# Dimensions of each matrix multiplication, chosen so that its temporary matrices fit in the CPU cache.
_ANCHORS_PER_PRODUCT = 128
_CANDIDATES_PER_PRODUCT = 1024

_MIN_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class MiningSettings:
    """Settings for hard negative mining.

    ``positives`` is the limit per anchor and ``negatives`` the limit per positive. A negative must score between
    ``lowest_percent`` and ``highest_percent`` of its positive's score. The block sizes bound memory per task and
    do not affect the result.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    anchors_per_block: int = 4_096
    candidates_per_block: int = 8_192

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest_percent <= self.highest_percent <= 100
        ):
            raise ValueError(
                "ask for at least one positive and negative, and for a window from 0 to 100 percent"
            )

    def window(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive integer bounds of each score's window, computed without overflow."""
        quotient, remainder = np.divmod(scores, 100)
        low = self.lowest_percent
        high = self.highest_percent
        return (
            low * quotient - (-low * remainder // 100),
            high * quotient + high * remainder // 100,
        )


def mine_hard_negatives(
    anchors: DataFrame, rows: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine (anchor, positive, negative) triplets.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both inputs need ``vec_id``, a ``label`` of any primitive type and ``vector``, an integer array such as the
    output of ``quantize``. Other columns are ignored. Rows are scored by their inner product with the anchor and
    ordered by descending score, then ascending id. Positives are the top rows with the anchor's label. Each
    positive's negatives, ranked from 1, are the top rows with a different label in its score window. If fewer
    rows qualify than requested, all are returned. A positive that scores below zero has an empty window unless
    both percentages are equal.

    Rows with a null id, label, vector or component are dropped, and an anchor never matches a row with its own id.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest label and then the smallest
    vector. An empty input produces no triplets, and a score that overflows int64 raises an error.
    """
    anchors = _deduplicate_by_id(anchors, "anchors")
    rows = _deduplicate_by_id(rows, "candidates")
    matches = _search_tiles(
        anchors,
        rows,
        ["label"],
        _positives_in_tile,
        ["anchor_id", "vec_id", "score"],
        settings,
    )
    positives = (
        _merge_heaps(matches, ["anchor_id"], settings.positives)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(collect_list(struct("vec_id", "score")).alias("positives"))
    )
    anchors = store(anchors.join(positives, "vec_id"), "positives")
    heap_keys = ["anchor_id", "positive_id", "positive_score"]
    matches = _search_tiles(
        anchors, rows, [], _negatives_in_tile, [*heap_keys, "vec_id", "score"], settings
    )
    return _merge_heaps(matches, heap_keys, settings.negatives).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


class TopKHeaps:
    """Indexed min-heaps that each keep their ``size`` highest-scoring entries, breaking ties by smallest id."""

    def __init__(self, num_heaps: int, size: int):
        self.size = size
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(num_heaps)]
        self.roots = np.full(num_heaps, _MIN_SCORE)

    def offer(
        self,
        heap_indices: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
        mask: np.ndarray,
    ) -> None:
        """Push the entries selected by ``mask`` from each row of ``scores`` onto that row's heap.

        ``ids`` labels the columns and must be ascending. A vectorized prefilter compares each row with its
        heap's root and prunes it, so few entries have to be pushed individually.
        """
        mask = mask & (scores >= self.roots[heap_indices, None])
        rows_to_prune = np.flatnonzero(mask.sum(axis=1) > self.size)
        if len(rows_to_prune):
            masked_scores = np.where(
                mask[rows_to_prune], scores[rows_to_prune], _MIN_SCORE
            )
            cutoffs = np.partition(masked_scores, -self.size)[:, -self.size, None]
            tied = mask[rows_to_prune] & (masked_scores == cutoffs)
            mask[rows_to_prune] = (masked_scores > cutoffs) | (
                tied & (tied.cumsum(axis=1) <= self.size)
            )
        row, column = np.nonzero(mask)
        for heap_idx, score, vec_id in zip(
            heap_indices[row].tolist(),
            scores[row, column].tolist(),
            ids[column].tolist(),
        ):
            heap = self.heaps[heap_idx]
            push = heapq.heappush if len(heap) < self.size else heapq.heappushpop
            push(heap, (score, -vec_id))
            if len(heap) == self.size:
                self.roots[heap_idx] = heap[0][0]

    def entries(self) -> np.ndarray:
        """Return all entries as a 3 x N array of heap indices, ids and scores."""
        entries = [
            (heap_idx, -negated_id, score)
            for heap_idx, heap in enumerate(self.heaps)
            for score, negated_id in heap
        ]
        return np.array(entries, np.int64).reshape(-1, 3).T


def _deduplicate_by_id(vectors: DataFrame, name: str) -> DataFrame:
    min_row = F.min(struct("label", "vector")).alias("row")
    return store(
        select_valid_vectors(vectors, "label")
        .groupBy("vec_id")
        .agg(min_row)
        .select("vec_id", "row.*"),
        name,
    )


def _merge_heaps(entries: DataFrame, heap_keys: list[str], size: int) -> DataFrame:
    """Merge per-tile heaps into a global top-k. Spark limits each group to ``size`` rows per task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(heap_keys).orderBy(desc("score"), "vec_id")
    )
    return entries.withColumn("rank", rank).filter(col("rank") <= size)


def _search_tiles(
    anchors: DataFrame,
    rows: DataFrame,
    join_keys: list[str],
    search_fn: Callable,
    output_cols: list[str],
    settings: MiningSettings,
) -> DataFrame:
    """Apply ``search_fn`` to every (anchor block, row block) pair that matches on ``join_keys``."""
    num_partitions = num_shuffle_partitions(rows.sparkSession)
    scope = xxhash64(lit(0), *join_keys).alias("scope")
    combined = anchors.select(scope, lit(True).alias("asks")).union(
        rows.select(scope, lit(False))
    )
    grids = combined.groupBy("scope").agg(
        ceil(count_if("asks") / settings.anchors_per_block).alias("anchor_blocks"),
        ceil(count_if(~col("asks")) / settings.candidates_per_block).alias(
            "row_blocks"
        ),
    )
    grids = store(grids.filter("anchor_blocks > 0 AND row_blocks > 0"), "grids")
    grid = None if join_keys else grids.first()

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        if join_keys:
            with_grid = df.select("*", scope).join(grids, "scope")
        else:
            with_grid = df.withColumns(
                {name: lit(grid[name] if grid else 1) for name in grids.columns}
            )
        tiled = with_grid.select(
            "*",
            hash_bucket(col(f"{side}_blocks"), "vec_id")
            .cast("long")
            .alias(f"{side}_block"),
            expr(
                f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block"
            ),
        ).selectExpr(
            *df.columns, "anchor_block * row_blocks + row_block AS tile", "scope"
        )
        task = (
            (pmod("scope", lit(num_partitions)) + col("tile")) % num_partitions
        ).cast("int")
        return group_round_robin(
            tiled.withColumn("task", task).drop("scope"),
            "task",
            num_partitions,
            "tile",
            *join_keys,
        )

    def search_tile(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        if not len(anchor_block) or not len(row_block):
            return pa.table(dict.fromkeys(output_cols, np.empty(0, np.int64)))
        return pa.table(
            search_fn(anchor_block, row_block.sort_by("vec_id"), settings), output_cols
        )

    cogrouped = group_by_tile(anchors, "anchor", "row").cogroup(
        group_by_tile(rows, "row", "anchor")
    )
    return cogrouped.applyInArrow(
        search_tile, ", ".join(f"{name} long" for name in output_cols)
    )


def _score_tile(
    anchors: pa.Table, rows: pa.Table, same_label: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Score a tile in batches, yielding anchor indices, scores, row ids and a mask of eligible pairs."""
    width = max(longest(anchors["vector"]), longest(rows["vector"]))
    left = pad_vectors(anchors["vector"], width)
    right = pad_vectors(rows["vector"], width)
    left_ids = anchors["vec_id"].to_numpy()
    right_ids = rows["vec_id"].to_numpy()
    check_product_overflow(left, right, left_ids, right_ids)
    unique_labels = anchors["label"].unique()
    right = np.ascontiguousarray(right.T)
    left_labels, right_labels = (
        pc.index_in(side["label"], unique_labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    for anchor_start, row_start in product(
        range(0, len(left), _ANCHORS_PER_PRODUCT),
        range(0, len(rows), _CANDIDATES_PER_PRODUCT),
    ):
        anchor_indices = np.arange(
            anchor_start, min(anchor_start + _ANCHORS_PER_PRODUCT, len(left))
        )
        row_slice = slice(row_start, row_start + _CANDIDATES_PER_PRODUCT)
        mask = (
            left_labels[anchor_indices, None] == right_labels[row_slice]
        ) == same_label
        mask &= left_ids[anchor_indices, None] != right_ids[row_slice]
        yield anchor_indices, strassen_product(
            left[anchor_indices], right[:, row_slice]
        ), right_ids[row_slice], mask


def _positives_in_tile(
    anchors: pa.Table, rows: pa.Table, settings: MiningSettings
) -> list[np.ndarray]:
    heaps = TopKHeaps(len(anchors), settings.positives)
    for batch in _score_tile(anchors, rows, same_label=True):
        heaps.offer(*batch)
    anchor_indices, ids, scores = heaps.entries()
    return [anchors["vec_id"].to_numpy()[anchor_indices], ids, scores]


def _negatives_in_tile(
    anchors: pa.Table, rows: pa.Table, settings: MiningSettings
) -> list[np.ndarray]:
    counts = pc.list_value_length(anchors["positives"]).to_numpy()
    positive_ids, positive_scores = (
        field.to_numpy() for field in pc.list_flatten(anchors["positives"]).flatten()
    )
    offsets, (min_scores, max_scores) = start_offsets(counts), settings.window(
        positive_scores
    )
    heaps = TopKHeaps(len(positive_ids), settings.negatives)
    for anchor_indices, scores, ids, mask in _score_tile(
        anchors, rows, same_label=False
    ):
        for nth in range(counts[anchor_indices].max()):
            has_nth = counts[anchor_indices] > nth
            heap_indices = offsets[anchor_indices[has_nth]] + nth
            candidate_scores = scores[has_nth]
            in_window = (candidate_scores >= min_scores[heap_indices, None]) & (
                candidate_scores <= max_scores[heap_indices, None]
            )
            heaps.offer(heap_indices, candidate_scores, ids, mask[has_nth] & in_window)
    positive_indices, ids, scores = heaps.entries()
    anchor_ids = np.repeat(anchors["vec_id"].to_numpy(), counts)
    return [
        anchor_ids[positive_indices],
        positive_ids[positive_indices],
        positive_scores[positive_indices],
        ids,
        scores,
    ]
