"""Pack document chunks into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., "On the sum-of-squares algorithm for bin packing", 2006) counts the open
sequences by remaining capacity (gap) and places each chunk so as to minimize the sum of the squared counts.
This keeps gaps of every size available, so most sequences are completed by an exact fit. It can also leave
sequences underfilled at the end of the input, so their chunks are repacked in a second pass, which uses
the same algorithm but opens a new sequence only when no open one has room.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    struct,
    xxhash64,
)

from linkwright.functions.ids import hash_bucket
from linkwright.llm.tables import store
from linkwright.session import group_round_robin, num_shuffle_partitions, spread

CAPACITY = 2048

# Larger shards do not improve packing: a few thousand chunks already leave well under 1% of capacity unused.
PIECES_PER_SHARD = 10_000

# Maximum number of duplicate rows assigned to a shard as one bundle.
_COPIES_PER_BUNDLE = 32

_UNAVAILABLE = np.iinfo(np.int64).max


class OpenSequences:
    """The partially filled sequences of one shard, indexed by remaining capacity (gap)."""

    def __init__(self, capacity: int, thrifty: bool = False):
        self.capacity, self.thrifty = capacity, thrifty
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: dict[int, list[int]] = defaultdict(list)
        self.opened = 0

    def best_gap(self, length: int) -> int:
        """Return the best gap for a chunk, preferring the smallest on ties; ``capacity`` means a new sequence."""
        before = self.counts[length:]
        after = self.counts[: self.capacity + 1 - length]
        # A placement decrements one count and increments another; full and empty sequences are not counted.
        cost_delta = 2 * (after - before + 1)
        cost_delta[0] -= 1
        cost_delta[-1] = _UNAVAILABLE - 1 if self.thrifty else cost_delta[-1] - 1
        cost_delta[:-1][before[:-1] == 0] = _UNAVAILABLE
        return length + int(cost_delta.argmin())

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to a sequence and return the sequence index and the chunk's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit sequences of {self.capacity}"
            )
        gap = self.best_gap(length)
        if gap == self.capacity:
            sequence, self.opened = self.opened, self.opened + 1
        else:
            sequence = self.by_gap[gap].pop()
            self.counts[gap] -= 1
        if gap > length:
            self.by_gap[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap


def pack_shard(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a (sequence, offset) row for each chunk in a shard. Expects ``lengths`` in descending order."""
    first_pass = OpenSequences(capacity)
    second_pass = OpenSequences(capacity, thrifty=True)
    placements = np.array([first_pass.place(length) for length in lengths.tolist()])
    is_underfilled = np.bincount(placements[:, 0], lengths) < capacity
    repack_mask = is_underfilled[placements[:, 0]]
    repacked = [second_pass.place(length) for length in lengths[repack_mask].tolist()]
    if second_pass.opened < is_underfilled.sum():
        placements[repack_mask] = np.add(repacked, [first_pass.opened, 0])
    return placements


def pack_pieces(
    chunks: DataFrame,
    capacity: int = CAPACITY,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``; each sequence is contiguous from offset 0.

    ``chunks`` requires a ``length`` column with values from 1 to ``capacity``; rows where it is null or 0 are
    dropped. All columns pass through, except that the two new ones overwrite any of the same name. Chunks are
    hash-partitioned into shards of bounded size, with the row hash also breaking ties, and heavily duplicated
    rows are salted to avoid skew. The result is therefore independent of input order and partitioning. Empty
    input returns no rows.
    """
    rows = chunks.filter("length > 0").drop("sequence_id", "offset")
    rows = rows.select(
        "length",
        xxhash64(struct("*").cast("string")).alias("draw"),
        struct("*").alias("row"),
    )
    rows = store(rows, "pieces")
    num_shards = max(-(-rows.count() // pieces_per_shard), 1)

    def pack(shard: pa.Table) -> pa.Table:
        order = np.lexsort((shard["draw"].to_numpy(), -shard["length"].to_numpy()))
        shard = shard.take(order.repeat(shard["copies"].to_numpy()[order]))
        sequence, offset = pack_shard(shard["length"].to_numpy(), capacity).T
        sequence_id = sequence * num_shards + shard["shard"][0].as_py()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_id, "offset": offset}
        )

    num_tasks = min(num_shards, num_shuffle_partitions(rows.sparkSession))
    by_shard = group_round_robin(
        _bundle_duplicates(rows).withColumn("shard", hash_bucket(num_shards, "draw")),
        "shard",
        num_tasks,
    )
    schema = rows.select("row").schema.add("sequence_id", "long").add("offset", "long")
    return by_shard.applyInArrow(pack, schema).select("row.*", "sequence_id", "offset")


def _bundle_duplicates(rows: DataFrame) -> DataFrame:
    """Add a ``copies`` count, collapsing heavily duplicated rows into bundles with salted ``draw`` hashes."""
    hot_keys = store(
        rows.groupBy("draw")
        .count()
        .filter(col("count") > _COPIES_PER_BUNDLE)
        .select("draw"),
        "repeats",
    )
    if hot_keys.isEmpty():
        return rows.withColumn("copies", lit(1))
    # Explode bundle indices in two stages so that no single task generates all the bundles of a hot key.
    num_partitions = num_shuffle_partitions(rows.sparkSession)
    last_bundle = f"(count - 1) DIV {_COPIES_PER_BUNDLE}"
    counts = rows.join(hot_keys, "draw", "left_semi").groupBy(rows.columns).count()
    parts = spread(
        counts.selectExpr(
            "*",
            f"explode(sequence(0, least({last_bundle}, {num_partitions - 1}))) AS part",
        ),
        "draw",
        "part",
    )
    bundles = parts.withColumn(
        "bundle", expr(f"explode(sequence(part, {last_bundle}, {num_partitions}))")
    ).selectExpr(
        "length",
        "xxhash64(draw, bundle) AS draw",
        "row",
        f"least(count - bundle * {_COPIES_PER_BUNDLE}, {_COPIES_PER_BUNDLE}) AS copies",
    )
    return bundles.unionByName(
        rows.join(hot_keys, "draw", "left_anti").withColumn("copies", lit(1))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its chunks' concatenated token ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
