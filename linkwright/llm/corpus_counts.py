"""Corpus-wide n-gram counts, joined back to the tokens that need them.

Texts are stored as blocks of hashed words. For each n-gram length, a block sends its distinct n-grams
with their local counts through ``count_exchange`` and receives their global totals in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linkwright.kernels.arrays import start_offsets
from linkwright.llm.buffers import compress_ints, unpack_counts, decompress_ints
from linkwright.llm.count_exchange import (
    MAX_FAN_OUT,
    REQUEST_SCHEMA,
    Routes,
    exchange_totals,
)
from linkwright.llm.ngrams import ngram_keys
from linkwright.llm.tables import store
from linkwright.llm.words import hash_words, rebatch_by_text_size
from linkwright.session import (
    default_parallelism,
    group_round_robin,
    num_shuffle_partitions,
    union_by_name,
)

# Text roles. Kept and deleted texts are both counted, but deleted texts can also be evaluated
# against the counts of kept texts only. Unseen texts are never counted.
KEPT, DELETED, UNSEEN = 0, 1, 2

# Larger blocks improve map-side aggregation: an n-gram repeated within a block is sent to its shard only once.
BLOCK_BYTES = 6_000_000
TOKENS_PER_SHARD = 1_500_000

# N-grams are shuffled in waves, split by their leading key bits. Only one wave's shuffles are on disk at a time.
_WAVE_BITS = 1

_BLOCK_SCHEMA = (
    "part long, run long, role int, texts long, tokens long, "
    "doc_ids array<long>, lengths binary, words binary, codes binary"
)


@dataclass(frozen=True)
class CountedBlock:
    """A block of texts with the same role, with the n-gram and context counts for each n-gram length and token."""

    role: int
    doc_ids: pa.Array
    n_tokens: np.ndarray
    counts: list[np.ndarray]
    contexts: list[np.ndarray]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, start_offsets(self.n_tokens))


class CorpusCounts:
    """N-gram counts for rows of ``doc_id``, ``text`` and ``role``, computed and materialized on construction.

    N-grams are identified by 64-bit hashes. ``tokens`` and ``types`` are the total and distinct tokens counted.
    """

    def __init__(
        self,
        texts: DataFrame,
        order: int,
        block_bytes: int = BLOCK_BYTES,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        max_fan_out: int = MAX_FAN_OUT,
    ):
        blocks = store(
            texts.mapInArrow(
                partial(_to_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
            ),
            "blocks",
        )
        self._sizes = np.zeros((3, 2), np.int64)
        n_partitions = 1
        n_batches = 1
        role_stats = blocks.groupBy("role").agg(
            F.max("part"), F.max("run"), F.sum("texts"), F.sum("tokens")
        )
        for role, last_partition, last_batch, *size in role_stats.collect():
            self._sizes[role], n_partitions, n_batches = (
                size,
                max(n_partitions, last_partition + 1),
                max(n_batches, last_batch + 1),
            )
        self.tokens = int(self._sizes[[KEPT, DELETED], 1].sum())
        # Similarly sized blocks get adjacent ids, so round-robin assignment balances the load across tasks.
        block_id = (col("role") * n_batches + col("run")) * n_partitions + col("part")
        self._blocks = blocks.withColumn("block", block_id.cast("int"))
        self._is_deleted = col("block").between(
            DELETED * n_batches * n_partitions,
            (DELETED + 1) * n_batches * n_partitions - 1,
        )

        wave_tokens = int(self._sizes[:, 1].sum()) >> _WAVE_BITS
        routes = Routes.to_reach(
            max(
                -(-wave_tokens // tokens_per_shard),
                default_parallelism(texts.sparkSession),
            ),
            max_fan_out,
        )
        # The longest n-grams need the most shuffle space, so process them first, before any responses are stored.
        waves = product(range(order, 0, -1), range(1 << _WAVE_BITS))
        self._answers = union_by_name(
            self._exchange(length, wave, routes) for length, wave in waves
        )
        self.types = (
            self._answers.where("length = 1").agg(F.sum("types")).first()[0] or 0
        )

    def map_all(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block, using the combined counts of kept and deleted texts."""
        responses = self._answers.drop("marked_counts")
        return self._map(
            self._blocks,
            responses,
            self._sizes[KEPT] + self._sizes[DELETED],
            func,
            schema,
        )

    def map_deleted(
        self, order: int, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the deleted blocks, using the counts of kept texts only, up to n-gram length ``order``."""
        responses = self._answers.where(self._is_deleted & (col("length") <= order))
        return self._map(
            self._blocks.where(col("role") == DELETED),
            responses,
            self._sizes[KEPT],
            func,
            schema,
        )

    def _exchange(self, length: int, wave: int, routes: Routes) -> DataFrame:
        requests = self._blocks.mapInArrow(
            partial(_build_count_requests, length=length, wave=wave, routes=routes),
            REQUEST_SCHEMA,
        )
        responses = exchange_totals(requests, routes).withColumnRenamed(
            "sender", "block"
        )
        pruned = responses.withColumn(
            "marked_counts", when(self._is_deleted, col("marked_counts"))
        )
        return store(pruned, "counts").withColumns(
            {"length": lit(length), "wave": lit(wave)}
        )

    def _map(
        self,
        blocks: DataFrame,
        responses: DataFrame,
        size: np.ndarray,
        func: Callable,
        schema: str,
    ):
        n_partitions = num_shuffle_partitions(blocks.sparkSession)
        cogrouped = group_round_robin(blocks, "block", n_partitions).cogroup(
            group_round_robin(responses, "block", n_partitions)
        )
        return cogrouped.applyInArrow(
            lambda block, block_responses: func(
                _build_counted_block(block, block_responses, *size)
            ),
            schema,
        )


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch_index, batch in enumerate(rebatch_by_text_size(batches, block_bytes)):
        for role in batch["role"].unique():
            texts = batch.filter(pc.equal(batch["role"], role))
            words, lengths = hash_words(texts["text"])
            codes, vocabulary = pd.factorize(words)
            yield pa.record_batch(
                {
                    "part": [TaskContext.get().partitionId()],
                    "run": [batch_index],
                    "role": pa.array([role], pa.int32()),
                    "texts": [len(texts)],
                    "tokens": [len(words) + len(texts)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(texts)], texts["doc_id"]
                    ),
                    "lengths": [compress_ints(lengths)],
                    "words": [vocabulary.tobytes()],
                    "codes": [compress_ints(codes.astype(np.uint32))],
                }
            )


def _decode_words(
    blocks: pa.RecordBatch | pa.Table, row: int
) -> tuple[np.ndarray, np.ndarray]:
    vocabulary = np.frombuffer(blocks["words"][row].as_py(), np.uint64)
    return vocabulary[
        decompress_ints(blocks["codes"][row], np.uint32)
    ], decompress_ints(blocks["lengths"][row], np.int64)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], length: int, wave: int, routes: Routes
) -> Iterator[pa.RecordBatch]:
    for blocks in batches:
        for row, (block_id, role) in enumerate(
            zip(blocks["block"].to_pylist(), blocks["role"].to_pylist())
        ):
            keys, positions = ngram_keys(*_decode_words(blocks, row), length)
            grams = keys[-1][positions]
            distinct_keys, counts = np.unique(
                grams[grams >> (64 - _WAVE_BITS) == wave] << _WAVE_BITS,
                return_counts=True,
            )
            yield routes.parcels(
                block_id,
                distinct_keys,
                [counts * (role != UNSEEN), counts * (role == DELETED)],
            )


def _build_counted_block(
    block: pa.Table, responses: pa.Table, texts: int, tokens: int
) -> CountedBlock:
    """Attach corpus counts to a block, subtracting the counts from deleted texts if the responses include them."""
    words, lengths = _decode_words(block, 0)
    keys, positions = ngram_keys(words, lengths, pc.max(responses["length"]).as_py())
    responses = responses.sort_by([("wave", "ascending"), ("node", "ascending")])
    counts = []
    context_counts = [np.full(len(positions), tokens)]
    for length, grams in enumerate(keys, 1):
        totals = responses.filter(pc.equal(responses["length"], length))
        key_counts = unpack_counts(totals["counts"])
        if "marked_counts" in totals.column_names:
            key_counts -= unpack_counts(totals["marked_counts"])
        counts.append(key_counts[np.unique(grams[positions], return_inverse=True)[1]])
    for lower_order_counts in counts[:-1]:
        context_counts.append(np.roll(lower_order_counts, 1))
        context_counts[-1][start_offsets(lengths + 1)] = texts
    return CountedBlock(
        block["role"][0].as_py(),
        block["doc_ids"][0].values,
        lengths + 1,
        counts,
        context_counts,
    )
