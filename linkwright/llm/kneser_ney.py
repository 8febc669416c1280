"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), stored as a table.

The model is stored in additive form. Each n-gram has one weight: its log probability gain over backing off,
plus its log backoff weight as a context. A text's log probability is then the sum of the weights
of all its n-grams, so scoring is a join with the model's shards and a sum per document.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    isnull,
    least,
    lit,
    log,
    nvl,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from linkwright.kernels.arrays import start_offsets
from linkwright.llm.buffers import compress_ints, decompress_ints
from linkwright.llm.expressions import text_or_empty, word_count
from linkwright.llm.key_filter import KeyFilter
from linkwright.llm.ngrams import ngram_keys, shard_for_key, shard_bounds
from linkwright.llm.tables import store
from linkwright.llm.words import hash_words, rebatch_by_text_size
from linkwright.session import (
    group_round_robin,
    join_summary,
    eager_shuffle_cleanup,
    num_shuffle_partitions,
    union_by_name,
)
from linkwright.sources.scratch import create_scratch_folder, scratch_scope

# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_ROW_KEY_TYPE = "struct<doc_id: long, digest: long>"
_LOOKUP_SCHEMA = (
    f"tile int, origins array<{_ROW_KEY_TYPE}>, keys binary, uses binary, users binary"
)


@dataclass(frozen=True)
class KneserNeyModel:
    """A trained model, in natural logs. ``weights`` has ``key`` and ``weight``; ``log_unknown`` is added per token."""

    order: int
    weights: DataFrame
    log_unknown: float


@dataclass(frozen=True)
class Sharding:
    """Partitioning settings for scoring. A task joins one shard of the model with one slice of the corpus.

    N-grams are deduplicated per block before the shuffle, so larger blocks send fewer keys to the shards overall.
    """

    keys_per_shard: int = 500_000
    tokens_per_task: int = 10_000_000
    block_bytes: int = 16_000_000


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts of 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def train_kneser_ney(train_df: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit the model to the ``text`` column of ``train_df``.

    Tokens are the words, split on ASCII whitespace with A to Z lowercased, plus one end marker; n-grams are
    identified by 64-bit hashes. With no training text, every token is the unknown token, with probability 1.
    """
    spark = train_df.sparkSession
    folder = create_scratch_folder(spark, "kneser-ney")
    with scratch_scope(), eager_shuffle_cleanup(spark):
        unigrams, *higher_orders = _adjusted_counts(train_df, order)
        total, total_discount, vocab_size = unigrams.agg(
            F.sum("count"), F.sum("discount"), count("*")
        ).first()
        unknown_prob = total_discount / total / (vocab_size + 1) if vocab_size else 1.0
        probs = _interpolate(
            unigrams.withColumns(
                {"total": lit(total), "backed_off": lit(unknown_prob)}
            ),
            1,
        )
        terms = [probs.select("key", "weight")]
        for length, ngrams in enumerate(higher_orders, 2):
            context, suffix = f"context_{length}", f"gram_{length - 1}"
            agg_exprs = F.sum("count").alias("total"), (
                F.sum("discount") / F.sum("count")
            ).alias("spare")
            contexts = ngrams.groupBy(context).agg(*agg_exprs)
            ngrams = join_summary(ngrams, contexts, context).join(
                probs.withColumnRenamed("key", suffix), suffix
            )
            probs = _interpolate(
                ngrams.withColumn("backed_off", col("spare") * col("probability")),
                length,
            )
            probs = store(probs, "probabilities") if length < order else probs
            terms += [
                probs.select("key", "weight"),
                contexts.select(context, log("spare")).toDF("key", "weight"),
            ]
        weights = (
            union_by_name(terms)
            .groupBy("key")
            .agg(F.sum("weight").cast("float").alias("weight"))
        )
        weights.write.mode("append").parquet(folder)
    return KneserNeyModel(
        order, spark.read.schema(weights.schema).parquet(folder), math.log(unknown_prob)
    )


def compute_perplexities(
    documents: DataFrame, model: KneserNeyModel, sharding: Sharding = Sharding()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``lang``, ``n_tokens`` and the ``perplexity`` of its full text.

    A null or empty text is scored as just the end marker. Null ids and duplicate rows are preserved, and other
    columns are ignored.
    """
    row_key = (
        struct("doc_id", xxhash64("lang", isnull("lang"), "text"))
        .cast(_ROW_KEY_TYPE)
        .alias("origin")
    )
    lengths = documents.groupBy(
        row_key, "lang", (word_count(text_or_empty()) + 1).alias("n_tokens")
    )
    lengths = store(lengths.agg(count("*").alias("repeats")), "lengths")
    num_tokens = lengths.agg(F.sum(col("n_tokens") * col("repeats"))).first()[0] or 0
    sums = _sum_weights(documents.select(row_key, "text"), num_tokens, model, sharding)
    mean_weight = nvl("weight", lit(0.0)) / col("repeats") / col("n_tokens")
    scored = lengths.join(sums, "origin", "left").withColumn(
        "perplexity", exp(-model.log_unknown - mean_weight)
    )
    exploded = scored.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.select("origin.doc_id", "lang", "n_tokens", "perplexity")


def _key_columns(order: int) -> list[str]:
    return [f"gram_{length}" for length in range(1, order + 1)] + [
        f"context_{n}" for n in range(2, order + 1)
    ]


def _adjusted_counts(train_df: DataFrame, order: int) -> list[DataFrame]:
    """Return one DataFrame of n-grams per order, lowest first, with ``count`` and ``discount``.

    The highest order uses raw counts; lower orders use continuation counts (the number of distinct preceding tokens).
    """

    def emit_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            keys, positions = ngram_keys(*hash_words(batch["text"]), order)
            columns = [ngrams[positions] for ngrams in keys] + [
                ngrams[positions - 1] for ngrams in keys[:-1]
            ]
            yield pa.record_batch(
                [column.view(np.int64) for column in columns], _key_columns(order)
            )

    ngrams = train_df.select("text").mapInArrow(
        emit_ngrams, ", ".join(f"{name} long" for name in _key_columns(order))
    )
    levels = []
    for length in range(order, 0, -1):
        ngrams = store(ngrams.groupBy(_key_columns(length)).count(), "ngrams")
        discount_values = discounts(
            *ngrams.agg(*(count_if(col("count") == n) for n in (1, 2, 3, 4))).first()
        )
        levels.insert(
            0,
            ngrams.withColumn(
                "discount", lit(list(discount_values))[least("count", lit(3)) - 1]
            ),
        )
    return levels


def _interpolate(ngrams: DataFrame, length: int) -> DataFrame:
    probability = (col("count") - col("discount")) / col("total") + col("backed_off")
    log_ratio = log(probability / col("backed_off"))
    return ngrams.select(f"gram_{length}", probability, log_ratio).toDF(
        "key", "probability", "weight"
    )


def _sum_weights(
    texts: DataFrame, num_tokens: int, model: KneserNeyModel, sharding: Sharding
) -> DataFrame:
    """Join the texts' n-grams to the model and sum their weights. Shards are replicated per slice to avoid key skew."""
    spark = texts.sparkSession
    num_keys = model.weights.count()
    shards = max(-(-num_keys // sharding.keys_per_shard), 1)
    slices = max(-(-num_tokens // (shards * sharding.tokens_per_task)), 1)
    with eager_shuffle_cleanup(spark):
        known = spark.sparkContext.broadcast(
            KeyFilter.of(model.weights.select("key"), num_keys).words
        )
    lookup_fn = partial(
        _build_lookups,
        order=model.order,
        known=known,
        shards=shards,
        block_bytes=sharding.block_bytes,
    )
    lookups = texts.withColumn("slice", spark_partition_id() % slices).mapInArrow(
        lookup_fn, _LOOKUP_SCHEMA
    )
    tile = explode(
        sequence(
            shard_for_key(col("key"), shards), lit(shards * slices - 1), lit(shards)
        )
    )
    num_tasks = min(shards * slices, num_shuffle_partitions(spark))
    tiles = group_round_robin(lookups, "tile", num_tasks).cogroup(
        group_round_robin(model.weights.withColumn("tile", tile), "tile", num_tasks)
    )
    partial_sums = tiles.applyInArrow(
        _join_shard, f"origin {_ROW_KEY_TYPE}, weight double"
    )
    return partial_sums.groupBy("origin").agg(F.sum("weight").alias("weight"))


def _build_lookups(
    batches: Iterator[pa.RecordBatch],
    order: int,
    known: Broadcast,
    shards: int,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block and shard. Occurrences are merged per shard to avoid copying a whole block's at once."""
    for block in rebatch_by_text_size(batches, block_bytes):
        by_shard, row_offset = defaultdict(list), 0
        for batch in rebatch_by_text_size([block]):
            keys, doc_indices = _find_occurrences(
                batch["text"], row_offset, order, KeyFilter(known.value)
            )
            shard_ids, bounds = shard_bounds(keys, shards)
            for shard, (start, end) in zip(shard_ids.tolist(), pairwise(bounds)):
                by_shard[shard].append((keys[start:end], doc_indices[start:end]))
            row_offset += len(batch)
        for shard, chunks in by_shard.items():
            yield _build_lookup_row(
                block["slice"][0].as_py() * shards + shard,
                block["origin"],
                *_merge_occurrences(chunks),
            )


def _find_occurrences(
    texts: pa.Array, row_offset: int, order: int, known: KeyFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and document index of each n-gram occurrence that may be in the model, sorted by both."""
    words, counts = hash_words(texts)
    keys, positions = ngram_keys(words, counts, order)
    doc_indices = np.repeat(
        np.arange(row_offset, row_offset + len(texts), dtype=np.int32), counts + order
    )
    # Start markers are not tokens, but they are needed as the context of the first token.
    with_starts = np.insert(
        positions, start_offsets(counts + 1), positions[start_offsets(counts + 1)] - 1
    )
    chunks = []
    for ngrams, indices in zip(keys, [with_starts] * (order - 1) + [positions]):
        indices = indices[known.may_hold(ngrams[indices])]
        chunks.append((ngrams[indices], doc_indices[indices]))
    return _merge_occurrences(chunks)


def _merge_occurrences(
    chunks: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, doc_indices = map(np.concatenate, zip(*chunks))
    sort_order = np.argsort(keys, kind="stable")
    return keys[sort_order], doc_indices[sort_order]


def _build_lookup_row(
    tile: int, row_keys: pa.Array, keys: np.ndarray, doc_indices: np.ndarray
) -> pa.RecordBatch:
    """Pack distinct keys, their counts and document indices. Keys and indices are delta-encoded to compress well."""
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    present = np.bincount(doc_indices, minlength=len(row_keys)) > 0
    dense_indices = (np.cumsum(present) - 1)[doc_indices]
    return pa.record_batch(
        {
            "tile": pa.array([tile], pa.int32()),
            "origins": pa.ListArray.from_arrays(
                [0, present.sum()], row_keys.filter(present)
            ),
            "keys": [compress_ints(np.diff(keys[run_starts], prepend=np.uint64(0)))],
            "uses": [
                compress_ints(np.diff(run_starts, append=len(keys)).astype(np.uint32))
            ],
            "users": [
                compress_ints(
                    (np.diff(dense_indices, prepend=0) % present.sum()).astype(
                        np.uint32
                    )
                )
            ],
        }
    )


def _join_shard(look_ups: pa.Table, shard: pa.Table) -> pa.Table:
    # Append a zero-weight sentinel that sorts last, so lookups of missing keys stay in bounds.
    keys = np.append(shard["key"].to_numpy(), -1).view(np.uint64)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    weights = np.append(shard["weight"].to_numpy(), 0.0)[sort_order]
    sums = [np.empty(0)]
    for row_keys, probe_keys, counts, doc_deltas in zip(
        *look_ups.select(["origins", "keys", "uses", "users"]).columns
    ):
        probe_keys = np.cumsum(decompress_ints(probe_keys, np.uint64))
        idx = np.searchsorted(keys, probe_keys)
        doc_indices = np.cumsum(
            decompress_ints(doc_deltas, np.uint32), dtype=np.int64
        ) % len(row_keys)
        sums.append(
            np.bincount(
                doc_indices,
                np.repeat(
                    weights[idx] * (keys[idx] == probe_keys),
                    decompress_ints(counts, np.uint32),
                ),
            )
        )
    return pa.table(
        {
            "origin": look_ups["origins"].combine_chunks().flatten(),
            "weight": np.concatenate(sums),
        }
    )
