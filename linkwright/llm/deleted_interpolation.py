"""Document scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order's maximum-likelihood estimate is interpolated with the next lower-order model, down to a uniform
distribution over the known tokens plus one unknown token. Interpolation weights depend on the context
count. They are fitted by expectation-maximisation on a subset of the training texts whose counts are
excluded (deleted) during fitting; the final model counts all training texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from linkwright.functions.ids import hash_bucket
from linkwright.llm.corpus_counts import (
    BLOCK_BYTES,
    DELETED,
    KEPT,
    TOKENS_PER_SHARD,
    UNSEEN,
    CorpusCounts,
    CountedBlock,
)
from linkwright.llm.count_exchange import MAX_FAN_OUT
from linkwright.session import eager_shuffle_cleanup

# Contexts are bucketed by the bit length of their count; bucket 0 holds unseen contexts.
BUCKETS = 65

SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

# Likelihood ratios are grouped into bins about 1% wide, which bounds the data collected to the driver for fitting.
_CELLS_PER_NAT = 100
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Interpolation:
    """Model settings. Weights are fitted on ``deleted_percent`` of the training ids; sizes only affect partitioning."""

    order: int = 3
    deleted_percent: int = 10
    block_bytes: int = BLOCK_BYTES
    tokens_per_shard: int = TOKENS_PER_SHARD
    max_fan_out: int = MAX_FAN_OUT


def score_documents(
    documents: DataFrame, held_out: Column, settings: Interpolation = Interpolation()
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, and score all documents.

    Tokens are the words, split on ASCII whitespace with A to Z lower-cased, plus one end token. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 unigram probability with add-0.5 smoothing) and ``score`` (log10 probability under
    the full model). Held-out texts do not affect the model. A null or empty text has only the end token; with
    no training text, every token is unknown and scores 0. Texts are not truncated, duplicate rows are each
    counted and scored, null ids are kept, other columns are ignored, and empty input returns no rows.
    """
    is_deleted = hash_bucket(100, lit("deleted"), "doc_id") < settings.deleted_percent
    role = when(held_out, UNSEEN).when(is_deleted, DELETED).otherwise(KEPT)
    texts = documents.select(col("doc_id").cast("long"), "text", role.alias("role"))
    corpus = CorpusCounts(
        texts,
        settings.order,
        settings.block_bytes,
        settings.tokens_per_shard,
        settings.max_fan_out,
    )
    with eager_shuffle_cleanup(documents.sparkSession):
        weights = fit_weights(corpus, settings.order)
    train_tokens = corpus.tokens
    vocab_size = corpus.types

    def score_block(block: CountedBlock) -> pa.Table:
        unigram_counts = block.counts[0]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": np.full(len(block.doc_ids), block.role == UNSEEN),
                "n_tokens": block.n_tokens,
                "n_known": block.sum_by_text((unigram_counts > 0).astype(np.int64)),
                "train_tokens": np.full(len(block.doc_ids), train_tokens),
                "base_score": block.sum_by_text(
                    np.log10(
                        (unigram_counts + 0.5) / (train_tokens + 0.5 * (vocab_size + 1))
                    )
                ),
                "score": block.sum_by_text(
                    np.log10(_interpolate_probabilities(block, weights, vocab_size))
                ),
            }
        )

    return corpus.map_all(score_block, SCORE_SCHEMA)


def fit_weights(corpus: CorpusCounts, order: int) -> list[np.ndarray]:
    """Fit the per-bucket interpolation weights for each n-gram order, lowest order first."""
    weights: list[np.ndarray] = []
    while len(weights) < order:
        weights.append(fit_em_weights(*_collect_em_statistics(corpus, tuple(weights))))
    return weights


def fit_em_weights(
    bucket: np.ndarray, token_counts: np.ndarray, ratio: np.ndarray
) -> np.ndarray:
    """Fit per-bucket weights by EM, given the ``ratio`` of each token group's estimate to its lower-order probability.

    One pseudo-count per mixture component keeps weights strictly between 0 and 1, and at 0.5 where there is no data.
    """
    weights = np.full(BUCKETS, 0.5)
    totals = np.bincount(bucket, token_counts, BUCKETS) + 2
    for _ in range(_MAX_ITERATIONS):
        weighted_ratio = weights[bucket] * ratio
        expected_counts = np.bincount(
            bucket,
            token_counts * weighted_ratio / (weighted_ratio + 1 - weights[bucket]),
            BUCKETS,
        )
        prev_weights = weights
        weights = (expected_counts + 1) / totals
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    weights[0] = 0
    return weights


def _mle_estimates(
    block: CountedBlock, context_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's maximum-likelihood estimate and context bucket, given ``context_length`` preceding tokens."""
    context_counts = block.contexts[context_length].astype(np.float64)
    return (
        block.counts[context_length] / np.maximum(context_counts, 1),
        np.frexp(context_counts)[1],
    )


def _interpolate_probabilities(
    block: CountedBlock, weights: Sequence[np.ndarray], vocab_size: int
) -> np.ndarray:
    probabilities = np.full(len(block.counts[0]), 1 / (vocab_size + 1))
    for context_length, bucket_weights in enumerate(weights):
        estimate, bucket = _mle_estimates(block, context_length)
        probabilities += bucket_weights[bucket] * (estimate - probabilities)
    return probabilities


def _collect_em_statistics(
    corpus: CorpusCounts, weights: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Collect the bucket, token count and mean ratio of each bin of deleted tokens, for the lowest unfitted order."""
    vocab_size = corpus.types

    def bin_ratios(block: CountedBlock) -> pa.Table:
        estimate, bucket = _mle_estimates(block, len(weights))
        ratio = estimate / _interpolate_probabilities(block, weights, vocab_size)
        bin_index = np.rint(_CELLS_PER_NAT * np.log(ratio + 1e-9)).astype(np.int32)
        grouped = pa.table(
            {"bucket": bucket, "cell": bin_index, "ratio": ratio}
        ).group_by(["bucket", "cell"], False)
        return grouped.aggregate([("ratio", "count"), ("ratio", "sum")])

    schema = "bucket int, cell int, ratio_count long, ratio_sum double"
    bin_stats = (
        corpus.map_deleted(len(weights) + 1, bin_ratios, schema)
        .groupBy("bucket", "cell")
        .agg(
            F.sum("ratio_count").alias("tokens"),
            (F.sum("ratio_sum") / F.sum("ratio_count")).alias("ratio"),
        )
        .toArrow()
    )
    return [bin_stats[name].to_numpy() for name in ("bucket", "tokens", "ratio")]
