"""Compute name embeddings from a table of trigram weights (``gram, weights``) and fine-tune those weights."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    explode,
    expr,
    lit,
    lower,
    sqrt,
    xxhash64,
)

from linkwright.defaults import MASTER_SOURCE, PAIR_KEYS
from linkwright.functions.ids import hash_bucket
from linkwright.functions.similarity import dot_product
from linkwright.functions.text import character_ngrams, pad_text
from linkwright.kernels.arrays import to_lists, to_matrix
from linkwright.kernels.trigrams import (
    contrastive_gradient,
    lookup_trigrams,
    sum_rows,
    trigram_codes,
    normalize_rows,
)
from linkwright.operators.fingerprints import table_fingerprint
from linkwright.operators.normalize import attach_records
from linkwright.operators.pair_bundles import compute_in_bundles
from linkwright.operators.record_tiles import attach_in_tiles
from linkwright.session import group_round_robin, num_shuffle_partitions
from linkwright.sources.scratch import materialize

# Maximum vocabulary size of an encoder that is broadcast to the executors.
MAX_BROADCAST_GRAMS = 250_000

# Minimum size of the noisy embeddings at which pairs are shuffled in bundles and scored in vectorized batches.
LEAST_BUNDLED_BYTES = 64 << 20

_RECORD_KEY = ["source", "entity_id"]


def encoder_text(name: str) -> Column:
    """Lowercase and pad a raw name for the encoder, treating null as empty."""
    return pad_text(lower(coalesce(name, lit(""))))


def _collect_if_small(grams: DataFrame, max_grams: int) -> pa.Table | None:
    """Collect the encoder to the driver, or return ``None`` if it has more than ``max_grams`` trigrams."""
    table = grams.filter("length(gram) = 3").limit(max_grams + 1).toArrow()
    if not len(table):
        raise ValueError("the encoder has no grams")
    return table.sort_by("gram") if len(table) <= max_grams else None


def _broadcast_encoder(grams: pa.Table, spark: SparkSession) -> Broadcast:
    return spark.sparkContext.broadcast(
        (trigram_codes(grams["gram"])[0], to_matrix(grams["weights"]))
    )


def _encode(
    texts: pa.Array, vocabulary: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, gram_indices = lookup_trigrams(texts, vocabulary)
    vectors, _ = normalize_rows(
        sum_rows(text_indices, weights, gram_indices, len(texts))
    )
    return vectors, np.bincount(text_indices, minlength=len(texts)).astype(np.int32)


def _embed_by_join(records: DataFrame, grams: DataFrame) -> DataFrame:
    embedding_dim = len(grams.first()["weights"])
    weight_sums = (
        records.select(
            *_RECORD_KEY,
            explode(character_ngrams(encoder_text("business_name"), 3)).alias("gram"),
        )
        .join(grams, "gram")
        .groupBy(_RECORD_KEY)
        .agg(
            expr(
                f"array({', '.join(f'sum(weights[{i}])' for i in range(embedding_dim))}) AS sums"
            ),
            count("*").alias("found"),
        )
        .withColumn("length", sqrt(dot_product("sums", "sums")))
    )
    return records.join(weight_sums, _RECORD_KEY, "left").select(
        *records.columns,
        expr(
            f"if(length > 0, transform(sums, part -> part / length), array_repeat(0D, {embedding_dim})) AS embedding"
        ),
        expr("int(nvl(found, 0)) AS known_grams"),
    )


def embed_names(
    records: DataFrame, grams: DataFrame, max_broadcast_grams: int = MAX_BROADCAST_GRAMS
) -> DataFrame:
    """Add ``embedding`` and ``known_grams`` to distinct records.

    The embedding is the L2-normalised sum of the raw name's trigram weights, or the zero vector if no
    trigram is in the vocabulary. Falls back to a join if the encoder is too large to broadcast.
    """
    table = _collect_if_small(grams, max_broadcast_grams)
    if table is None:
        return _embed_by_join(records, grams)
    encoder = _broadcast_encoder(table, records.sparkSession)

    @arrow_udf("embedding array<double>, known_grams int")
    def encode(texts: pa.Array) -> pa.Array:
        vectors, gram_counts = _encode(texts, *encoder.value)
        return pa.StructArray.from_arrays(
            [to_lists(vectors.ravel(), vectors.shape[1]), gram_counts],
            ["embedding", "known_grams"],
        )

    return records.withColumn("_encoded", encode(encoder_text("business_name"))).select(
        *records.columns, "_encoded.*"
    )


class NameEncoder:
    """Callable that applies ``embed_names`` with a fixed weight table."""

    def __init__(self, grams: DataFrame):
        self.grams = grams

    def __call__(self, records: DataFrame) -> DataFrame:
        return embed_names(records, self.grams)

    @cached_property
    def fingerprint(self) -> str:
        return table_fingerprint(self.grams.select("gram", "weights"))

    @cached_property
    def in_tasks(self) -> Callable[[pa.Array], np.ndarray]:
        """A function that embeds ``encoder_text`` values on executors using broadcast weights."""
        table = _collect_if_small(self.grams, MAX_BROADCAST_GRAMS)
        if table is None:
            raise ValueError(
                f"an encoder of more than {MAX_BROADCAST_GRAMS} grams is too large to send to every task"
            )
        encoder = _broadcast_encoder(table, self.grams.sparkSession)
        return lambda texts: _encode(texts, *encoder.value)[0]


def _dot_products(
    pairs: pa.Table, left: pa.Table, right: pa.Table
) -> dict[str, pa.Array]:
    """Compute row-wise dot products, summing in the same order as ``dot_product`` so both give identical scores."""
    terms = to_matrix(left["embedding"]) * to_matrix(right["embedding"])
    return {"embed_score": pa.array(0.0 + np.cumsum(terms, axis=1, out=terms)[:, -1])}


def with_embedding_score(pairs: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Add ``embed_score``, the dot product of each pair's two name embeddings."""
    score = dot_product("left_embedding", "right_embedding").alias("embed_score")
    size_exprs = (
        f"sum(if(source {op} {MASTER_SOURCE}, 100 + 8 * size(embedding), 0))"
        for op in ("=", "!=")
    )
    is_dense_matrix = (
        "min(size(embedding)) > 0 AND min(size(embedding)) = max(size(embedding)) "
        "AND every(nvl(size(array_compact(embedding)) = size(embedding), false))"
    )
    *sizes, is_dense_matrix = (
        value or 0
        for value in embeddings.selectExpr(*size_exprs, is_dense_matrix).first()
    )
    scored_by_row = attach_in_tiles(pairs, embeddings, ["embedding"], sizes[1]).select(
        *pairs.columns, score
    )
    if (
        sizes[1] < LEAST_BUNDLED_BYTES
        or not is_dense_matrix
        or dict(embeddings.dtypes)["embedding"] != "array<double>"
    ):
        return scored_by_row
    # Unlike strings, embeddings take as much memory in columnar format as in row format.
    keyed_embeddings, sizes = embeddings.select(*_RECORD_KEY, "embedding"), [
        2 * size for size in sizes
    ]
    return compute_in_bundles(
        pairs, keyed_embeddings, sizes, _dot_products, scored_by_row.schema.toNullable()
    )


@dataclass(frozen=True)
class EncoderTrainingConfig:
    """Settings for ``fine_tune_encoder``. Each group of about ``pairs_per_group`` true pairs trains independently."""

    epochs: int = 8
    pairs_per_group: int = 4096
    batch_size: int = 512
    step_size: float = 0.05
    temperature: float = 0.1


def _mean_updates(
    examples: DataFrame, encoder: Broadcast, settings: EncoderTrainingConfig, epoch: int
) -> pa.Table:
    """Run one epoch of AdaGrad on each group of examples and average the weight updates per trigram."""

    def train_group(group: pa.Table) -> pa.Table:
        vocabulary, initial_weights = encoder.value
        weights = initial_weights.copy()
        grad_sq_sum = np.zeros((len(initial_weights), 1))
        for batch in (
            group.sort_by("draw").combine_chunks().to_batches(settings.batch_size)
        ):
            gradient = contrastive_gradient(
                batch, vocabulary, weights, settings.temperature
            )
            grad_sq_sum += np.square(gradient).mean(axis=1, keepdims=True)
            weights -= settings.step_size * gradient / np.sqrt(grad_sq_sum + 0.01)
        updated_rows = np.flatnonzero(grad_sq_sum)
        return pa.table(
            {
                "place": updated_rows,
                "update": to_lists(
                    (weights - initial_weights)[updated_rows].ravel(),
                    initial_weights.shape[1],
                ),
            }
        )

    mean_exprs = ", ".join(
        f"avg(update[{i}])" for i in range(encoder.value[1].shape[1])
    )
    with_sort_key = examples.withColumn(
        "draw", xxhash64("master_text", "noisy_text", lit(epoch))
    )
    return (
        group_round_robin(
            with_sort_key, "group", num_shuffle_partitions(examples.sparkSession)
        )
        .applyInArrow(train_group, "place bigint, update array<double>")
        .groupBy("place")
        .agg(expr(f"array({mean_exprs}) AS update"))
        .toArrow()
    )


def fine_tune_encoder(
    grams: DataFrame,
    true_pairs: DataFrame,
    records: DataFrame,
    settings: EncoderTrainingConfig = EncoderTrainingConfig(),
) -> DataFrame:
    """Fine-tune the trigram weights so each noisy name embeds closer to its master name and further from others.

    Uses contrastive learning with iterative parameter mixing: every epoch reads all true pairs, and only
    the weight table, whose size does not depend on the data, is collected between epochs. Pairs are
    grouped by a hash of their ids, so the weights do not depend on the session's partitioning.
    """
    table = _collect_if_small(grams, MAX_BROADCAST_GRAMS)
    if table is None:
        raise ValueError(
            f"an encoder of more than {MAX_BROADCAST_GRAMS} grams is too large to adapt"
        )
    with_names = attach_records(true_pairs.drop("source"), records, ["business_name"])
    examples = with_names.select(
        *PAIR_KEYS,
        encoder_text("left_business_name").alias("master_text"),
        encoder_text("right_business_name").alias("noisy_text"),
    )
    examples = materialize(examples, "name-pairs")
    num_groups = max(-(-examples.count() // settings.pairs_per_group), 1)
    examples = examples.withColumn("group", hash_bucket(num_groups, *PAIR_KEYS)).drop(
        *PAIR_KEYS
    )
    vocabulary = trigram_codes(table["gram"])[0]
    weights = to_matrix(table["weights"])
    for epoch in range(settings.epochs):
        encoder = grams.sparkSession.sparkContext.broadcast((vocabulary, weights))
        updates = _mean_updates(examples, encoder, settings, epoch)
        encoder.destroy()
        if not len(updates):
            break
        weights[updates["place"].to_numpy()] += to_matrix(updates["update"])
    tuned_weights = to_lists(weights.astype(np.float32).ravel(), weights.shape[1])
    return grams.sparkSession.createDataFrame(
        pa.table({"gram": table["gram"], "weights": tuned_weights})
    )
