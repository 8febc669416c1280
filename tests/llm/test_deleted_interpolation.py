"""Test deleted-interpolation language model scores against an in-memory reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from linkwright.functions.ids import hash_bucket
from linkwright.llm.deleted_interpolation import (
    Interpolation,
    fit_em_weights,
    score_documents,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_kneser_ney import extract_ngrams

# Repeat sentences in different orders so that higher-order n-grams are informative.
TEXTS = [
    " ".join(generate_text((n * step + step) % 53, 9) for step in range(1, 9))
    + f" own{n}"
    for n in range(150)
]
ROWS = [
    *enumerate([*TEXTS, *EDGE_CASE_TEXTS, f"{TEXTS[0]} " * 300]),
    (2, TEXTS[2]),
    (None, TEXTS[3]),
]


def is_held_out():
    return col("doc_id") % 5 == 1


class ReferenceNgramCounts:
    def __init__(self, texts, order):
        ngrams = [
            ngram[start:]
            for text in texts
            for ngram in extract_ngrams(text, order)
            for start in range(order)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)

    def estimate(self, ngram):
        return (
            self.grams[ngram] / max(self.contexts[ngram[:-1]], 1),
            self.contexts[ngram[:-1]].bit_length(),
        )

    def probability(self, ngram, weights, vocab_size):
        interpolated = 1 / (vocab_size + 1)
        for length, bucket_weights in enumerate(weights, 1):
            estimate, bucket = self.estimate(ngram[-length:])
            weight = bucket_weights.get(bucket, 0.5) if bucket else 0
            interpolated = weight * estimate + (1 - weight) * interpolated
        return interpolated


def grid_search_weights(counts, ngrams, vocab_size):
    """Grid-search the maximum a posteriori interpolation weights on ``ngrams`` from the deleted split."""
    weights = []
    grid = np.linspace(0, 1, 5001)[1:-1, None]
    for length in range(1, len(ngrams[0]) + 1):
        stats = [
            (
                *counts.estimate(ngram[-length:]),
                counts.probability(ngram, weights, vocab_size),
            )
            for ngram in ngrams
        ]
        mle, buckets, lower_order = np.transpose(stats)
        log_probs, log_prior = (
            np.log(grid * mle + (1 - grid) * lower_order),
            np.log(grid * (1 - grid))[:, 0],
        )
        weights.append(
            {
                b: grid[
                    (log_probs[:, buckets == b].sum(axis=1) + log_prior).argmax(), 0
                ]
                for b in set(buckets)
            }
        )
    return weights


@pytest.mark.parametrize(
    "settings",
    [Interpolation(), Interpolation(2, 20, block_bytes=4000, tokens_per_shard=3000)],
)
def test_scores_match_reference_model(spark, settings):
    docs_df = with_conflicting_columns(make_documents(spark, ROWS))
    split_buckets = dict(
        collect_rows(
            docs_df.select("doc_id", hash_bucket(100, lit("deleted"), "doc_id"))
        )
    )
    train_rows = [
        (text, split_buckets[n] < settings.deleted_percent)
        for n, text in ROWS
        if n is None or n % 5 != 1
    ]
    counts = ReferenceNgramCounts([text for text, _ in train_rows], settings.order)
    num_tokens = counts.contexts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts.grams)
    weights = grid_search_weights(
        ReferenceNgramCounts(
            [text for text, is_deleted in train_rows if not is_deleted], settings.order
        ),
        [
            ngram
            for text, is_deleted in train_rows
            if is_deleted
            for ngram in extract_ngrams(text, settings.order)
        ],
        vocab_size,
    )
    expected, expected_scores = [], {}
    for n, text in ROWS:
        ngrams = extract_ngrams(text, settings.order)
        unigram_counts = [counts.grams[ngram[-1:]] for ngram in ngrams]
        baseline = sum(
            math.log10((count + 0.5) / (num_tokens + 0.5 * (vocab_size + 1)))
            for count in unigram_counts
        )
        expected.append(
            (
                n,
                n is not None and n % 5 == 1,
                len(ngrams),
                sum(map(bool, unigram_counts)),
                num_tokens,
                baseline,
            )
        )
        expected_scores[n] = sum(
            math.log10(counts.probability(ngram, weights, vocab_size))
            for ngram in ngrams
        )

    actual = collect_rows(score_documents(docs_df, is_held_out(), settings))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert {row[0]: row[-1] for row in actual} == pytest.approx(
        expected_scores, rel=5e-3
    )
    assert sum(row[-1] for row in actual if row[1]) > 0.7 * sum(
        row[-2] for row in actual if row[1]
    )


def test_scores_are_independent_of_hop_count(spark):
    df = make_documents(spark, ROWS)
    low_fan_out = Interpolation(
        2, block_bytes=9000, tokens_per_shard=6000, max_fan_out=2
    )
    expected_df = score_documents(df, is_held_out(), Interpolation(2))
    assert_same_rows(
        score_documents(df.repartition(4), is_held_out(), low_fan_out), expected_df
    )


def test_expectation_maximisation_recovers_true_mixture_weight():
    mle = np.array([0.7, 0.3, 0.0])
    lower_order = np.array([0.2, 0.3, 0.5])
    weights = fit_em_weights(
        np.full(3, 4), 1e6 * (0.35 * mle + 0.65 * lower_order), mle / lower_order
    )
    assert weights[[0, 1, 4]] == pytest.approx([0, 0.5, 0.35], abs=1e-4)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_df = score_documents(
        make_documents(spark, [(1, "a b"), (6, None)]),
        is_held_out(),
        Interpolation(order=2),
    )
    assert_same_rows(
        scored_df, [(1, True, 3, 0, 0, 0.0, 0.0), (6, True, 1, 0, 0, 0.0, 0.0)]
    )


def test_empty_input_returns_no_scores(spark):
    assert score_documents(
        make_documents(spark, []), is_held_out(), Interpolation(order=2)
    ).isEmpty()
