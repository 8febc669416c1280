"""Test the Kneser-Ney model against a recursive reference, and the perplexity classifier on unseen documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import pytest

from linkwright.llm.kneser_ney import Sharding, compute_perplexities, train_kneser_ney
from linkwright.llm.perplexity_filter import classify_by_perplexity
from linkwright.llm.tables import sample_labelled_documents
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_labels,
    ascii_lowercase,
    generate_text,
    with_conflicting_columns,
    split_words,
)

START, END = 0, 1
TRAINING_TEXTS = [
    *(
        f"{generate_text(n, 300)} rare{n} rare{n // 2}x rare{n // 3}y"
        for n in range(40)
    ),
    None,
    "One",
]


def extract_ngrams(text, order):
    tokens = [*[START] * (order - 1), *split_words(ascii_lowercase(text)), END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, order)
        )
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            estimates = [
                n[k] and k - (k + 1) * n[1] / (n[1] + 2 * n[2] or 1) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            self.discounts[length] = [
                0,
                *(estimates if min(estimates) > 0 else (0.5, 1, 1.5)),
            ]
            counts = Counter(ngram[1:] for ngram in counts)

    @cache
    def spare_and_total(self, context):
        counts = self.followers[context]
        discounts = self.discounts[len(context) + 1]
        return (
            sum(discounts[min(count, 3)] for count in counts.values()),
            counts.total(),
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not counts:
            return self.probability(ngram[1:])
        backoff_mass, total = self.spare_and_total(ngram[:-1])
        return (
            counts[ngram[-1]]
            - discounts[min(counts[ngram[-1]], 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total

    def perplexity(self, text):
        counts = Counter(extract_ngrams(text, self.order))
        return math.exp(
            -sum(n * math.log(self.probability(ngram)) for ngram, n in counts.items())
            / counts.total()
        )


@pytest.fixture(scope="module")
def model(spark):
    return train_kneser_ney(
        with_conflicting_columns(make_documents(spark, enumerate(TRAINING_TEXTS)))
    )


def assert_perplexities(spark, model, reference, sharding):
    texts = [
        *TRAINING_TEXTS[:3],
        *(generate_text(-n, 80) for n in range(1, 30)),
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 50)} " * 400,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, texts[6]), (None, texts[7])]
    actual = collect_rows(
        compute_perplexities(
            with_conflicting_columns(make_documents(spark, rows)), model, sharding
        )
    )
    expected = [
        (doc_id, "en", len(split_words(text)) + 1, reference.perplexity(text))
        for doc_id, text in rows
    ]
    actual, expected = (
        sorted(results, key=lambda row: (str(row[0]), row[2:]))
        for results in (actual, expected)
    )
    assert actual == [(*row[:3], pytest.approx(row[3], rel=1e-5)) for row in expected]


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceModel(TRAINING_TEXTS, 3)
    for context in [(START, START), ("an", "an"), ("never", "an"), ("never", "seen")]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.followers[()], "?"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    "sharding",
    [Sharding(), Sharding(keys_per_shard=3000, tokens_per_task=900, block_bytes=2000)],
)
def test_perplexities_match_reference_regardless_of_sharding(spark, model, sharding):
    assert_perplexities(spark, model, ReferenceModel(TRAINING_TEXTS, 3), sharding)


@pytest.mark.parametrize(
    ("texts", "order"), [(["an an er", "er an"], 2), ([], 2), (TRAINING_TEXTS, 1)]
)
def test_perplexities_match_reference_for_small_corpora_and_lower_orders(
    spark, texts, order
):
    model = train_kneser_ney(make_documents(spark, enumerate(texts)), order)
    assert_perplexities(spark, model, ReferenceModel(texts, order), Sharding())


def test_classifier_applies_per_language_thresholds(spark, model):
    # The junk documents are synthetic. Half the words in the second language are out of vocabulary.
    def inject_oov_words(text):
        return " ".join(word + "x" * (i % 2) for i, word in enumerate(text.split()))

    rows = [(n, generate_text(-n, 100), "en") for n in range(1, 37)]
    rows += [(n, inject_oov_words(generate_text(-n, 100)), None) for n in range(40, 58)]
    junk = [
        (100 + n, generate_text(n, 50).replace(" ", "$$$ "), "en" if n < 4 else None)
        for n in range(6)
    ]
    tied = [(200 + n, "the same text", "fr") for n in range(20)] + [
        (300, "the only one", "de")
    ]
    strict = [
        (400, generate_text(-1, 100), "es"),
        (401, inject_oov_words(generate_text(-1, 100)), "es"),
    ]
    classified_df = classify_by_perplexity(
        make_documents(spark, rows + junk + tied + strict),
        model,
        by_language={"es": 0.5},
    )
    assert_same_rows(
        classified_df.filter("NOT kept").select("doc_id"),
        [row[:1] for row in (*junk, strict[1])],
    )
    assert classified_df.filter("kept != (perplexity <= threshold)").isEmpty()


def test_empty_input_returns_no_classifications(spark, model):
    assert classify_by_perplexity(make_documents(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_excludes_conflicting_labels(spark):
    docs_df = make_documents(spark, [(n, "text") for n in range(30)])
    labels_df = make_labels(
        spark,
        [
            *((n, 1) for n in range(10)),
            (0, 0),
            (1, 1),
            (2, None),
            (None, 1),
            (20, 0),
            (21, None),
        ],
    )
    assert_same_rows(
        sample_labelled_documents(docs_df, labels_df, 100, quality=1).select("doc_id"),
        [(n,) for n in range(1, 10)],
    )
    assert sample_labelled_documents(docs_df, labels_df, 4).count() == 4
