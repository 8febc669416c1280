"""Test the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from linkwright.llm import jaccard
from linkwright.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lowercase,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def grams(text):
    words = split_words(ascii_lowercase(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def links(texts):
    sets = [grams(text) for text in texts]
    pairs = combinations([i for i, shingles in enumerate(sets) if shingles], 2)
    scores = {
        (a, b): len(overlap) / len(sets[a] | sets[b])
        for a, b in pairs
        if (overlap := sets[a] & sets[b])
    }
    return {pair: score for pair, score in scores.items() if score >= 0.8}


def expected_clusters(rows):
    edges = links([text for _, text in rows])
    components = [{i} for i in range(len(rows))]
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    degrees = Counter(i for edge in edges for i in edge)
    for i, (doc_id, _) in enumerate(rows):
        cluster_id = min(
            (
                rows[member][0]
                for member in components[i]
                if rows[member][0] is not None
            ),
            default=None,
        )
        yield doc_id, cluster_id, degrees[i]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base_words = generate_text("base", 90).split()
    long = generate_text("long", 30_000)
    cluster = [
        " ".join(word if rng.random() > 0.015 else f"typo{n}" for word in base_words)
        for n in range(60)
    ]
    chain = [
        " ".join(f"c{word}" for word in range(start, start + 60))
        for start in range(0, 100, 5)
    ]
    # Sharing 40 of 50 shingles is exactly at the threshold; sharing 39 is just below it.
    borderline = [
        " ".join(f"e{n}-{word}" for word in range(size))
        for n in range(25)
        for size in (54, 44 - n % 5 // 4)
    ]
    shared_prefix = [
        f"{generate_text('passage', 60)} {generate_text(n, 30)}" for n in range(20)
    ]
    short = ["ONE", "one  two", "One\ntwo"]
    return [
        *cluster,
        *chain,
        *borderline,
        *shared_prefix,
        long,
        long[:-9000],
        long[:60_000],
        *short,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    "settings", [JaccardJoin(), JaccardJoin(sets_per_chunk=12, grams_per_chunk=20_000)]
)
def test_clusters_and_degrees_match_brute_force(spark, texts, settings):
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (4, "another text under one id"),
        (None, texts[70]),
        (None, "alone"),
    ]
    rows += [(1000 + n, texts[5]) for n in range(80)] + [(2000, None), (None, None)]
    assert_same_rows(
        similarity_classes(
            with_conflicting_columns(make_documents(spark, rows)), settings
        ),
        expected_clusters(rows),
    )


def make_near_duplicates(seed, num_words, num_copies, typo_count_fn):
    """Yield distinct near-duplicates of one text, replacing ``typo_count_fn(n)`` words in copy ``n``."""
    base_words = generate_text(seed, num_words).split()
    rng = random.Random(seed)
    for n in range(num_copies):
        typo_positions = rng.sample(range(num_words), typo_count_fn(n))
        yield " ".join(
            f"typo{n}" if i in typo_positions else word
            for i, word in enumerate(base_words)
        )


@pytest.fixture
def sent_to_tiles(monkeypatch):
    """Spy on ``jaccard.spread`` to record how many texts each join sends to tiles for pairwise comparison."""
    row_counts, original_spread = [], jaccard.spread

    def count_and_spread(df, *keys):
        row_counts.append(df.count())
        return original_spread(df, *keys)

    monkeypatch.setattr(jaccard, "spread", count_and_spread)
    return row_counts


def test_tight_cluster_skips_pairwise_comparison(spark, sent_to_tiles):
    cluster_df = make_documents(
        spark, enumerate(make_near_duplicates("crowd", 120, 6000, lambda n: 1))
    )
    assert_same_rows(
        similarity_classes(cluster_df), [(doc_id, 0, 5999) for doc_id in range(6000)]
    )
    assert sent_to_tiles == [0]


def test_loose_cluster_is_tiled_once_instead_of_per_band(spark, sent_to_tiles):
    rows = list(enumerate(make_near_duplicates("loose", 200, 400, lambda n: 2 + n % 2)))
    assert_same_rows(
        similarity_classes(make_documents(spark, rows), JaccardJoin(sets_per_chunk=50)),
        expected_clusters(rows),
    )
    # Eight chunks replicate each text eight times. The few sets outside the cluster are still compared to it per band.
    assert sent_to_tiles[0] < 1.5 * 400 * 8


def test_cliques_preserve_edges_to_outliers_and_other_cliques(spark):
    tight = make_near_duplicates("one", 150, 90, lambda n: 1 + n // 60 * (n % 4))
    loose = make_near_duplicates("two", 100, 40, lambda n: 2)
    with_footer = [
        f"{text} {generate_text('footer', 22)}"
        for text in make_near_duplicates("one", 150, 50, lambda n: 1)
    ]
    texts = [*tight, *loose, *with_footer]
    rows = list(enumerate([*texts, *texts[::7]]))
    assert_same_rows(
        similarity_classes(make_documents(spark, rows), JaccardJoin(sets_per_chunk=18)),
        expected_clusters(rows),
    )


def test_similar_pairs_returns_each_pair_of_distinct_texts_once(spark, texts):
    first_ids = {
        frozenset(grams(text)): doc_id
        for doc_id, text in reversed(list(enumerate(texts)))
    }
    expected = [
        (*pair, score)
        for pair, score in links(texts).items()
        if set(pair) <= set(first_ids.values())
    ]
    assert_same_rows(
        similar_pairs(
            make_documents(spark, enumerate(texts)), JaccardJoin(sets_per_chunk=20)
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, "other"),
        (None, "no id"),
    ]
    rows += [(7, None), (7, None), (8, None)]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents(spark, rows))
    ).drop("lang", "source", "n_chars")
    assert_same_rows(
        deduped_df, [(*rows[i], *CONFLICTING_COLUMNS) for i in (1, 4, 5, 6, 8)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert similarity_classes(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.99999), (0.5, 0.99), (0.95, 0.9)]
)
def test_selects_strictest_banding_that_meets_target_recall(threshold, recall):
    def collision_prob(bands, rows):
        return 1 - (1 - threshold**rows) ** bands

    bands, rows = JaccardJoin(threshold=threshold, recall=recall).banding()
    assert (
        collision_prob(bands, rows)
        >= recall
        > max(
            collision_prob(bands - 1, rows), collision_prob(160 // (rows + 1), rows + 1)
        )
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, max_hashes=8).banding()
