"""Test BM25 top-k search against brute-force scoring of every query-document pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import explode, lit

from linkwright.llm.bm25 import Bm25
from linkwright.llm.inverted_index import InvertedIndex
from linkwright.llm.lexical_search import search_index
from linkwright.llm.max_score import (
    PairBoundSearch,
    PairLists,
    Postings,
    RemainingTerms,
)
from linkwright.llm.term_pairs import PAIRED_TERMS, TermPairs
from linkwright.session import create_local_df
from tests.comparison import assert_same_rows, parquet_file_mtimes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    ascii_lowercase,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lowercase(text)
    )


def ranked(rows, queries, k=10, k1=8, b=90):
    docs = [
        (doc_id, tf) for doc_id, text in rows if (tf := Counter(extract_terms(text)))
    ]
    total_tokens = sum(tf.total() for _, tf in docs)
    doc_freqs = Counter(t for _, tf in docs for t in tf)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * freq + 1)))
        for term, freq in doc_freqs.items()
    }
    for item_id in {query[0] for query in queries}:
        terms, hits = {
            term
            for query_id, text in queries
            if query_id == item_id
            for term in extract_terms(text)
        }, []
        for doc_id, tf in docs:
            length_norm = 100 - b + b * tf.total() * len(docs) // total_tokens
            score = sum(
                idf[t] * (10**9 * tf[t] // (1000 * tf[t] + k1 * length_norm))
                for t in terms & tf.keys()
            )
            if score > 0:
                hits.append((-score, doc_id is None, doc_id))
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(sorted(hits)[:k], 1)
        )


@pytest.fixture(scope="module")
def corpus():
    rows = [
        (500 - n, f"common {generate_text(n if n % 3 else 0, 5 + n % 3 * n % 90)}")
        for n in range(600)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, generate_text(1, 60_000) + " needle_42"),
        (2001, "an " * 70_000),
    ]
    return [*rows, rows[4], (None, rows[0][1]), (None, "One NEEDLE")]


@pytest.fixture(scope="module")
def items():
    queries = [(n, generate_text(n, 1 + 3 * n)) for n in range(25)] + list(
        enumerate(EDGE_CASE_TEXTS, 100)
    )
    return [
        *queries,
        (200, "Needle, needle; 42!"),
        (201, "absent"),
        (202, generate_text(2, 9000)),
        (3, "common"),
        (None, "one"),
    ]


@pytest.mark.parametrize(
    ("segment_bytes", "terms_per_block"), [(10**7, 10**5), (4000, 150)]
)
def test_rankings_are_exact_with_ties_duplicates_and_edge_cases(
    spark, corpus, items, segment_bytes, terms_per_block
):
    conflicting_columns = dict.fromkeys(
        ["term", "part", "block", "score", "rank"], lit(0)
    )
    docs_df = (
        with_conflicting_columns(make_documents(spark, corpus))
        .withColumns(conflicting_columns)
        .repartition(3)
    )
    index = InvertedIndex.build(docs_df, segment_bytes=segment_bytes)
    queries_df = create_local_df(spark, items, ITEM_SCHEMA).withColumns(
        conflicting_columns
    )
    assert_same_rows(
        search_index(index, queries_df, terms_per_block=terms_per_block),
        ranked(corpus, items),
    )


def test_saved_index_is_reusable_and_never_overwritten(spark, corpus, tmp_path):
    InvertedIndex.build(make_documents(spark, corpus), f"{tmp_path}/index")
    mtimes_before = parquet_file_mtimes(tmp_path)
    queries = [("first", generate_text(1, 8)), ("second", "one needle")]
    queries_df = create_local_df(spark, queries, "item_id string, text string")
    results_df = search_index(
        InvertedIndex.open(spark, f"{tmp_path}/index"), queries_df, 300, Bm25(12, 75)
    )
    assert_same_rows(results_df, ranked(corpus, queries, 300, 12, 75))
    with pytest.raises(Exception, match="already exists"):
        InvertedIndex.build(make_documents(spark, []), f"{tmp_path}/index")
    assert parquet_file_mtimes(tmp_path) == mtimes_before


def test_saved_term_pairs_are_reusable_only_with_same_index_and_scoring(
    spark, corpus, items, tmp_path, monkeypatch
):
    index = InvertedIndex.build(make_documents(spark, corpus), segment_bytes=50_000)
    TermPairs.build(index, folder=str(tmp_path), paired_terms=20)
    pairs = TermPairs.open(spark, str(tmp_path))
    queries_df = create_local_df(spark, items, ITEM_SCHEMA)
    assert pairs.table.select(explode("paired_terms")).distinct().count() == 20
    monkeypatch.delattr(TermPairs, "build")
    assert_same_rows(
        search_index(index, queries_df, pairs=pairs), ranked(corpus, items)
    )
    for target_index, scoring in [
        (index, Bm25(12, 75)),
        (InvertedIndex.build(make_documents(spark, corpus[:9])), Bm25()),
    ]:
        with pytest.raises(ValueError, match="another index or for another scoring"):
            search_index(target_index, queries_df, scoring=scoring, pairs=pairs)


def test_index_splits_segment_when_document_limit_is_exceeded(spark):
    rows = [(n, f"w{n % 50_000} x") for n in range(70_000)]
    index = InvertedIndex.build(make_documents(spark, rows).coalesce(1))
    queries = [(1, "w19999 w3")]
    assert index.rosters().count() == 2
    assert_same_rows(
        search_index(index, create_local_df(spark, queries, ITEM_SCHEMA)),
        ranked(rows, queries),
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "?")], [(1, "a")])],
)
def test_returns_no_results_without_documents_terms_or_queries(spark, rows, asked):
    assert search_index(
        InvertedIndex.build(make_documents(spark, rows)),
        create_local_df(spark, asked, ITEM_SCHEMA),
    ).isEmpty()


def build_searcher(impacts, paired_terms):
    postings = [Postings(np.flatnonzero(row), row[row > 0]) for row in impacts]
    slots = np.full(len(impacts), -1)
    slots[list(paired_terms)] = range(len(paired_terms))
    return PairBoundSearch(
        impacts.shape[1],
        postings,
        PairLists.of(impacts.shape[1], [postings[n] for n in paired_terms]),
        slots,
    )


@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(1, 4), min_size=1), max_size=7
    ),
    st.lists(st.integers(0, 6), unique=True),
    st.integers(1, 5),
)
@settings(deadline=None, max_examples=400)
def test_pair_upper_bounds_hold_and_pruning_preserves_top_k(
    posting_lists, paired_terms, k
):
    impacts = np.array(
        [[postings.get(doc, 0) for doc in range(12)] for postings in posting_lists],
        np.int64,
    ).reshape(-1, 12)
    terms = range(len(posting_lists))
    scores = impacts.sum(axis=0)
    searcher = build_searcher(impacts, [term for term in paired_terms if term in terms])
    remaining = RemainingTerms(searcher, terms)
    while remaining.terms:
        bounds = remaining.ceiling + remaining.headroom
        remaining_impacts = impacts[remaining.terms]
        assert (
            remaining_impacts.sum(axis=0) <= bounds
        ).all() and bounds.max() <= remaining_impacts.max(axis=1).sum()
        remaining.pop()
    expected_top_k = sorted((-score, doc) for doc, score in enumerate(scores) if score)[
        :k
    ]
    assert [
        (-score, doc) for doc, score in zip(*searcher.search(terms, k))
    ] == expected_top_k


def test_pair_bounds_prune_more_than_single_term_bounds():
    rng = np.random.default_rng(13)
    probs = 0.8 / np.arange(1, 301)[:, None]
    impacts = (
        (rng.random((300, 5000)) < probs)
        * -np.log(probs)
        * rng.integers(300, 999, (300, 5000))
    ).astype(int)
    queries = [
        sorted(rng.choice(300, 12, replace=False, p=probs.ravel() / probs.sum()))
        for _ in range(50)
    ]
    baseline = build_searcher(impacts, [])
    paired = build_searcher(impacts, range(PAIRED_TERMS))
    for terms in queries:
        assert np.array_equal(baseline.search(terms, 10), paired.search(terms, 10))
    assert (
        paired.visited
        < baseline.visited
        < 0.5 * sum(np.count_nonzero(impacts[terms]) for terms in queries)
    )


def test_pair_bounds_allow_early_termination_on_disjoint_posting_lists():
    impacts = np.zeros((3, 1000), np.int64)
    impacts[0, ::2], impacts[1, 1::2], impacts[2, :10] = 6, 6, 10
    baseline = build_searcher(impacts, [])
    paired = build_searcher(impacts, [0, 1])
    assert np.array_equal(baseline.search([0, 1, 2], 10), paired.search([0, 1, 2], 10))
    assert (baseline.visited, paired.visited) == (np.count_nonzero(impacts), 30)


def test_combine_selects_pairs_that_tighten_upper_bound_most():
    impacts = np.zeros((4, 100), np.int64)
    impacts[[0, 1], ::2], impacts[[2, 3], 1::2] = [[1], [5]], [[2], [7]]
    searcher = build_searcher(impacts, range(4))
    assert {
        position: reduction
        for position, (_, reduction) in searcher.combine(range(4)).items()
    } == {3: 5, 2: 1}
    assert RemainingTerms(searcher, range(4)).ceiling == impacts.sum(axis=0).max()
