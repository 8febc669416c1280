"""Tests that large tables are reduced before a shuffle without changing the results. All rows are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from linkwright.functions import key_filter
from linkwright.kernels.packed_lists import pack, unpack
from linkwright.operators import blocking_quality, token_index
from linkwright.operators.blocking_quality import quality_by_country
from linkwright.operators.normalize import deduplicate_rows
from linkwright.operators.truth import count_labelled, filter_true_candidates

NUM_PAIRS = 40_000


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(key, -1)
    yield
    spark.conf.unset(key)


def shuffle_row_counts(df) -> list[int]:
    """Execute ``df`` and return the number of rows written by each shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(n) for n in range(node.children().size())
            )
    return row_counts


@pytest.fixture
def candidates(spark):
    """Return 40 ranked candidate pairs for each master record."""
    columns = (
        "'S1-' || (id DIV 40) AS s1_id",
        "'S2-' || id AS o_id",
        "2 AS source",
        "'US' AS country",
    )
    return spark.range(NUM_PAIRS).selectExpr(*columns, "int(id % 40 + 1) AS pair_rank")


@pytest.fixture
def true_pairs(candidates):
    return candidates.filter("pair_rank = 3").select("s1_id", "o_id", "source")


def test_false_candidates_are_filtered_before_shuffle(
    candidates, true_pairs, without_broadcasts
):
    true_candidates = filter_true_candidates(candidates, true_pairs)
    assert max(shuffle_row_counts(true_candidates)) < NUM_PAIRS / 10
    assert sorted(true_candidates.collect()) == sorted(
        true_pairs.drop("source").collect()
    )


@pytest.mark.parametrize("most_words", [1, key_filter.MAX_WORDS])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", most_words)
    members = spark.range(3000).select(
        expr("if(id = 0, NULL, string(id % 2000)) AS key")
    )
    assert members.filter(key_filter.might_contain(members, ["key"])).count() == 3000
    assert members.filter(key_filter.might_contain(members.limit(0), ["key"])).isEmpty()


def test_deduplicate_rows_uses_single_shuffle(spark):
    df = spark.range(300).selectExpr(
        "nullif(string(id % 50), '0') AS entity_id", "id % 100 AS business_name"
    )
    assert len(shuffle_row_counts(deduplicate_rows(df))) == 1
    assert deduplicate_rows(df).count() == 100


def test_build_index_shuffles_only_rare_terms(spark, monkeypatch, without_broadcasts):
    common_terms_expr = "transform(sequence(0, int(id % 30)), n -> 'a' || n)"
    documents = spark.range(600).selectExpr(
        "int(2 + id % 2) AS source",
        "'S-' || id AS entity_id",
        "array('', 'New Zealand', 'US')[int(id % 3)] AS country",
        f"if(id = 7, array(), array('n' || id % 200, 'n' || id % 200) || {common_terms_expr}) AS terms",
    )
    frequent_terms = token_index.find_frequent_terms(documents, 10)

    def collect_entries(index) -> list[tuple]:
        return sorted(
            (
                row.term,
                row.country,
                row.source,
                row.load,
                sorted(row.wordy),
                entity_id,
                sorted(line.split()),
            )
            for row in index.collect()
            for entity_id, line in zip(row.ids, row.frequent.split("\n"), strict=True)
        )

    index = token_index.build_index(documents, frequent_terms)
    assert shuffle_row_counts(index) == [len(collect_entries(index))]
    monkeypatch.setattr(token_index, "MAX_BROADCAST_BYTES", 0)
    assert collect_entries(
        token_index.build_index(documents, frequent_terms)
    ) == collect_entries(index)


def test_false_candidates_are_counted_without_being_shuffled(
    candidates, true_pairs, without_broadcasts
):
    counts = count_labelled(candidates, true_pairs, ["pair_rank"])
    assert max(shuffle_row_counts(counts)) < NUM_PAIRS / 10
    assert sorted(map(tuple, counts.collect())) == [
        (rank, 1000, 1000 * (rank == 3)) for rank in range(1, 41)
    ]


def test_quality_by_country_shuffles_counts_instead_of_pairs(
    spark, candidates, true_pairs, without_broadcasts
):
    records = spark.range(1200).selectExpr(
        "1 AS source", "'S1-' || id AS entity_id", "'US' AS country"
    )
    quality = quality_by_country(true_pairs, records, candidates)
    assert max(shuffle_row_counts(quality)) < NUM_PAIRS / 10
    row = quality.filter("source = 2").first()
    assert (row.candidate_pairs, row.entities_without, row.true_pairs, row.found) == (
        NUM_PAIRS,
        200,
        1000,
        1000,
    )


def test_traces_only_true_pairs_missing_from_capped_candidates(
    spark, monkeypatch, candidates, true_pairs
):
    ids = true_pairs.selectExpr(
        "stack(2, 1, s1_id, 2, o_id) AS (source, entity_id)", "s1_id"
    )
    token_exprs = (
        "array(if(entity_id = 'S2-2', 'other', s1_id)) AS name_tokens",
        "array('road') AS addr_tokens",
    )
    records = ids.selectExpr("source", "entity_id", "'US' AS country", *token_exprs)
    original_trace = blocking_quality.trace_true_pairs
    traced_counts = []

    def trace_spy(pairs, *args):
        traced_counts.append(pairs.count())
        return original_trace(pairs, *args)

    monkeypatch.setattr(blocking_quality, "trace_true_pairs", trace_spy)
    capped = candidates.filter("s1_id NOT IN ('S1-0', 'S1-1', 'S1-2')")
    row = (
        blocking_quality.blocking_recall(true_pairs, records, capped)
        .filter("source = 2")
        .first()
    )
    assert (row.true_pairs, row.in_blocking, row.in_capped) == (1000, 999, 997)
    assert traced_counts == [3]


def test_dictionary_encoded_posting_lists_are_smaller_and_round_trip():
    rng = random.Random(1)
    words = [
        "a" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=8))
        for _ in range(600)
    ]
    lines = [
        [" ".join(rng.sample(words, rng.randrange(9))) for _ in range(size)]
        for size in (1, 2, 50, 200)
    ]
    lines += [[""], ["", "", ""], [words[0]], [words[-1]], ["", words[-1], ""]]
    ids = pa.array([[f"S2-{n}" for n in range(len(group))] for group in lines])
    frequent = pa.array(["\n".join(group) for group in lines])
    vocabulary = pa.array(words[:-20])
    plain, encoded = (
        pa.Table.from_struct_array(pack(ids, frequent, vocab))
        for vocab in (None, vocabulary)
    )
    assert encoded["packed"].nbytes < 0.6 * plain["packed"].nbytes
    for row_slice in (slice(None), slice(4, 7)):
        decoded = unpack(encoded[row_slice], vocabulary)
        assert decoded["ids"].to_pylist() == ids[row_slice].to_pylist()
        assert decoded["frequent"].to_pylist() == frequent[row_slice].to_pylist()
