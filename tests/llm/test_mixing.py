"""Test source mixing against a pure-Python reference implementation of budget redistribution."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from linkwright.llm.mixing import (
    MixSettings,
    cycled_weights,
    mix_sources,
    plan_mix,
    source_targets,
)
from linkwright.session import create_local_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

# Sorted by code point; the last two strings would swap if sorted by UTF-16 code unit.
SOURCES = ["", "Z", "a", "empty", "hot", "é", "～", "😀", None]


def expected_targets(sizes, weights, budget_ratio=1.5, max_repeats=2):
    capped = set()
    while len(capped) < len(sizes):
        remaining_budget = budget_ratio * sum(sizes.values()) - max_repeats * sum(
            sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes.keys() - capped
        )
        over_cap = {
            source
            for source in sizes.keys() - capped
            if scale * weights[source] > max_repeats * sizes[source]
        }
        if not over_cap:
            break
        capped |= over_cap
    return {
        name: float(max_repeats * size if name in capped else scale * weights[name])
        for name, size in sizes.items()
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = rng.choices(SOURCES, [2, 1, 6, 0, 12, 5, 1, 3, 4], k=1500)
    rows = [
        (i, "w " * int(rng.lognormvariate(3, 1)), "en", source)
        for i, source in enumerate(sources)
    ]
    rows += [(2000 + i, text, None, "a") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (3000, None, "en", "empty")
    ]
    return (
        rows
        + [(3001, "a repeated row", "en", "hot")] * 300
        + [(None, "no id", "en", "hot")] * 3
    )


@pytest.fixture(scope="module")
def plan(spark, rows):
    docs_df = make_documents(spark, rows)
    plan_df = plan_mix(docs_df, cycled_weights(docs_df))
    assert not uses_python_udf(plan_df)
    return plan_df.collect()


def test_each_source_is_within_one_document_of_target(rows, plan):
    assert_same_rows(
        [row[:3] for row in plan],
        [(doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows],
    )
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in SOURCES
    }
    expected = expected_targets(sizes, dict(zip(SOURCES, [5, 2, 1] * 3)))
    assert (
        2
        < sum(expected[source] == 2 * sizes[source] for source in SOURCES)
        < len(SOURCES)
    )
    for source, target in expected.items():
        source_rows, rate = [row for row in plan if row.source == source], target / max(
            sizes[source], 1
        )
        assert_same_rows(
            {(row.source_size, row.target) for row in source_rows},
            [(sizes[source], target)],
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert (
            abs(sum(row.copies for row in source_rows) - rate * len(source_rows))
            < 1.001
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_mix_matches_plan_after_repartitioning(spark, rows, plan):
    docs_df = with_conflicting_columns(make_documents(spark, rows[::-1])).repartition(5)
    mixed = mix_sources(docs_df, cycled_weights(docs_df))
    assert mixed.columns == docs_df.columns
    mixed = collect_rows(mixed)
    assert Counter(row[0] for row in mixed) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )
    assert {(*row[:4], *row[5:]) for row in mixed} <= {
        (*row, *CONFLICTING_COLUMNS) for row in rows
    }


def test_targets_are_capped_and_require_positive_weight(spark):
    source_rows = [("a", 10, 0.1), ("b", 30, 0.7), ("c", 50, None), ("d", 50, -1.0)]
    targets_df = source_targets(
        create_local_df(
            spark, source_rows, "source string, source_size long, weight double"
        ),
        MixSettings(9, 3),
    )
    assert_same_rows(
        targets_df.select("source", "target"),
        [("a", 30.0), ("b", 90.0), ("c", 0.0), ("d", 0.0)],
    )


def test_copy_counts_are_order_independent_for_rows_differing_only_in_text_or_language(
    spark,
):
    rows = [([None, 7][i % 2], f"text {i // 4}", f"lang {i}", "web") for i in range(40)]
    input_dfs = make_documents(spark, rows).coalesce(1), make_documents(
        spark, rows[::-1]
    ).repartition(16)
    first, second = (
        Counter(collect_rows(mix_sources(df, cycled_weights(df)))) for df in input_dfs
    )
    assert first == second and first.total() == 60


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(
        make_documents(spark, []), cycled_weights(make_documents(spark, []))
    ).isEmpty()
