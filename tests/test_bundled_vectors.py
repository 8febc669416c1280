"""Tests for bundled embedding scoring, used for large pair sets. All vectors are synthetic."""

from __future__ import annotations

import pytest

from linkwright.operators import embeddings
from tests.comparison import collect_rows


@pytest.mark.parametrize(
    ("last", "is_bundled"), [("1D", True), ("if(id = 50, NULL, 1D)", False)]
)
def test_bundled_scores_exactly_match_row_based_scores(
    spark, monkeypatch, last, is_bundled
):
    embedding_expr = f"transform(sequence(1, 31), place -> sin(id * place)) || array({last}) AS embedding"
    vectors = spark.range(300).selectExpr(
        "if(id < 20, 1, 2) AS source", "string(id) AS entity_id", embedding_expr
    )
    pairs = spark.range(3000).selectExpr(
        "string(id % 21) AS s1_id", "string(id % 301) AS o_id", "id AS label"
    )
    expected = collect_rows(embeddings.with_embedding_score(pairs, vectors))
    monkeypatch.setattr(embeddings, "LEAST_BUNDLED_BYTES", 1, raising=False)
    scored = embeddings.with_embedding_score(pairs, vectors)
    assert (
        "MapInArrow" in scored._jdf.queryExecution().sparkPlan().toString()
    ) == is_bundled
    assert len(expected) > 2000 and sorted(collect_rows(scored)) == sorted(expected)
