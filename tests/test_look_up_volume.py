"""Tests that index lookups shuffle neither individual query terms nor unused posting lists. All rows are synthetic."""

from __future__ import annotations

import pytest

from linkwright.operators import token_index
from linkwright.operators.blocking import index_noisy_records, top_candidates
from linkwright.operators.normalize import masters_of
from tests.brute_force import verify
from tests.comparison import collect_rows, shuffle_write_bytes


def test_unused_posting_lists_are_not_shuffled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = session.range(10_010).selectExpr(
        "if(id < 10, 1, 2) AS source",
        "string(id) AS entity_id",
        "'US' AS country",
        "array(md5(string(id % 10000))) AS name_tokens",
        "array(md5(string(-id))) AS addr_tokens",
    )
    bytes_before_index = shuffle_write_bytes(spark)
    index = index_noisy_records(records)
    bytes_after_index = shuffle_write_bytes(spark)
    pairs = collect_rows(top_candidates(records, index=index).select("s1_id", "o_id"))
    assert sorted(pairs) == [(str(n), str(10_000 + n)) for n in range(10)]
    assert (
        shuffle_write_bytes(spark) - bytes_after_index
        < (bytes_after_index - bytes_before_index) / 20
    )


@pytest.mark.parametrize("most_lists", [0, 100])
def test_truncated_load_summary_never_underestimates_or_changes_candidates(
    records, world, monkeypatch, most_lists
):
    masters = token_index.as_documents(masters_of(records))
    index = index_noisy_records(records)
    term_loads = token_index.postings(masters).join(
        index.select("term", "country", "load"), ["term", "country"]
    )
    exact = dict(collect_rows(term_loads.groupBy("entity_id").sum("load")))
    assert (
        dict(
            collect_rows(
                token_index.assign_shards(masters, index, tasks=1).select(
                    "entity_id", "load"
                )
            )
        )
        == exact
    )
    monkeypatch.setattr(token_index, "MAX_WEIGHED_LISTS", most_lists)
    assert len(token_index.summarize_list_loads(index).hashes) <= most_lists
    upper_bounds = dict(
        collect_rows(
            token_index.assign_shards(masters, index, tasks=1).select(
                "entity_id", "load"
            )
        )
    )
    assert all(upper_bounds[entity_id] >= load for entity_id, load in exact.items())
    verify(
        "cap_candidates",
        collect_rows(top_candidates(records, index=index).drop("country")),
        world,
    )
