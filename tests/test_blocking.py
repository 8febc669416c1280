"""Test token blocking and similarity joins with much smaller shards and slices than the defaults."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from linkwright.kernels.packed_lists import unpack_in_slices, pack
from linkwright.operators import token_index
from linkwright.operators.blocking import (
    Blocking,
    cap_candidates,
    index_noisy_records,
    token_candidates,
    top_candidates,
)
from linkwright.operators.blocking_quality import frequency_cap_sweep
from linkwright.operators.normalize import masters_of, prepare_records
from linkwright.session import create_local_df
from linkwright.sources.tables import RECORD_SCHEMA
from tests.brute_force import verify
from tests.brute_force.strings import grams
from tests.comparison import assert_same_rows, collect_rows, shuffle_write_bytes


def make_records(spark, rows):
    """Build normalised records from synthetic rows, deriving each source from the digit in the ID prefix."""
    return prepare_records(
        create_local_df(
            spark,
            [(*row, int(row[0][1])) for row in rows],
            f"{RECORD_SCHEMA}, source int",
        )
    )


def test_token_frequency_counts_repeats_per_source_and_field(spark):
    records = make_records(
        spark,
        [
            ("S1-1", "Acme Foods", None, "US"),
            ("S1-2", "Zen Foods", "Elm", "US"),
            ("S2-1", "Acme Foods Inc", "Zen", "US"),
            ("S2-2", "Best Foods", "Elm Elm", "US"),
            ("S2-3", "Acme", None, "India"),
            ("S3-1", "Foods", "Elm", "US"),
            ("S3-2", "Zen Zen Zen", None, "US"),
        ],
    )
    pairs_df = token_candidates(
        records, Blocking(max_name_frequency=3, max_address_frequency=2)
    ).drop("source", "country")
    assert_same_rows(
        pairs_df,
        [("S1-1", "S2-1", 1, 0), ("S1-1", "S3-1", 1, 0), ("S1-2", "S3-1", 1, 1)],
    )


@pytest.mark.parametrize("blocking", [Blocking(12, 25, 3), Blocking(1000, 4, 7)])
def test_sharded_ranking_matches_ranking_all_pairs(records, monkeypatch, blocking):
    monkeypatch.setattr(token_index, "LOAD_PER_SHARD", 2000)
    monkeypatch.setattr(token_index, "MAX_CARRIED_TERMS", 2)
    expected = collect_rows(
        cap_candidates(token_candidates(records, blocking), records, blocking.top_k)
    )
    assert expected
    assert_same_rows(top_candidates(records, blocking), expected)


def test_high_frequency_name_generates_no_pairs_but_counts_toward_overlap(spark):
    rows = [
        (f"S{s}-{i}", "Chain" if i % 3 == 0 else None, f"lot{i}", "US")
        for s in (1, 2)
        for i in range(3000)
    ]
    pairs_df = top_candidates(make_records(spark, rows)).select(
        "s1_id", "o_id", "by_name_token", "name_ov"
    )
    assert_same_rows(
        pairs_df, [(f"S1-{i}", f"S2-{i}", 0, int(i % 3 == 0)) for i in range(3000)]
    )


def test_long_addresses_keep_shard_load_bounded_and_posting_list_size_linear(
    spark, monkeypatch
):
    monkeypatch.setattr(token_index, "LOAD_PER_SHARD", 100_000)
    common_prefix = " ".join(f"floor{j}" for j in range(200))
    unique_suffixes = [" ".join(f"lot{i}x{j}" for j in range(200)) for i in range(30)]
    records = make_records(
        spark,
        [
            (f"S{s}-{i}", None, f"{common_prefix} {unique_suffixes[i]}", "US")
            for s in (1, 2)
            for i in range(30)
        ],
    )
    index = index_noisy_records(records, Blocking(10, 10))
    sharded_df = token_index.assign_shards(
        token_index.as_documents(masters_of(records)), index, tasks=1
    )
    loads = [load for _, load in collect_rows(sharded_df.groupBy("shard").sum("load"))]
    assert len(loads) > 10 and max(loads) <= 100_000 + 200 * 201
    frequent_terms_size = (
        token_index.select_shard_posting_lists(sharded_df, index)
        .agg(F.sum(length("frequent")))
        .first()[0]
    )
    assert frequent_terms_size < 30 * 2 * len(common_prefix)
    pairs_df = top_candidates(records, index=index).select("s1_id", "o_id", "addr_ov")
    assert_same_rows(pairs_df, [(f"S1-{i}", f"S2-{i}", 400) for i in range(30)])


@pytest.fixture(scope="module")
def one_large_block(spark):
    """Build 500 master and 500 noisy records with the same name; ten records per source share each address."""
    return make_records(
        spark,
        [
            (f"S{s}-{i}", "Chain", f"lot{i // 10}", "US")
            for s in (1, 2)
            for i in range(500)
        ],
    )


def test_counting_candidates_does_not_shuffle_a_posting_list_per_master(
    spark, one_large_block
):
    true_pairs_df = create_local_df(
        spark, [("S1-0", "S2-10", 2)], "s1_id string, o_id string, source int"
    )
    bytes_before = shuffle_write_bytes(spark)
    sweep_df = frequency_cap_sweep(
        true_pairs_df, one_large_block, caps=(19, 20, 1000)
    ).filter("source = 2")
    expected = [(19, 0, 0), (20, 5000, 0), (1000, 250_000, 1)]
    assert_same_rows(sweep_df.select("max_freq", "candidate_pairs", "found"), expected)
    assert 0 < shuffle_write_bytes(spark) - bytes_before < 250_000


def test_posting_lists_are_compressed_and_unpacked_in_bounded_slices():
    posting_lists = [[f"S2-{i}-{j}" for j in range(100)] for i in range(39)] + [
        ["", "é \n", "S2-1"]
    ]
    frequent_terms = ["\n".join(["aroad nfoods"] * len(ids)) for ids in posting_lists]
    keys = {"term": [f"n{i}" for i in range(40)], "country": ["US"] * 40}
    packed = pa.Table.from_struct_array(
        pack(pa.array(posting_lists), pa.array(frequent_terms))
    ).to_pydict()
    assert sum(map(len, packed["packed"])) < sum(packed["bytes"]) / 4
    queries = pa.table(
        {
            "terms": [[term, "nfoods"] for term in keys["term"]],
            "country": keys["country"],
        }
    )
    slices = [
        postings
        for _, postings in unpack_in_slices(queries, pa.table(keys | packed), 10_000)
    ]
    assert max(sum(postings["bytes"].to_pylist()) for postings in slices) <= 10_000
    assert pa.concat_tables(slices).select(["ids", "frequent"]).to_pydict() == {
        "ids": posting_lists,
        "frequent": frequent_terms,
    }


def test_ranking_in_small_slices_matches_brute_force(records, world, monkeypatch):
    monkeypatch.setattr(token_index, "BYTES_PER_SLICE", 20_000)
    monkeypatch.setattr(token_index, "OWNERS_PER_SHARD", 50)
    monkeypatch.setattr(token_index, "MAX_CARRIED_TERMS", 0)
    index = index_noisy_records(records)
    sharded_df = token_index.assign_shards(
        token_index.as_documents(masters_of(records)), index, tasks=1
    )
    assert (
        max(count for _, count in collect_rows(sharded_df.groupBy("shard").count()))
        <= 50
    )
    verify(
        "cap_candidates",
        collect_rows(top_candidates(records, index=index).drop("country")),
        world,
    )


def test_blocking_does_not_shuffle_a_posting_list_per_master(spark, one_large_block):
    bytes_before = shuffle_write_bytes(spark)
    pairs_df = token_candidates(one_large_block, Blocking(1000, 1000))
    assert_same_rows(
        pairs_df.groupBy("by_name_token", "by_addr_token").count(),
        [(1, 1, 5000), (1, 0, 245_000)],
    )
    assert 0 < shuffle_write_bytes(spark) - bytes_before < 250_000
