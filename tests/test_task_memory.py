"""Tests that token lookup memory per task does not scale with batch or shard size, using synthetic posting lists."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from linkwright.kernels.packed_lists import split_shard, pack, unpack
from linkwright.operators import token_index
from linkwright.operators.blocking import index_noisy_records
from linkwright.operators.normalize import masters_of


def test_pack_peak_memory_is_below_input_size():
    ids = pa.array([[f"S2-{n}" for n in range(400)]] * 2000)
    frequent_terms = pa.array(
        ["\n".join(["aroad nfoods acity astate ngroup"] * 400)] * 2000
    )
    vocabulary = pa.array(["aroad", "nfoods", "acity", "astate"])
    tracemalloc.start()
    try:
        packed = pack(ids, frequent_terms, vocabulary)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < frequent_terms.nbytes / 2
    unpacked = unpack(pa.Table.from_struct_array(packed), vocabulary)
    assert (
        unpacked["ids"].combine_chunks() == ids
        and unpacked["frequent"].combine_chunks() == frequent_terms
    )


def test_map_shards_bounds_load_per_chunk(records, monkeypatch):
    monkeypatch.setattr(token_index, "LOAD_PER_PART", 2000, raising=False)
    documents = token_index.as_documents(masters_of(records))
    index = index_noisy_records(records)
    schema = pa.schema([("owners", pa.int64()), ("load", pa.int64())])

    def compute_chunk_stats(chunk: pa.Table, posting_lists: pa.Table) -> pa.Table:
        return pa.table(
            [[len(chunk)], [sum(chunk["load"].to_pylist()[:-1])]], schema=schema
        )

    processed_count, max_load = (
        token_index.map_shards(documents, index, compute_chunk_stats, schema)
        .agg(F.sum("owners"), F.max("load"))
        .first()
    )
    assert (
        processed_count == token_index.assign_shards(documents, index, tasks=1).count()
        and 0 < max_load < 2000
    )


def test_split_shard_does_not_hold_all_posting_lists_in_memory():
    def generate_batches():
        for n in range(40):
            document = {
                "terms": [[f"n{n}"]],
                "country": ["US"],
                "heaviest": [n],
                "load": [10],
            }
            posting_lists = {
                "term": [f"n{n}"],
                "country": ["US"],
                "packed": [bytes([n]) * (1 << 20)],
            }
            yield pa.record_batch(document), pa.record_batch(posting_lists)

    baseline_bytes = pa.total_allocated_bytes()
    processed = []
    for documents, posting_lists in split_shard(generate_batches(), 20):
        assert pa.total_allocated_bytes() - baseline_bytes < 10 << 20
        assert [
            packed[0] for packed in posting_lists["packed"].to_pylist()
        ] == documents["heaviest"].to_pylist()
        processed += documents["heaviest"].to_pylist()
    assert processed == list(range(40))


def test_long_posting_lists_of_similar_terms_are_not_stored_contiguously(spark):
    term_expr = "if(id < 6000, 'a' || id % 300, 'n' || id) AS term"
    postings = spark.range(15_000).selectExpr(
        term_expr, "'US' AS country", "2 AS source", "string(id) AS entity_id"
    )
    posting_lists = token_index.build_posting_lists(
        postings.selectExpr("*", "'' AS frequent", "1 AS load", "'' AS own_list")
    )
    loads = posting_lists.toArrow()["load"].to_numpy()
    assert (
        max(loads[start : start + 100].sum() for start in range(0, len(loads), 100))
        < 500
    )
