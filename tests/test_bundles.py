"""Tests for bundled feature computation, used for large pair sets. All inline rows are synthetic."""

from __future__ import annotations

import pytest

from linkwright.kernels import bundles
from linkwright.operators import features, pair_bundles, record_tiles
from linkwright.operators.blocking import top_candidates
from linkwright.operators.features import pair_features
from linkwright.operators.normalize import normalize_records
from linkwright.session import create_local_df
from linkwright.sources.scratch import materialize
from linkwright.sources.tables import RECORD_SCHEMA
from tests.comparison import assert_same_rows, collect_rows, shuffle_write_bytes


@pytest.fixture
def bundled(monkeypatch):
    monkeypatch.setattr(features, "LEAST_BUNDLED_BYTES", 1)
    monkeypatch.setattr(pair_bundles, "BYTES_PER_TILE", 30_000)
    monkeypatch.setattr(pair_bundles, "PAIRS_PER_STEP", 500)
    monkeypatch.setattr(bundles, "GATHERED_BYTES", 50_000)


def test_bundled_join_matches_row_based_join_for_duplicate_unknown_and_null_ids(
    spark, request
):
    texts = [
        ("Acme Acme Ltd Ltd", "1 Elm 12345 12345"),
        (None, ""),
        ("श्री Foods Ltd", None),
        ("", "Elm Road 12345"),
    ]
    ids = [
        "S1-0",
        "S1-1",
        "S1-1",
        "S1-2",
        None,
        "S2-0",
        "S2-1",
        "S2-1",
        "S3-2",
        "S2-3",
        None,
    ]
    rows = [
        (entity_id, *texts[n % 4], "US", 1 if n < 5 else 2)
        for n, entity_id in enumerate(ids)
    ]
    records = materialize(
        normalize_records(create_local_df(spark, rows, f"{RECORD_SCHEMA}, source int")),
        "records",
    )
    pair_rows = [
        (left, right, 2, 1, 0, None)
        for left in [*ids[:5], "S1-9"]
        for right in [*ids[5:], "S2-9"]
    ]
    schema = "s1_id string, o_id string, source int, by_name_token int, by_addr_token int, x int"
    pairs = create_local_df(spark, pair_rows, schema)
    row_based_df = pair_features(pairs, records, keep=("x",))
    request.getfixturevalue("bundled")
    bundled_df = pair_features(pairs, records, keep=("x",))
    assert (
        bundled_df.dtypes == row_based_df.dtypes
        and len(collect_rows(row_based_df)) == 42
    )
    assert_same_rows(bundled_df, row_based_df)
    assert pair_features(pairs.limit(0), records).isEmpty()


def test_bundling_reduces_shuffle_bytes_by_more_than_half(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    exprs = (
        "string(id) AS entity_id",
        "left(md5(string(id)), 9) AS business_name",
        "md5(string(-id)) AS business_address",
    )
    raw_df = session.range(2000).selectExpr("if(id < 500, 1, 2) AS source", *exprs)
    records = materialize(normalize_records(raw_df), "records")
    id_exprs = (
        "string(id DIV 80) AS s1_id",
        "string(500 + pmod(hash(id), 1500)) AS o_id",
    )
    pairs = session.range(40_000).selectExpr(
        *id_exprs, "2 AS source", "1 AS by_name_token", "0 AS by_addr_token"
    )
    monkeypatch.setattr(record_tiles, "LEAST_TILED_BYTES", 1)
    monkeypatch.setattr(record_tiles, "BYTES_PER_TILE", 250_000)
    shuffle_bytes, results = [], []
    for threshold in (1 << 40, 1):
        monkeypatch.setattr(features, "LEAST_BUNDLED_BYTES", threshold)
        bytes_before = shuffle_write_bytes(spark)
        results.append(collect_rows(pair_features(pairs, records)))
        shuffle_bytes.append(shuffle_write_bytes(spark) - bytes_before)
    assert_same_rows(*results)
    assert 0 < shuffle_bytes[1] < shuffle_bytes[0] / 2
