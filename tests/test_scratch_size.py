"""Tests for compression of intermediate tables. All IDs are synthetic."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from linkwright.operators.normalize import prepare_for_features
from linkwright.sources.scratch import materialize
from tests.comparison import parquet_file_mtimes


def test_scratch_tables_are_smaller_than_with_default_codec(spark, tmp_path):
    df = spark.range(20_000).selectExpr("'S2-' || abs(hash(id)) AS entity_id")
    df.write.parquet(f"{tmp_path}/plain")
    materialized_df = materialize(df, "ids")
    scratch_bytes = sum(
        Path(urlparse(file).path).stat().st_size
        for file in materialized_df.inputFiles()
    )
    assert scratch_bytes < 0.75 * sum(
        path.stat().st_size for path in parquet_file_mtimes(tmp_path)
    )
    assert sorted(materialized_df.collect()) == sorted(df.collect())


def test_bucketed_records_use_zstd_unless_codec_is_configured(spark, data):
    assert all(
        ".zstd." in path for path in prepare_for_features(data.rows()).inputFiles()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert all(
        ".snappy." in path
        for path in materialize(session.range(10), "numbers").inputFiles()
    )
