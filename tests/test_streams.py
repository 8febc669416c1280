"""Tests for streaming jobs with out-of-order input and crashes between writing and committing a batch."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from linkwright.operators.normalize import normalize_records
from linkwright.streaming.matching import ArrivalCandidates, MatchLists, RecordLinks
from linkwright.streaming.records import (
    CurrentRecords,
    FeedQuality,
    NormalizedChanges,
    TokenFrequencies,
)
from tests.comparison import assert_same_rows, parquet_file_mtimes


def test_small_batch_reads_only_matching_master_and_index_buckets(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    fields = [
        "'name' || id AS business_name",
        "'' AS business_address",
        "'US' AS country",
    ]
    masters = session.range(200).selectExpr(
        "1 AS source", "'S1-' || id AS entity_id", *fields
    )
    job = ArrivalCandidates(session, str(tmp_path), masters)
    unrelated_files = [
        file
        for file in parquet_file_mtimes(tmp_path)
        if "name77" not in str(pq.ParquetFile(file).read().to_pydict())
    ]
    for file in unrelated_files:
        file.write_text("made unreadable for the test")
    assert len(unrelated_files) == 14
    batch = session.range(77, 78).selectExpr(
        "id AS change_id", "2 AS source", "'S2-1' AS entity_id", *fields
    )
    assert_same_rows(
        job.masters_in(job.candidates_for(normalize_records(batch))).select(
            "entity_id"
        ),
        [("S1-77",)],
    )
