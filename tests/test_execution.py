"""Tests for physical execution: skew handling, distributed ordering, column pruning and predicate pushdown."""

from __future__ import annotations

import re
import time
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, regexp_extract, spark_partition_id

from linkwright.operators import record_tiles
from linkwright.operators.blocking import top_candidates
from linkwright.operators.decisions import ID_PREFIX_PATTERN, aggregate_id_lists
from linkwright.operators.embeddings import with_embedding_score
from linkwright.operators.features import pair_features
from linkwright.operators.normalize import attach_records
from linkwright.operators.ordered import with_row_number
from linkwright.operators.truth import filter_true_candidates
from linkwright.plans.dataset import Dataset
from linkwright.queries import decisions, records
from linkwright.session import join_summary, setting_default, create_local_df
from linkwright.sources.scratch import materialize
from linkwright.sources.stages import UnitStore, write_table
from tests.comparison import assert_same_rows, parquet_file_mtimes

# Thresholds at which a few thousand rows count as a skewed partition.
AGGRESSIVE_SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
}


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_join_summary_splits_skewed_partition(spark):
    session = spark.newSession()
    for key, value in AGGRESSIVE_SKEW_SETTINGS.items():
        session.conf.set(key, value)
    df = session.range(0, 30_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    assert "skew=true" in get_final_plan(
        join_summary(df, df.groupBy("key").count(), "key")
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(1000).selectExpr("id < 990 AS is_large", "id")
    expected = [
        (row_id < 990, row_id, (990 if row_id < 990 else 1000) - row_id)
        for row_id in range(1000)
    ]
    assert_same_rows(with_row_number(df, ["is_large"], [desc("id")]), expected)


def test_normalize_names_prunes_columns_and_avoids_python_udfs(spark, awkward_dir):
    plan = get_final_plan(records.normalize_names(spark, awkward_dir))
    assert (
        "ReadSchema: struct<entity_id:string,business_name:string>" in plan
        and "Python" not in plan
    )


def test_review_queue_pushes_down_score_filter_and_limits_before_shuffle(
    spark, awkward_dir
):
    plan = get_final_plan(decisions.review_queue(spark, awkward_dir))
    assert "GreaterThanOrEqual(proba,0.1)" in plan and "100, Partial" in plan


def test_attach_records_distributes_skewed_master_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    records = session.range(900).selectExpr(
        "if(id = 0, 1, 2) AS source", "string(id) AS entity_id", "id"
    )
    joined_df = attach_records(
        records.selectExpr("string(id DIV 900) AS s1_id", "entity_id AS o_id"),
        records,
        ["id"],
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400
    )


def test_pair_features_shuffles_pairs_but_not_bucketed_records(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    records_df = Dataset(session, awkward_dir).records()
    plan = get_final_plan(
        pair_features(materialize(top_candidates(records_df), "pairs"), records_df)
    )
    assert (
        re.findall(r"Exchange \w+\((\w+)", plan) == ["o_id", "s1_id"]
        and plan.count("Bucketed: true") == 2
    )
    assert not session.catalog.listTables()


def test_long_list_of_padded_ids_is_sorted_in_small_prefix_groups(spark):
    ids = [
        *(f"S2-{n:09}" for n in range(5000)),
        *(f"S2-{n}" for n in range(5000)),
        "S2-1-",
        "S2-10 ",
    ]
    pairs = create_local_df(
        spark, [("S1-1", o_id) for o_id in ids], "s1_id string, o_id string"
    )
    assert_same_rows(
        aggregate_id_lists(pairs, {"ids": lit(True)}), [("S1-1", ",".join(sorted(ids)))]
    )
    assert (
        pairs.groupBy(regexp_extract("o_id", ID_PREFIX_PATTERN, 0))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 50
    )


def test_plan_check_covers_materialized_tables(spark):
    with pytest.raises(AssertionError, match="the plan holds"):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")), "all-pairs")


def test_default_setting_persists_until_last_overlapping_job_ends(spark):
    session = spark.newSession()
    key = "linkwright.test.option"
    with ExitStack() as first_job:
        first_job.enter_context(setting_default(session, key, "on"))
        with setting_default(session, key, "on"):
            first_job.close()
            assert session.conf.get(key) == "on"
    assert session.conf.get(key, None) is None
    session.conf.set(key, "chosen")
    with setting_default(session, key, "on"):
        assert session.conf.get(key) == "chosen"
    assert session.conf.get(key) == "chosen"


@pytest.fixture
def unbroadcast(spark, awkward_dir):
    """Return the edge-case dataset with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Dataset(session, awkward_dir)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(record_tiles, "LEAST_TILED_BYTES", 1)
    monkeypatch.setattr(record_tiles, "BYTES_PER_TILE", 100_000)


def test_filter_true_candidates_partitions_by_master_id_only(unbroadcast):
    candidates = [
        ("S1-1", "S2-1"),
        ("S1-1", "S2-2"),
        ("S1-2", "S2-1"),
        ("S1-2", None),
        (None, "S2-1"),
    ]
    truth = [
        ("S1-1", "S2-1"),
        ("S1-1", "S2-1"),
        ("S1-2", "S2-2"),
        ("S1-2", None),
        (None, "S2-1"),
    ]
    tables = (
        create_local_df(unbroadcast.spark, rows, "s1_id string, o_id string")
        for rows in (candidates, truth)
    )
    true_candidates = filter_true_candidates(*tables)
    assert re.search(
        r"Exchange hashpartitioning\(s1_id#\d+, \d+\)", get_final_plan(true_candidates)
    )
    assert_same_rows(true_candidates, [("S1-1", "S2-1")])


@pytest.mark.parametrize("chosen", [None, "snappy"])
def test_stage_outputs_use_zstd_unless_codec_is_configured(spark, tmp_path, chosen):
    session = spark.newSession()
    schema = "s1_id string, source int, country string"
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    df = create_local_df(session, [("S1-1", 2, "US")], schema)
    write_table(df, f"{tmp_path}/whole")
    UnitStore(session, f"{tmp_path}/units", schema).write_rows(df)
    assert {path.suffixes[-2] for path in parquet_file_mtimes(tmp_path)} == {
        f".{chosen or 'zstd'}"
    }


def test_embedding_join_avoids_sorting_pairs_with_vectors(unbroadcast, small_tiles):
    ids_df = unbroadcast.spark.range(2000)
    embedding_expr = "array(double(id), 1D) AS embedding"
    vectors = ids_df.selectExpr(
        "if(id < 10, 1, 2) AS source", "string(id) AS entity_id", embedding_expr
    )
    scored = with_embedding_score(
        ids_df.selectExpr("string(id % 10) AS s1_id", "string(id) AS o_id"), vectors
    )
    assert "Sort [o_id" not in get_final_plan(scored)
    assert_same_rows(
        scored, [(str(n % 10), str(n), n % 10 * n + 1.0) for n in range(10, 2000)]
    )
