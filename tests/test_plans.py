"""Tests for jobs with persisted output and their CLI: reruns, resumption, input validation and reporting."""

from __future__ import annotations

import logging

import pytest
from linkwright.defaults import NOISY_SOURCES
from linkwright.operators.blocking import top_candidates
from linkwright.plans import maintenance
from linkwright.plans.workspace import Workspace
from tests.brute_force import verify
from tests.comparison import collect_rows

HEADER = "entity_id\tbusiness_name\tbusiness_address\tcountry"


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, f"{tmp_path}/work")


def write_source(tmp_path, source, text):
    (tmp_path / "train").mkdir(exist_ok=True)
    (tmp_path / "train" / f"train_source{source}.tsv").write_text(text)


def test_ingest_stores_and_logs_counts_for_every_file_in_large_delivery(
    spark, work, caplog
):
    caplog.set_level(logging.INFO, "linkwright")
    lines = spark.range(2400).selectExpr(
        "string(id DIV 2) AS file_name", "id AS line_no", "'?' AS line_text"
    )
    maintenance.ingest(work, lines)
    assert (
        work.table("delivery_counts").count() == caplog.text.count("delivery: ") == 1200
    )


def test_ingest_is_idempotent(data, world, work):
    lines = data.table("delivery_lines")
    maintenance.ingest(work, lines.filter("file_name IN ('plain', 'broken')"))
    verify("ingest_deliveries", collect_rows(maintenance.ingest(work, lines)), world)
    assert set(collect_rows(work.table("quarantined_lines").drop("status"))) < set(
        world.table("delivery_lines")
    )


def test_merge_feed_handles_out_of_order_and_replayed_batches(
    data, world, work, caplog
):
    caplog.set_level(logging.INFO, "linkwright")
    feed = data.table("record_feed")
    initial_df = data.rows(sources=NOISY_SOURCES).distinct()
    for batch_filter in ("change_id >= 500", "change_id < 500", "true"):
        merged = maintenance.merge_feed(work, initial_df, feed.filter(batch_filter))
    verify("merge_record_changes", collect_rows(merged), world)
    assert caplog.messages[-1] == "merged changes: inserted=0, updated=0, deleted=0"
    assert work.table("quarantined_changes").count() == len(
        set(world.table("record_feed"))
    ) - len(world.valid_changes)
