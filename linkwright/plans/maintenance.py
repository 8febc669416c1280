"""Batch jobs that keep stored tables in sync with new deliveries and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from linkwright.operators.changes import check_changes, valid_changes
from linkwright.plans.reporting import log_rows
from linkwright.plans.workspace import Workspace
from linkwright.session import map_concurrently, union_by_name
from linkwright.sources.deliveries import parse_deliveries
from linkwright.sources.record_store import RecordStore
from linkwright.sources.scratch import materialize
from linkwright.sources.stages import read_if_present, write_table
from linkwright.sources.tables import (
    QUARANTINED_CHANGE_SCHEMA,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
)

_LINE_KEY = ["file_name", "line_no"]


def _append_if_absent(
    rows: DataFrame, path: str, schema: str, key_columns: list[str]
) -> DataFrame:
    """Append the rows whose key is not already in the table, and return the table."""
    spark = rows.sparkSession
    existing_rows = read_if_present(spark, path, schema)
    possible_duplicates = existing_rows.join(
        rows.select(key_columns[0]).distinct(), key_columns[0], "left_semi"
    )
    rows.join(possible_duplicates, key_columns, "left_anti").select(
        existing_rows.columns
    ).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def ingest(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Store valid lines, quarantine the rest, and write counts per file. Return every line loaded so far."""
    parsed = materialize(parse_deliveries(lines), "parsed-lines")
    line_schema = "file_name string, line_no bigint"
    outputs = [
        (
            parsed.filter("status = 'ok'"),
            workspace.path("accepted_records"),
            f"{line_schema}, {RECORD_SCHEMA}",
        ),
        (
            parsed.filter("status != 'ok'"),
            workspace.path("quarantined_lines"),
            f"{line_schema}, line_text string, status string",
        ),
    ]
    accepted, quarantined = map_concurrently(
        workspace.spark, lambda output: _append_if_absent(*output, _LINE_KEY), outputs
    )
    loaded = union_by_name(
        [accepted.withColumn("status", lit("ok")), quarantined]
    ).select(*_LINE_KEY, "status", *RECORD_COLUMNS)
    log_rows(
        "delivery",
        write_table(
            loaded.groupBy("file_name", "status").count(),
            workspace.path("delivery_counts"),
        ),
    )
    return loaded


def merge_feed(
    workspace: Workspace, initial_records: DataFrame, change_feed: DataFrame
) -> DataFrame:
    """Merge a change feed into the stored noisy records, seeded from ``initial_records``, and return the result."""
    store = RecordStore(workspace.spark, workspace.path("current_records"))
    store.seed(initial_records)
    invalid_changes = (
        check_changes(change_feed).filter("problem IS NOT NULL").distinct()
    )
    _append_if_absent(
        invalid_changes,
        workspace.path("quarantined_changes"),
        QUARANTINED_CHANGE_SCHEMA,
        ["change_id"],
    )
    applied_changes = store.merge(
        valid_changes(change_feed), store.table.next_version()
    )
    merge_metrics = applied_changes.agg(
        expr("count_if(NOT existed AND NOT is_deleted) AS inserted"),
        expr("count_if(existed AND NOT is_deleted) AS updated"),
        expr("count_if(existed AND is_deleted) AS deleted"),
    )
    log_rows("merged changes", merge_metrics)
    return store.current()
