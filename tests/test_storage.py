"""Tests for file and table storage: round trips, reruns and failure recovery."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from linkwright.plans.workspace import CANDIDATE_SCHEMA, Workspace
from linkwright.session import create_local_df
from linkwright.sources import scratch
from linkwright.sources.stages import UnitStore, write_per_source
from linkwright.sources.tsv import Dialect, read_tsv, write_tsv
from tests.awkward_tables import COUNTRIES, EDGE_CASE_TEXTS
from tests.comparison import assert_same_rows, parquet_file_mtimes

UNIT_SCHEMA = "source int, country string, value int"


@pytest.mark.parametrize("banned", ["", "\r\n"])
def test_tsv_round_trip_preserves_edge_case_text(spark, tmp_path, banned):
    texts = [text for text in EDGE_CASE_TEXTS if not set(text or "") & set(banned)]
    rows = [(first, second) for first in texts for second in texts]
    write_tsv(create_local_df(spark, rows, "a string, b string"), f"{tmp_path}/t.tsv")
    assert_same_rows(read_tsv(spark, f"{tmp_path}/t.tsv", ["a"]), rows)


@pytest.mark.parametrize("dialect", [Dialect(), Dialect(single_line=True)])
def test_reads_spreadsheet_export_with_bom_and_crlf(spark, tmp_path, dialect):
    (tmp_path / "t.tsv").write_bytes(
        '\N{BYTE ORDER MARK}a\tb\r\n"x ""y"""\t\r\nJoe\'s 5" Nails\t""\r\n'.encode()
    )
    assert_same_rows(
        read_tsv(spark, f"{tmp_path}/t.tsv", ["a", "b"], dialect),
        [('x "y"', None), ("Joe's 5\" Nails", "")],
    )


def test_file_is_split_across_tasks_even_with_multiline_fields(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    for name, field in (("whole", 'x\t""'), ("broken", '""\nx')):
        (tmp_path / name).write_text("a\tb\n" + f'5" nail\t"{field}"\n' * 200)
        df = read_tsv(session, f"{tmp_path}/{name}", ["a"])
        assert_same_rows(df, [('5" nail', field.replace('""', '"'))] * 200)
        assert df.select(spark_partition_id()).distinct().count() > 2


def test_quotes_are_literal_when_quoting_is_disabled(spark, tmp_path):
    (tmp_path / "t.tsv").write_text('a\tb\n1\t"open\n2\tshut"\n3\t\n')
    df = read_tsv(spark, f"{tmp_path}/t.tsv", ["a"], Dialect(no_quoting=True))
    assert_same_rows(df, [("1", '"open'), ("2", 'shut"'), ("3", None)])


def test_raises_on_missing_files_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tsv(spark, f"{tmp_path}/absent.tsv", ["a"])
    (tmp_path / "1.tsv").write_text("a\tb\n1\t2\n3\t4\n")
    with pytest.raises(ValueError, match="lacks the required columns c"):
        read_tsv(spark, str(tmp_path), ["a", "c"])
    (tmp_path / "2.tsv").write_text("a\tc\n1\t2\n")
    with pytest.raises(Exception, match="2.tsv"):
        read_tsv(spark, str(tmp_path), ["a", "b"]).collect()


def test_each_country_spelling_gets_its_own_partition_directory(spark, tmp_path):
    rows = [
        (2, country, 1) for country in {*COUNTRIES, "🛒" * 200, "🛒" * 201} - {None}
    ]
    assert_same_rows(
        write_per_source(create_local_df(spark, rows, UNIT_SCHEMA), f"{tmp_path}/t"),
        rows,
    )
    assert len(
        {
            path.name.lower()
            for path in (tmp_path / "t" / "source=2").iterdir()
            if path.is_dir()
        }
    ) == len(rows)


def test_overwriting_one_source_preserves_other_sources(spark, tmp_path):
    write_per_source(
        create_local_df(
            spark, [(2, "US", 1), (2, "Fiji", 2), (3, "US", 3)], UNIT_SCHEMA
        ),
        str(tmp_path),
    )
    mtimes_before = parquet_file_mtimes(tmp_path / "source=3")
    assert_same_rows(
        write_per_source(
            create_local_df(spark, [(2, "US", 4)], UNIT_SCHEMA), str(tmp_path), [2]
        ),
        [(2, "US", 4)],
    )
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("value"), [(3,), (4,)])
    assert parquet_file_mtimes(tmp_path / "source=3") == mtimes_before


def test_source_is_treated_as_incomplete_after_failed_overwrite(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    pairs = create_local_df(
        spark, [("S1-1", "S2-1", 2, 1, 0, "US")], f"{CANDIDATE_SCHEMA}, country string"
    )
    write_per_source(pairs, workspace.path("candidates", "train"))
    assert_same_rows(
        workspace.pairs("candidates", "train").select(pairs.columns), pairs
    )
    failing_df = pairs.repartition(1).withColumn(
        "o_id", expr("string(raise_error(o_id || ' stopped'))")
    )
    with pytest.raises(Exception, match="stopped"):
        write_per_source(failing_df, workspace.path("candidates", "train"), [2])
    with pytest.raises(FileNotFoundError, match="source=2"):
        workspace.pairs("candidates", "train")
    assert workspace.pairs("candidates", "train", [3]).isEmpty()


def test_unit_store_computes_only_pending_units(spark, tmp_path):
    df = create_local_df(
        spark, [(2, "", 1), (2, "US", 2), (2, "US", 3), (3, "US", 4)], UNIT_SCHEMA
    )
    units = create_local_df(
        spark,
        [(2, ""), (2, "Empty"), (2, "US"), (3, "US"), (3, "Emptied")],
        "source int, country string",
    ).withColumns({"size": lit(1), "fingerprint": lit("")})
    store = UnitStore(spark, str(tmp_path), UNIT_SCHEMA)
    assert (
        store.complete(units.filter("country IN ('', 'Empty')"), lambda pending: df)
        == 2
    )
    committed_mtimes = parquet_file_mtimes(tmp_path)
    store.write_rows(
        create_local_df(spark, [(2, "US", 2), (3, "Emptied", 9)], UNIT_SCHEMA)
    )
    assert_same_rows(store.read(), [(2, "", 1)])

    resumed = UnitStore(spark, str(tmp_path), UNIT_SCHEMA)
    assert resumed.complete(units, lambda pending: df) == 3
    assert (
        resumed.complete(
            units, lambda pending: pytest.fail("nothing is left to compute")
        )
        == 0
    )
    assert_same_rows(resumed.read(), df)
    assert_same_rows(resumed.read("US").select("value"), [(2,), (3,), (4,)])
    expected_ledger = [
        (2, "", 1, 1),
        (2, "Empty", 1, 0),
        (2, "US", 2, 2),
        (3, "US", 2, 1),
        (3, "Emptied", 2, 0),
    ]
    assert_same_rows(resumed.ledger().drop("fingerprint"), expected_ledger)
    assert committed_mtimes.items() <= parquet_file_mtimes(tmp_path).items()


def test_unit_store_batches_commits_by_unit_size(spark, tmp_path):
    sizes = {"a": 1, "b": 2, "c": 50, "d": 40, "e": 1, "f": 1}
    units = create_local_df(spark, [(2, *unit) for unit in sizes.items()], UNIT_SCHEMA)
    batches = []

    def record_batch(pending):
        batches.append("".join(sorted(unit.country for unit in pending.collect())))
        return units

    sized_units = units.selectExpr(
        "source", "country", "value AS size", "'' AS fingerprint"
    )
    UnitStore(spark, str(tmp_path), UNIT_SCHEMA).complete(sized_units, record_batch)
    assert batches == ["abc", "d", "ef"]


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    outer_dir = Path(urlparse(scratch.create_scratch_folder(spark, "outside")).path)
    with scratch.scratch_scope():
        scoped_dir = Path(urlparse(scratch.create_scratch_folder(spark, "inside")).path)
        assert scoped_dir.exists()
    assert outer_dir.exists() and not scoped_dir.exists()


def test_materialize_small_writes_to_storage_above_row_limit(spark):
    df = spark.range(20).withColumn("twice", col("id") * 2)
    for max_rows, is_stored in ((20, False), (19, True)):
        materialized_df = scratch.materialize_small(df, "rows", max_rows)
        assert_same_rows(materialized_df, df)
        assert bool(materialized_df.inputFiles()) == is_stored
