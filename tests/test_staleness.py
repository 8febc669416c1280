"""Tests that reruns in an existing workspace recompute when input or settings change, and otherwise write nothing.

All business records are synthetic.
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, lit
from linkwright.operators.blocking import Blocking
from linkwright.operators.embeddings import NameEncoder
from linkwright.operators.fingerprints import linkable_units, table_fingerprint
from linkwright.operators.neighbours import NeighbourSearch
from linkwright.operators.tree_model import Node, TreeModel
from linkwright.plans.embedding import embed_candidates
from linkwright.plans.workspace import Workspace
from linkwright.session import create_local_df
from linkwright.sources.stages import UnitStore
from linkwright.sources.tables import RECORD_COLUMNS, RECORD_SCHEMA
from tests.comparison import assert_same_rows, collect_rows
from tests.stops import file_mtimes, run_until_crash

ROWS = [
    (1, "S1-1", "Kari Foods", "1 Mota Road", "US"),
    (2, "S2-1", "Kari Foods", "1 Mota Road", "US"),
    (2, "S2-2", "Kari Motors", "9 Velu Lane", "US"),
]
ROWS_WITH_NEW_IDS = [
    (source, f"{entity_id}0", *values) for source, entity_id, *values in ROWS
]
FIJI_ROWS = [(1, "S1-2", "Noden", None, "Fiji"), (3, "S3-1", "Noden", None, "Fiji")]


def make_name_model(low, high):
    """Build a model that gives ``high`` log-odds to pairs with the same name tokens and ``low`` to all others."""
    leaves = [
        Node(2 + n, 1, False, True, "", 0.0, False, 0, 0, value)
        for n, value in enumerate((low, high))
    ]
    return TreeModel(
        [Node(1, 1, True, False, "name_tok_jaccard", 0.9, True, 2, 3, 0.0), *leaves]
    )


def table(spark, rows):
    return create_local_df(spark, rows, f"source int, {RECORD_SCHEMA}")


def write_source_files(folder, rows, split="test"):
    (folder / split).mkdir(exist_ok=True)
    for source in (1, 2, 3):
        lines = [
            RECORD_COLUMNS,
            *(
                [f'"{v}"' if v else "" for v in row[1:]]
                for row in rows
                if row[0] == source
            ),
        ]
        (folder / split / f"{split}_source{source}.tsv").write_text(
            "".join("\t".join(line) + "\n" for line in lines)
        )


@pytest.fixture
def work(spark, tmp_path):
    return Workspace(spark, f"{tmp_path}/kept/work")


def test_unit_fingerprint_depends_on_values_not_order_partitioning_or_duplicates(spark):
    def fingerprint(rows, *settings):
        units = linkable_units(
            table(spark, rows).repartition(len(rows)), RECORD_COLUMNS[1:3], *settings
        )
        return dict(collect_rows(units.select("country", "fingerprint")))

    baseline = fingerprint(ROWS + FIJI_ROWS)
    assert (
        fingerprint(
            [
                *FIJI_ROWS,
                *reversed(ROWS),
                ROWS[1],
                (2, "S2-9", "", "", None),
                (2, "S2-8", "", "", "Alone"),
            ]
        )
        == baseline
    )
    variants = [
        [FIJI_ROWS[0], (3, "S3-1", *values, "Fiji")]
        for values in ((None, "Noden"), ("Noden", ""))
    ]
    for changed in (
        fingerprint(ROWS + fiji)
        for fiji in (*variants, [(1, "S1-2", "noden", None, "Fiji"), FIJI_ROWS[1]])
    ):
        assert changed["US"] == baseline["US"] and changed["Fiji"] != baseline["Fiji"]
    assert fingerprint(ROWS, Blocking())["US"] != baseline["US"]
    table_fingerprints = [
        table_fingerprint(table(spark, rows))
        for rows in (ROWS, ROWS[::-1], ROWS + ROWS[:1] * 2)
    ]
    assert table_fingerprints[0] == table_fingerprints[1] != table_fingerprints[2]


def test_changed_unit_is_invalidated_before_its_files_are_overwritten(spark, tmp_path):
    def complete_units(fingerprints, sources=(2, 3)):
        units = create_local_df(
            spark, fingerprints, "source int, country string, fingerprint string"
        )
        return store.complete(
            units.withColumn("size", lit(1)), lambda pending: units, sources
        )

    store = UnitStore(
        spark,
        str(tmp_path),
        "source int, country string, fingerprint string",
        commits=1,
    )
    initial_units = [(2, "US", "a"), (2, "Gone", "a"), (3, "US", "a")]
    complete_units(initial_units)
    assert run_until_crash(
        lambda: complete_units([(2, "US", "b")], [2]),
        lambda path: path.endswith("/rows"),
    )
    assert_same_rows(store.read(), initial_units[2:])
    assert complete_units([initial_units[0], initial_units[2]]) == 1
    assert_same_rows(store.read(), [initial_units[0], initial_units[2]])


def test_neighbours_are_recomputed_when_records_k_or_encoder_change(spark, data, work):
    def get_scores(rows, encoder=data.encoder(), k=2):
        candidates = embed_candidates(
            work, "test", encoder, search=NeighbourSearch(k), rows=table(spark, rows)
        )
        return dict(collect_rows(candidates.select("o_id", "embed_score")))

    assert get_scores(ROWS).keys() == {"S2-1", "S2-2"}
    mtimes_before = file_mtimes(work.root)
    assert (
        get_scores(ROWS[::-1] * 2).keys() == {"S2-1", "S2-2"}
        and file_mtimes(work.root) == mtimes_before
    )
    assert get_scores(ROWS_WITH_NEW_IDS).keys() == {"S2-10", "S2-20"}
    assert get_scores(ROWS_WITH_NEW_IDS, k=1) == {"S2-10": 1.0}
    zero_encoder = NameEncoder(
        data.table("encoder_grams").withColumn("weights", expr("array(0F)"))
    )
    assert list(get_scores(ROWS_WITH_NEW_IDS, zero_encoder, k=1).values()) == [0.0]
