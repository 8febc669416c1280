"""Test each catalogue query against its pure-Python reference and, where available, its SQL equivalent."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from linkwright.queries.catalogue import all_queries, sql_statements
from linkwright.sources.tables import SCHEMAS
from tests.brute_force import World, verify
from tests.comparison import assert_same_rows, assert_scalable_plan, collect_rows

QUERIES = all_queries()
SQL = sql_statements()

# Queries whose error or quality bounds need more rows than the edge-case ("awkward") dataset has.
SUPPLIED_TABLE_QUERIES = [
    "predict_hybrid_matches",
    "link_end_to_end",
    "train_hybrid_matcher",
    "train_matcher",
    "extend_saved_matcher",
    "cross_validate_matcher",
    "entity_score_interval",
    "approx_frequent_tokens",
    "approx_candidate_counts",
]

# Queries that return a fixed number of rows, or write to storage, even when the input is empty.
EMPTY_TABLE_QUERIES = [
    "blocking_recall",
    "evaluate_run",
    "extend_saved_matcher",
    "feature_ablation",
    "pairwise_threshold_sweep",
    "predict_matches",
    "relink_after_changes",
    "score_calibration",
    "select_matches",
    "stream_current_records",
    "train_hybrid_matcher",
    "train_matcher",
]


def pytest_generate_tests(metafunc):
    if metafunc.function is test_query_returns_the_right_rows:
        queries_by_dataset = {
            "supplied": SUPPLIED_TABLE_QUERIES,
            "awkward": QUERIES,
            "empty": EMPTY_TABLE_QUERIES,
        }
        run_all = metafunc.config.getoption("--all-datasets", False)
        cases = [
            (dataset, query)
            for dataset, queries in queries_by_dataset.items()
            for query in (QUERIES if run_all else queries)
        ]
        metafunc.parametrize(("dataset", "query"), cases)


@pytest.fixture(scope="module")
def worlds(world, empty_dir, data_root):
    return {
        "awkward": world,
        "empty": World(empty_dir),
        "supplied": World(f"{data_root}/sf0.01"),
    }


@pytest.fixture(scope="module")
def results(request, spark, worlds):
    """Map each selected case to a future of its rows. Cases run concurrently, since each leaves most cores idle."""

    def run_query(dataset, query):
        df = QUERIES[query](spark, worlds[dataset].data_dir)
        assert_scalable_plan(df)
        return collect_rows(df)

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(5)
    cases = dict.fromkeys(
        (params.get("dataset", "awkward"), params["query"])
        for params in selected_params
    )
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def test_query_returns_the_right_rows(results, worlds, dataset, query):
    rows = results[dataset, query].result()
    verify(query, rows, worlds[dataset])
    assert rows or dataset == "empty"


@pytest.mark.parametrize("query", SQL)
def test_query_matches_sql(results, awkward_dir, query):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{awkward_dir}/{table}.parquet'"
            )
        assert_same_rows(
            results["awkward", query].result(),
            connection.execute(SQL[query]).fetchall(),
        )
