from __future__ import annotations

import os
from contextlib import chdir

import pytest
from pyspark.sql import DataFrameWriter

from linkwright.plans.dataset import Dataset
from linkwright.session import build_session
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.brute_force import World
from tests.comparison import assert_scalable_plan

# Disable the optimising JIT compiler: the suite's thousands of tiny jobs run faster without it.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--all-datasets",
        action="store_true",
        help="check every query on every dataset; slow",
    )


@pytest.fixture(scope="session", autouse=True)
def checked_writes():
    """Check the query plan of every Parquet write, since jobs often return only a scan of the written table."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Start in an empty directory so workers cannot import the library, as on a cluster where it is not installed.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session(
            {
                "spark.master": "local[*]",
                "spark.default.parallelism": "3",
                "spark.sql.shuffle.partitions": "3",
                "spark.driver.memory": "6g",
                "spark.ui.showConsoleProgress": "false",
                "spark.driver.extraJavaOptions": JVM_OPTIONS,
                # Use a non-UTC zone to catch results that depend on the session time zone.
                "spark.sql.session.timeZone": "Asia/Kolkata",
            }
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, data_root) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        f"{data_root}/sf0.001",
        make_edge_case_tables(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_root) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        f"{data_root}/sf0.001",
        {name: [] for name in make_edge_case_tables()},
    )


@pytest.fixture(scope="session")
def data(spark, awkward_dir) -> Dataset:
    return Dataset(spark, awkward_dir)


@pytest.fixture(scope="session")
def world(awkward_dir) -> World:
    return World(awkward_dir)


@pytest.fixture(scope="session")
def records(data):
    return data.records()
